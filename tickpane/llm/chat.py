"""Format conversations as prefix trees so that shared turns are processed once.

Conversations with a common prefix, such as the same system prompt or several answers to one question,
become one training example, with the nodes' tokens in depth-first order. Position ids and attention
intervals give every token exactly the context it would have in its standalone conversation.

Sorting conversations by their turns yields that depth-first order, so each task builds its trees
in one pass. Range partitioning spreads a very common prefix across many tasks, and a token budget
limits the size of each tree; the shared turns are then repeated once per tree.

An oversized conversation is never aggregated into one row. Its turns are range-partitioned and
become a chain of unbranched trees, ordered by prefix sums over the per-partition token counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickpane.llm.chat_template import ChatTemplate
from tickpane.llm.support.rows import rows_to_batches, map_rows, iter_rows
from tickpane.llm.support.staging import persist_to_scratch

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
# Approximate per-turn overhead in a row, excluding the role and text.
_TURN_BYTES = 64
_INTERVAL_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_NODE_TYPE = pa.struct(
    {
        "parent": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "ancestors": pa.list_(_INTERVAL_TYPE),
    }
)
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_weights": pa.list_(pa.int32()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
_CHAIN_PART_SCHEMA = pa.schema(
    [
        *_TREE_SCHEMA,
        *((name, pa.int64()) for name in ("conv_id", "part", "before", "size")),
    ]
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "context_tokens": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "learned_text": pa.string(),
        "formatted": pa.string(),
        "n_tokens": pa.int64(),
    }
)

Turn = tuple[str, str]


def build_prefix_trees(
    turns_df: DataFrame,
    template: ChatTemplate,
    tree_tokens: int = 16_384,
    whole_bytes: int = 2**20,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids``, ``position_ids`` and ``loss_weights`` are parallel arrays. A weight is the number
    of conversations that train on the token, so positive weights form the loss mask. Each entry in
    ``nodes`` is a turn with its ``parent`` (null at the root), its ``start`` and ``end``, and the
    intervals of its ``ancestors``, which it attends to in addition to its own earlier tokens.
    ``conversations`` records the last node of each conversation.

    A tree has at most ``tree_tokens`` tokens and as many conversations, except that a longer
    conversation stays intact in its own tree. A conversation larger than ``whole_bytes`` is split at
    turn boundaries into trees flagged ``is_cut``. Their ``context_tokens`` counts the tokens in the
    preceding trees, which also act as ancestors, and is the position offset; for other trees it is 0.

    Null roles and texts become empty strings. Rows are not deduplicated; turns without a number
    sort last, and ties are broken by role and text. A row with a null ``conv_id`` is a single-turn
    conversation. Empty input produces no rows, and other columns are ignored.
    """
    content_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    unnumbered = isnull("turn").alias("unnumbered")
    turns_df = turns_df.select(
        col("conv_id").cast("long"), unnumbered, "turn", *content_cols
    )
    size_bytes = F.sum(octet_length("role") + octet_length("text") + _TURN_BYTES).alias(
        "size"
    )
    sizes_df = (
        turns_df.where(col("conv_id").isNotNull()).groupBy("conv_id").agg(size_bytes)
    )
    # Materialize so Spark has size statistics to choose a broadcast join or split a skewed key.
    oversized_df = persist_to_scratch(
        sizes_df.where(col("size") > whole_bytes).select("conv_id")
    )
    merged_df = _merge(
        turns_df.join(oversized_df, "conv_id", "left_anti"), template, tree_tokens
    )
    chained_df = _build_chained_trees(
        turns_df.join(oversized_df, "conv_id", "left_semi"), template, tree_tokens
    )
    merged_df = merged_df.withColumns(
        {"context_tokens": lit(0).cast("long"), "is_cut": lit(False)}
    )
    return merged_df.unionByName(chained_df.withColumn("is_cut", lit(True)))


def _merge(turns_df: DataFrame, template: ChatTemplate, budget: int) -> DataFrame:
    """Merge conversations that each fit in a single row into prefix trees."""
    turn_struct = struct(*_TURN_ORDER)
    conv_id = col("conv_id")
    sorted_turns = sort_array(collect_list(turn_struct))
    grouped_df = (
        turns_df.where(conv_id.isNotNull())
        .groupBy(conv_id)
        .agg(sorted_turns.alias("turns"))
    )
    conversations_df = grouped_df.union(
        turns_df.where(conv_id.isNull()).select(conv_id, array(turn_struct))
    )
    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    depth_first_df = (
        conversations_df.select(
            "conv_id", "turns.role", "turns.text", path.alias("path")
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    return map_rows(
        depth_first_df.drop("path"),
        partial(_iter_tree_rows, template, budget),
        _TREE_SCHEMA,
    )


def _build_chained_trees(
    turns_df: DataFrame, template: ChatTemplate, budget: int
) -> DataFrame:
    """Split conversations of any size into chained trees, each with its ``context_tokens`` offset."""
    partitioned_df = turns_df.repartitionByRange("conv_id", "unnumbered", "turn")
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", *_TURN_ORDER)
    trees_df = persist_to_scratch(
        map_rows(
            sorted_df, partial(_iter_chain_rows, template, budget), _CHAIN_PART_SCHEMA
        )
    )
    # A conversation has at most one total per partition.
    totals_df = trees_df.groupBy("conv_id", "part").agg(F.sum("size").alias("total"))
    partition_offset = F.sum("total").over(
        Window.partitionBy("conv_id").orderBy("part")
    ) - col("total")
    joined_df = trees_df.join(
        persist_to_scratch(totals_df.withColumn("earlier", partition_offset)),
        ["conv_id", "part"],
    )
    return joined_df.select(
        *_TREE_SCHEMA.names, expr("earlier + before AS context_tokens")
    )


def decode_conversations(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation's model input using only tokens, attention intervals and weights.

    Returns ``conv_id``, its ``turns``, the ``learned_text`` selected by the loss mask, the full
    ``formatted`` string and its ``n_tokens``. A split conversation has one row per tree; sort by
    ``context_tokens`` to restore their order.
    """

    def decode_tree(tree: pa.StructScalar) -> Iterator[dict]:
        token_ids, weights = (
            tree[name].values.to_numpy() for name in ("token_ids", "loss_weights")
        )
        for conversation in tree["conversations"].as_py():
            last_node = tree["nodes"][conversation["last_node"]].as_py()
            spans = [*last_node["ancestors"], last_node]
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            yield {
                "conv_id": conversation["conv_id"],
                "context_tokens": tree["context_tokens"].as_py(),
                "turns": list(template.decode_turns(token_ids[indices])),
                "learned_text": template.content(
                    token_ids[indices[weights[indices] > 0]]
                ),
                "formatted": template.render(token_ids[indices]),
                "n_tokens": len(indices),
            }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for tree in iter_rows(batches) for row in decode_tree(tree))
        return rows_to_batches(rows, _DECODED_SCHEMA)

    return trees_df.drop("position_ids").mapInArrow(
        decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )


@dataclass
class _Node:
    number: int
    turn: Turn
    ids: np.ndarray
    learned: np.ndarray
    start: int
    position: int = 0
    parent: int | None = None
    ancestors: list[tuple[int, int]] = field(default_factory=list)
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def adopt(self, child: "_Node") -> None:
        child.parent, child.position = self.number, self.position + len(self.ids)
        child.ancestors = [*self.ancestors, (self.start, self.end)]
        if self.ancestors and self.ancestors[-1][1] == self.start:
            child.ancestors[-2:] = [(self.ancestors[-1][0], self.end)]


class _PrefixTree:
    """A prefix tree built depth first by attaching nodes to the most recently added branch."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self.branch: list[_Node] = []
        self.conversations: list[tuple[int | None, int]] = []

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_with(self, turns: list[Turn]) -> list[_Node]:
        mismatches = (
            i
            for i, pair in enumerate(zip(self.branch, turns))
            if pair[0].turn != pair[1]
        )
        return self.branch[: next(mismatches, len(turns))]

    def add(
        self,
        conv_id: int | None,
        shared_prefix: list[_Node],
        encoded_turns: list[tuple],
    ) -> None:
        self.branch = list(shared_prefix)
        for turn, token_ids, loss_mask in encoded_turns:
            node = _Node(len(self.nodes), turn, token_ids, loss_mask, self.n_tokens)
            if self.branch:
                self.branch[-1].adopt(node)
            self.nodes.append(node)
            self.branch.append(node)
        for node in self.branch:
            node.uses += 1
        self.conversations.append((conv_id, self.branch[-1].number))

    def as_row(self) -> dict:
        nodes = self.nodes
        return {
            "token_ids": np.hstack([node.ids for node in nodes]),
            "position_ids": np.hstack(
                [node.position + np.arange(len(node.ids)) for node in nodes]
            ),
            "loss_weights": np.hstack([node.uses * node.learned for node in nodes]),
            "nodes": [
                (node.parent, node.start, node.end, node.ancestors) for node in nodes
            ],
            "conversations": self.conversations,
        }


def _iter_tree_rows(
    template: ChatTemplate, budget: int, rows: Iterable[dict]
) -> Iterator[dict]:
    tree = _PrefixTree()
    for row in rows:
        turns = list(zip(row["role"], row["text"]))
        shared_prefix = tree.shared_with(turns)
        encoded_turns = [
            (turn, *template.encode_turn(*turn)) for turn in turns[len(shared_prefix) :]
        ]
        n_tokens = tree.n_tokens + sum(
            len(token_ids) for _, token_ids, _ in encoded_turns
        )
        if tree.nodes and (
            not shared_prefix or n_tokens > budget or len(tree.conversations) >= budget
        ):
            yield tree.as_row()
            encoded_turns = [
                (node.turn, node.ids, node.learned) for node in shared_prefix
            ] + encoded_turns
            tree, shared_prefix = _PrefixTree(), []
        tree.add(row["conv_id"], shared_prefix, encoded_turns)
    if tree.nodes:
        yield tree.as_row()


def _iter_chain_rows(
    template: ChatTemplate, budget: int, rows: Iterable[dict]
) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    for conv_id, turns in groupby(rows, itemgetter("conv_id")):
        token_offset = 0
        for encoded_turns in _chunk_turns(
            map(itemgetter("role", "text"), turns), template, budget
        ):
            tree = _PrefixTree()
            tree.add(conv_id, [], encoded_turns)
            metadata = {
                "conv_id": conv_id,
                "part": partition_id,
                "before": token_offset,
                "size": tree.n_tokens,
            }
            yield tree.as_row() | metadata
            token_offset += tree.n_tokens


def _chunk_turns(
    turns: Iterable[Turn], template: ChatTemplate, budget: int
) -> Iterator[list[tuple]]:
    """Yield encoded turns in chunks of at most ``budget`` tokens; a longer turn gets its own chunk."""
    chunk, n_tokens = [], 0
    for turn in turns:
        token_ids, loss_mask = template.encode_turn(*turn)
        if chunk and n_tokens + len(token_ids) > budget:
            yield chunk
            chunk, n_tokens = [], 0
        chunk.append((turn, token_ids, loss_mask))
        n_tokens += len(token_ids)
    yield chunk
