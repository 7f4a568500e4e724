"""Digests of formatted conversations, used to verify that model input matches the source text."""

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from tickpane.llm.chat import decode_conversations
from tickpane.llm.chat_template import ChatTemplate
from tickpane.llm.support.rows import map_rows

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_HASH_SOURCE_COLUMNS = {"turns_sha256": "lines", "loss_sha256": "learned_text"}


def digest_conversations(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute sizes and SHA-256 digests of each conversation's turns and the text its loss mask selects.

    A turn is hashed as its role and text, each followed by a newline. Partial SHA-256 digests cannot
    be merged, so the parts of a split conversation are streamed through a single task in order.
    """
    unsplit_df = _parts(trees_df.filter("NOT is_cut"), template)
    unsplit_df = unsplit_df.withColumns(
        {
            name: sha2(source_col, 256)
            for name, source_col in _HASH_SOURCE_COLUMNS.items()
        }
    )
    split_df = _parts(trees_df.filter("is_cut"), template).repartition("conv_id")
    split_df = map_rows(
        split_df.sortWithinPartitions("conv_id", "context_tokens"),
        _merge_parts,
        _DIGEST_SCHEMA,
    )
    return unsplit_df.select(*_DIGEST_SCHEMA.names).union(split_df)


def _parts(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return decode_conversations(trees_df, template).select(
        "conv_id",
        "context_tokens",
        array_join(lines, "").alias("lines"),
        "learned_text",
        size("turns").cast("long").alias("n_turns"),
        length("learned_text").cast("long").alias("loss_chars"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )


def _merge_parts(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, hashers = Counter(), {name: sha256() for name in _HASH_SOURCE_COLUMNS}
        for part in parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for name, source_col in _HASH_SOURCE_COLUMNS.items():
                hashers[name].update(part[source_col].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield {"conv_id": conv_id, **counts, **digests}
