"""An exact Jaccard self-join of documents, as a blocked product of their incidence matrix.

Rows of the matrix are distinct shingle sets and columns are shingles, so its product with its
transpose holds the size of every intersection. Bounds derived from the set sizes prune most of
that product before it is computed:

- Overlap filtering: at threshold t, a set of size n can match only if at least t * n of its
  shingles occur in other sets. Other rows are dropped, and so are columns with a single entry.
- Prefix filtering: with columns sorted by ascending frequency, two matching sets share one of the
  first n - t * n + 1 of each, their *prefixes*. Rows are partitioned into *tiles* of bounded size,
  and a row is multiplied only with the tiles in which one of its prefix columns occurs.

A task multiplies two tiles and returns a spanning forest of the matches and a count per row, never
the pairs. Identical sets collapse into one weighted row. A large group of near duplicates spans
many tiles, and is first multiplied with one *pivot* row: rows that are similar enough to the pivot
skip pairwise comparison with each other.
"""

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickpane.llm.kernels.sparse_product import iter_overlap_strips, union_edges
from tickpane.llm.shingles import build_shingle_sets
from tickpane.llm.support.components import connected_components
from tickpane.llm.support.staging import (
    Staging,
    persist_to_scratch,
    document_join_condition,
)

_MAX_TILE_ROWS = 1024
_NONE = -1


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``tile_entries`` is the approximate limit on matrix entries per tile. It doesn't affect results.
    """

    shingle_words: int = 5
    threshold: Fraction | float = Fraction(4, 5)
    tile_entries: int = 2**18

    def __post_init__(self) -> None:
        # Parse floats from their decimal representation, so that ties at the threshold are exact.
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def halfway(self) -> "Similarity":
        """Return a copy with the threshold raised halfway to 1.

        By the triangle inequality, two sets that match a third at the raised threshold also match
        each other at the original one.
        """
        return replace(self, threshold=(1 + self.threshold) / 2)

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def links(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return a mask of the set pairs that meet the threshold, using exact arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps * (numerator + denominator) >= size_sums * numerator


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``component_id`` is the minimum id in the row's connected component, including its own, and
    ``n_links`` is the number of other rows it matches. A null text or one without words has an
    empty set and matches nothing. Each row is a document, so duplicate rows match each other. A row
    with a null id matches like any other, but is ignored when choosing the component id. Texts may
    have any length, empty input returns no rows, and other columns are ignored.
    """
    components = _find_components(docs, similarity, to_pivot=similarity.halfway())
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`jaccard_join` component, unchanged.

    Match counts are not needed here, so any row that matches a pivot skips comparison within its
    group.
    """
    members = _find_components(docs, similarity, to_pivot=similarity).filter(
        col("is_first").isNotNull()
    )
    members = persist_to_scratch(
        members.select("doc_id", "variant", "is_first").distinct()
    )
    joined = docs.join(members, document_join_condition(docs, members), "left").select(
        struct(docs["*"]).alias("doc"), members["*"]
    )
    representatives = joined.filter("is_first").dropDuplicates(["doc_id", "variant"])
    return (
        joined.filter(col("is_first").isNull()).union(representatives).select("doc.*")
    )


def _find_components(
    docs: DataFrame, similarity: Similarity, to_pivot: Similarity
) -> DataFrame:
    with Staging(docs.sparkSession) as staging:
        shingle_sets = build_shingle_sets(
            docs, similarity.shingle_words, similarity.least_overlap, staging
        )
        candidates = shingle_sets.filter(col("digest").isNotNull())
        sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "variant")
        distinct_sets = candidates.groupBy("digest", "size").agg(
            first("shingles").alias("shingles"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
        distinct_sets = staging.table(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        rows = _build_matrix_rows(distinct_sets, similarity, staging)
        edges = _build_edges(rows, similarity, to_pivot, staging)

        degrees = edges.groupBy("node").agg(F.sum("degree").alias("degree"))
        nodes = (
            distinct_sets.select("node", "digest", "copies", "first")
            .join(connected_components(edges, staging), "node", "left")
            .join(degrees, "node", "left")
        )
        nodes = staging.table(nodes.withColumn("root", coalesce("root", "node")))
        representatives = staging.table(
            nodes.groupBy("root").agg(F.min("first").alias("head"))
        )
        doc_cols = ["doc_id", "variant", col("size").alias("n_shingles")]
        members = candidates.join(nodes.join(representatives, "root"), "digest").select(
            *doc_cols,
            col("head.doc_id").alias("component_id"),
            (col("copies") - 1 + coalesce("degree", lit(0))).alias("n_links"),
            (sort_key == col("head")).alias("is_first"),
        )
        singletons = shingle_sets.filter(col("digest").isNull()).select(
            *doc_cols, "doc_id", lit(0), lit(None)
        )
        return persist_to_scratch(members.union(singletons))


def _build_matrix_rows(
    shingle_sets: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Return the sets that pass the overlap filter, with shared ``columns`` and a ``prefix``."""
    entries = shingle_sets.select("node", explode("shingles").alias("column"))
    column_counts = staging.table(entries.groupBy("column").count().filter("count > 1"))
    sorted_columns = sort_array(collect_list(struct("count", "column")))["column"]
    rows = (
        entries.join(column_counts, "column")
        .groupBy("node")
        .agg(sorted_columns.alias("columns"))
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    min_overlap = expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    slack = F.size("columns") - min_overlap
    rows = rows.join(shingle_sets.select("node", "size", "copies"), "node").filter(
        slack >= 0
    )
    # The dropped columns are the least frequent, so they shorten the prefix.
    return staging.table(rows.withColumn("prefix", F.slice("columns", 1, slack + 1)))


def _build_edges(
    rows: DataFrame, similarity: Similarity, to_pivot: Similarity, staging: Staging
) -> DataFrame:
    """Return ``(node, other)`` edges spanning the match graph, with partial ``degree`` counts."""
    prefixes = rows.select("node", explode("prefix").alias("column"))
    assignments = _assign_tiles(rows, prefixes, similarity, staging)

    sentinel = lit(_NONE).cast("long")
    skewed = assignments.filter("crowded AND node != pivot")
    member_routes = skewed.select(
        "node", sentinel.alias("anchor"), "tile", sentinel.alias("target")
    )
    pivot_routes = skewed.select("pivot", sentinel, sentinel, "tile").distinct()
    pivot_matches = _multiply(rows, member_routes.union(pivot_routes), to_pivot).filter(
        "node != other"
    )
    anchors = pivot_matches.select("node", col("other").alias("anchor"))
    anchors = staging.table(anchors.join(rows.select("node", "copies"), "node"))
    totals = staging.table(
        anchors.groupBy("anchor").agg(F.sum("copies").alias("total"))
    )
    implied_edges = anchors.join(totals, "anchor").selectExpr(
        "node", "anchor", "total - copies"
    )

    anchored = assignments.join(anchors, "node", "left").fillna({"anchor": _NONE})
    computed_edges = _multiply(
        rows, _route_to_tiles(prefixes, anchored, staging), similarity
    )
    return staging.table(computed_edges.union(implied_edges))


def _multiply(rows: DataFrame, routes: DataFrame, similarity: Similarity) -> DataFrame:
    """Group the routed rows by tile pair and find the matches in each group."""

    def process_block(block: pa.Table) -> pa.Table:
        return _multiply_block(block, similarity)

    tile_pair = {"low": least("tile", "target"), "high": greatest("tile", "target")}
    blocks = (
        routes.withColumns(tile_pair)
        .join(rows.drop("prefix"), "node")
        .groupBy(*tile_pair)
    )
    return blocks.applyInArrow(process_block, "node long, other long, degree long")


def _assign_tiles(
    rows: DataFrame, prefixes: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Assign each row a ``tile``. Any assignment is correct; this one co-locates likely matches.

    A row's ``pivot`` is the row with the fewest unshared columns among those that share a prefix
    column with it. Small pivot groups share tiles, and large (``crowded``) ones get their own.
    """
    rank = struct((col("size") - F.size("columns")).alias("own"), "node")
    ranked = rows.select(explode("prefix").alias("column"), rank.alias("rank"))
    min_ranks = staging.table(ranked.groupBy("column").agg(F.min("rank").alias("rank")))
    pivots = prefixes.join(min_ranks, "column").groupBy("node")
    pivots = pivots.agg(F.min("rank")["node"].alias("pivot"))
    weight = greatest("size", lit(similarity.tile_entries // _MAX_TILE_ROWS))
    pivots = staging.table(
        pivots.join(rows.select("node", weight.alias("weight")), "node")
    )
    load = F.sum("weight") / similarity.tile_entries
    loads = staging.table(pivots.groupBy("pivot").agg(load.alias("load")))
    num_shared_tiles = int(pivots.agg(load).first()[0] or 0) + 1
    is_skewed = col("load") > 0.25
    salted_tile = _hash_bucket(
        xxhash64("pivot", _hash_bucket("node", ceil("load"))), 2**62
    )
    tile = when(is_skewed, salted_tile).otherwise(
        _hash_bucket("pivot", num_shared_tiles)
    )
    with_load = pivots.join(loads, "pivot")
    return with_load.select(
        "node", "pivot", is_skewed.alias("crowded"), tile.alias("tile")
    )


def _hash_bucket(key: Column | str, choices: Column | int) -> Column:
    return pmod(xxhash64(key), choices)


def _route_to_tiles(
    prefixes: DataFrame, assignments: DataFrame, staging: Staging
) -> DataFrame:
    """Route each row to the ``target`` tiles with a candidate outside its ``anchor`` group."""
    entries = staging.table(
        prefixes.join(assignments.select("node", "tile", "anchor"), "node")
    )
    targets = entries.select(
        "column", col("anchor").alias("camp"), col("tile").alias("target")
    )
    targets = staging.table(targets.distinct())
    anchor_groups = staging.table(targets.select("column", "camp").distinct())
    candidate_groups = entries.join(anchor_groups, "column").filter(
        f"anchor = {_NONE} OR anchor != camp"
    )
    routes = candidate_groups.join(targets, ["column", "camp"])
    return routes.select("node", "anchor", "tile", "target").distinct()


def _multiply_block(block: pa.Table, similarity: Similarity) -> pa.Table:
    """Find matches between two tiles, or within one, excluding pairs that share an ``anchor``."""
    is_low = pc.equal(block["tile"], block["low"])
    low_rows = block.filter(is_low)
    high_rows = block.filter(pc.invert(is_low))
    block = pa.concat_tables([low_rows, high_rows]).combine_chunks()
    on_diagonal = block["low"][0] == block["high"][0]
    right_offset, right_rows = (
        (0, low_rows) if on_diagonal else (len(low_rows), high_rows)
    )
    col_names = "node", "size", "copies", "anchor"
    node, size, copies, anchor = (block[name].to_numpy() for name in col_names)
    roots = np.arange(len(block))
    degree = np.zeros(len(block), np.int64)
    operands = (
        low_rows["columns"].combine_chunks(),
        right_rows["columns"].combine_chunks(),
    )
    for strip, overlaps in iter_overlap_strips(*operands):
        is_match = similarity.links(overlaps, size[strip, None] + size[right_offset:])
        src, dst = np.nonzero(is_match)
        src, dst = src + strip.start, dst + right_offset
        is_new = (src < dst) & ((anchor[src] == _NONE) | (anchor[src] != anchor[dst]))
        src, dst = src[is_new], dst[is_new]
        np.add.at(degree, src, copies[dst])
        np.add.at(degree, dst, copies[src])
        union_edges(roots, src, dst)
    return pa.table({"node": node, "other": node[roots], "degree": degree}).filter(
        degree > 0
    )
