"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's neighbours never have to be collected in one
task. The number of steps grows only logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tickpane.llm.support.staging import Staging


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Input edges connect ``node`` and ``other``. Nodes that are their own root are omitted.
    """
    edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = staging.table(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = staging.table(_large_star(edges, staging))
        edges = staging.table(_small_star(edges, staging))
    return edges


def _min_neighbours(edges: DataFrame, staging: Staging) -> DataFrame:
    # Materialize first: Spark cannot optimize a skew join if a side aggregates after its shuffle.
    return staging.table(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame, staging: Staging) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges, staging).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, staging: Staging) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges, staging), "node")
    return joined.select(source.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("has_root")).union(
        edges.select("root", lit(False))
    )
    violates_star = bool_or("has_root") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
