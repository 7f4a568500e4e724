"""Top-ranked rows per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, xxhash64


def aggregate_ranked(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)`` for struct or string aggregates such as ``max_by``.

    Spark uses sort-based aggregation for these. Grouping by the key hash first lets the sort
    compare a single number instead of long runs of identical market and asset names.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    values = struct(*(name for name in df.columns if name not in keys))
    max_rows_df = aggregate_ranked(
        df, keys, max_by(values, struct(*order_by)).alias("_winner")
    )
    return max_rows_df.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in column ``place``.

    Spark applies the limit before and after the shuffle, so a task shuffles at most ``n`` rows
    per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
