"""Explode ranges of any length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

_VALUES_PER_BLOCK = 4096


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, step: Column | int = 1
) -> DataFrame:
    """Emit one row per value from ``first`` to ``last`` inclusive, or none if ``last < first``.

    Ranges are first split into blocks and repartitioned, so a long range is spread across tasks
    and never builds a large array.
    """
    step = lit(step).cast("bigint")
    block_start = col("_start")
    block_starts = when(first <= last, sequence(first, last, step * _VALUES_PER_BLOCK))
    # Without an explicit count, Spark would coalesce partitions based on their pre-explode size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = df.withColumn("_start", explode(block_starts)).repartition(n_partitions)
    values = sequence(
        block_start, least(last, block_start + step * (_VALUES_PER_BLOCK - 1)), step
    )
    return blocks_df.withColumn(output_col, explode(values)).drop("_start")
