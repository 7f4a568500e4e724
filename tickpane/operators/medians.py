"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from tickpane.functions.numbers import int_div
from tickpane.operators.running import running_sum, with_running_aggregates


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, size_col: str
) -> DataFrame:
    """Return ``size_col`` and the interpolated ``median`` of ``value_col`` for each key.

    ``size_col`` must hold the row count of each row's group. The built-in median collects a
    group's values in one task's memory; this version ranks the distinct values across tasks.
    """
    counts_df = df.groupBy(*keys, size_col, value_col).agg(count("*").alias("_copies"))
    ranked_df = with_running_aggregates(
        counts_df, keys, [value_col], _below=running_sum(col("_copies"))
    )
    lower_middle = int_div(col(size_col) - 1, 2)
    upper_middle = int_div(col(size_col), 2)
    return (
        ranked_df.filter(col("_below") <= upper_middle)
        .filter(col("_below") + col("_copies") > lower_middle)
        .groupBy(*keys, size_col)
        .agg(avg(value_col).alias("median"))
    )
