"""Joins that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    last,
    struct,
    xxhash64,
)

from tickpane.functions.numbers import floor_to
from tickpane.storage import materialize

_TOLERANCES_PER_BLOCK = 8


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to an aggregate of any size that has one row per join key.

    Adaptive query execution broadcasts the aggregate if it is small, and otherwise splits skewed
    fact partitions across tasks. Skew splitting requires both sides to come directly from a
    shuffle, but an aggregate would reuse its own partitioning. Adding the key hash to the join
    condition forces a new shuffle of the aggregate. Keys are compared null-safely, as in grouping.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    hash_condition = xxhash64(*key_aliases) == xxhash64(*key_aliases.values())
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = facts.join(
        lookup.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    )
    return joined_df.drop(*key_aliases.values())


def with_group_total(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add ``group_total``, the sum of ``value`` over the row's group, for groups of any size.

    The input is read twice, so it is materialized to avoid recomputation.
    """
    df = materialize(df)
    return lookup_join(
        df, df.groupBy(*keys).agg(F.sum(value).alias("group_total")), keys
    )


def as_of_join(
    facts: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Join each fact to the latest quote for its key from 0 to ``tolerance`` seconds earlier.

    ``quotes`` must be unique on the keys and ``time_col``; its other columns are added, or null
    if no quote is within the tolerance. The lookup uses distinct fact timestamps grouped into
    time blocks, so window partition size is bounded by the tolerance, not by a key's row count.
    """
    ts = col(time_col)
    block_size = _TOLERANCES_PER_BLOCK * (tolerance + 1)
    value_cols = [name for name in quotes.columns if name not in (*keys, time_col)]
    covered_blocks = array_distinct(
        array(floor_to(ts, block_size), floor_to(ts + tolerance, block_size))
    )
    candidates_df = quotes.select(
        *keys,
        time_col,
        explode(covered_blocks).alias("_block"),
        struct(time_col, *value_cols).alias("_quote"),
    )
    fact_times_df = (
        facts.select(*keys, time_col)
        .distinct()
        .withColumn("_block", floor_to(ts, block_size))
    )
    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(time_col, col("_quote").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_quote = col("_latest")
    matched_df = (
        candidates_df.unionByName(fact_times_df, allowMissingColumns=True)
        .withColumn("_latest", last("_quote", ignorenulls=True).over(running_window))
        .filter(col("_quote").isNull() & (ts - latest_quote[time_col] <= tolerance))
        .select(
            *keys, time_col, *(latest_quote[name].alias(name) for name in value_cols)
        )
    )
    return lookup_join(facts, matched_df, [*keys, time_col], "left")
