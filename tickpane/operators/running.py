"""Running aggregates over ordered rows, without ever sorting a whole key in one task.

A window partitioned by instrument would send the busiest instrument to a single task. Instead,
rows are range-partitioned into roughly equal sizes, regardless of key boundaries. Each partition
is scanned independently, then combined with the key's totals from preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tickpane.operators.ranking import top_n_per_key
from tickpane.storage import materialize

PARTITION_COLUMN = "_part"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` and a function that merges two nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows; null if there are none."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort by ``keys`` and ``order_by``, adding the id as ``PARTITION_COLUMN``.

    Partition boundaries are non-deterministic: materialize the result if it is read twice.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return partitioned_df.withColumn(PARTITION_COLUMN, spark_partition_id())


def join_carryover(
    partitioned_df: DataFrame, carryover_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its key's carryover from preceding partitions.

    Only the first key in a partition can appear in preceding ones, so ``carryover_df`` has fewer
    rows than there are shuffle partitions, regardless of data size. This bounds the broadcast.
    """
    return partitioned_df.join(
        broadcast(carryover_df), [PARTITION_COLUMN, *keys], "left"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add columns that aggregate all preceding rows with the same key.

    Keys must not be null. Rows that tie on ``order_by`` cannot be split across partitions, so
    pre-aggregate them or add an id as a tiebreaker.
    """
    partitioned_df = materialize(range_partition(df, keys, order_by))
    preceding_frame = (Window.unboundedPreceding, -1)

    cross_partition_window = Window.partitionBy(*keys).orderBy(PARTITION_COLUMN)
    carryover_window = cross_partition_window.rowsBetween(*preceding_frame)
    totals_df = partitioned_df.groupBy(PARTITION_COLUMN, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover_df = totals_df.select(
        PARTITION_COLUMN,
        *keys,
        row_number().over(cross_partition_window).alias("_nth_part"),
        *(
            agg.aggregate(col(name)).over(carryover_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    ).filter(col("_nth_part") > 1)

    local_window = (
        Window.partitionBy(PARTITION_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    local_agg_df = _repartition_by_id(partitioned_df, partitioned_df).withColumns(
        {
            name: agg.aggregate(agg.value).over(local_window)
            for name, agg in aggregates.items()
        }
    )
    return join_carryover(local_agg_df, carryover_df, keys).select(
        *df.columns,
        *(
            agg.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    **offsets: int,
) -> DataFrame:
    """Add columns holding ``value`` at the given row offsets: positive to lead, negative to lag.

    This is ``lead`` and ``lag`` for groups of any size; ``order_by`` must be unique within a key.
    The few boundary rows at each end of a partition are replicated to neighboring partitions.
    """
    max_offset = max(map(abs, offsets.values()))
    partitioned_df = materialize(range_partition(df, keys, order_by))
    sort_cols = [*keys, *order_by]
    boundary_df = top_n_per_key(
        partitioned_df, [PARTITION_COLUMN], sort_cols, max_offset
    ).union(
        top_n_per_key(
            partitioned_df,
            [PARTITION_COLUMN],
            [desc(name) for name in sort_cols],
            max_offset,
        )
    )
    cross_partition_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(-max_offset, max_offset)
    )
    replicated_df = (
        boundary_df.drop("place")
        .distinct()
        .withColumn("_near", collect_set(PARTITION_COLUMN).over(cross_partition_window))
        .withColumn(
            PARTITION_COLUMN, explode(array_remove("_near", col(PARTITION_COLUMN)))
        )
        .select(*partitioned_df.columns, lit(True).alias("_lent"))
    )
    local_window = Window.partitionBy(PARTITION_COLUMN, *keys).orderBy(*order_by)
    return (
        _repartition_by_id(
            partitioned_df.withColumn("_lent", lit(False)).union(replicated_df),
            partitioned_df,
        )
        .withColumns(
            {
                name: lead(value, offset).over(local_window)
                for name, offset in offsets.items()
            }
        )
        .filter(~col("_lent"))
        .drop(PARTITION_COLUMN, "_lent")
    )


def _repartition_by_id(df: DataFrame, partitioned_df: DataFrame) -> DataFrame:
    """Repartition directly by partition id; hashing it would put several partitions in one task."""
    return df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), PARTITION_COLUMN
    )
