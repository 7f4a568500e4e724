"""Epoch-aligned sliding window aggregations for batch DataFrames."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import from_seconds

_WINDOW_LENGTHS_PER_BLOCK = 16


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of ``size`` seconds that start at every multiple of ``slide``.

    The size need not be a multiple of the slide. If it is smaller, the windows leave gaps.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if self.size < 1 or self.slide < 1:
            raise ValueError(
                f"window size and slide must be at least 1 second, got {self}"
            )

    @property
    def pane(self) -> int:
        """Pane length in seconds: the longest epoch-aligned interval no window boundary splits."""
        return math.gcd(self.size, self.slide)

    def last_end(self, epoch_s: int) -> int:
        """Return the end of the last window that starts at or before ``epoch_s``."""
        return epoch_s - epoch_s % self.slide + self.size


@dataclass(frozen=True, eq=False)
class KeyedSlidingWindow:
    """Like :class:`SlidingWindow`, but with size and slide derived from the grouping keys."""

    size: Column
    slide: Column


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate whose partial results can be merged into the result for a full window."""

    name: str
    of_rows: Column
    merge: Callable[[Column], Column]

    def partial(self) -> Column:
        """Return the partial aggregate expression over raw rows."""
        return self.of_rows.alias(self.name)

    def merged(self) -> Column:
        """Return the expression that merges partial aggregates."""
        return self.merge(col(self.name)).alias(self.name)


def count_of(name: str, condition: Column | None = None) -> Measure:
    """Create a measure that counts rows, optionally only those matching ``condition``."""
    return Measure(
        name, count("*") if condition is None else count_if(condition), F.sum
    )


def sum_of(name: str, value: Column) -> Measure:
    """Create a measure for the sum of ``value``."""
    return Measure(name, F.sum(value), F.sum)


def min_of(name: str, value: Column) -> Measure:
    """Create a measure for the minimum of ``value``."""
    return Measure(name, F.min(value), F.min)


def max_of(name: str, value: Column) -> Measure:
    """Create a measure for the maximum of ``value``."""
    return Measure(name, F.max(value), F.max)


def window_ends(epoch_s: Column, size: Column | int, slide: Column | int) -> Column:
    """Return the ends, in epoch seconds, of all windows containing ``epoch_s``, or null if none."""
    first_end = floor_to(epoch_s - size, slide) + slide + size
    last_end = floor_to(epoch_s, slide) + size
    return when(
        first_end <= last_end, sequence(first_end, last_end, lit(slide).cast("bigint"))
    )


def aggregate_windows(
    df: DataFrame,
    epoch_s: Column,
    window: SlidingWindow,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute arbitrary aggregates per key and ``window_end`` for non-empty windows.

    Every row is exploded into each of its windows. Prefer :func:`merge_windows` when the
    aggregates are mergeable.
    """
    return _aggregate_per_window(
        _explode_windows(df, epoch_s, window), aggregates, keys
    )


def merge_windows(
    df: DataFrame,
    epoch_s: Column,
    window: SlidingWindow,
    measures: Sequence[Measure],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute mergeable measures per key and ``window_end`` for non-empty windows.

    Each row is aggregated once, into its pane, and only the panes are exploded into the windows
    that overlap them (Li et al., "No pane, no gain", SIGMOD Record 2005).
    """
    panes = aggregate_into_panes(df, epoch_s, window, measures, keys)
    return aggregate_panes_by_window(
        panes, window, [measure.merged() for measure in measures], keys
    )


def aggregate_into_panes(
    df: DataFrame,
    epoch_s: Column,
    window: SlidingWindow,
    measures: Sequence[Measure],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute partial aggregates per key and ``pane``, the pane's start in epoch seconds."""
    pane = floor_to(epoch_s, window.pane).alias("pane")
    return df.groupBy(*keys, pane).agg(*(measure.partial() for measure in measures))


def aggregate_panes_by_window(
    panes: DataFrame,
    window: SlidingWindow | KeyedSlidingWindow,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate panes per key and ``window_end``. Input rows must be unique by key and ``pane``.

    Panes are repartitioned into the one or two time blocks in which their windows end, and only
    then exploded into windows. This avoids shuffling the per-window rows, and each block spans a
    fixed number of panes.
    """
    pane = col("pane")
    block_s = _WINDOW_LENGTHS_PER_BLOCK * window.size
    blocks = array(floor_to(pane, block_s), floor_to(pane + window.size, block_s))
    # Use an explicit partition count, or AQE would coalesce partitions by their pre-explode size.
    num_partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_panes = panes.withColumn("_block", explode(array_distinct(blocks)))
    exploded = _explode_windows(
        block_panes.repartition(num_partitions, "_block", *keys), pane, window
    )
    ending_in_block = exploded.filter(
        floor_to(col("window_end"), block_s) == col("_block")
    )
    return _aggregate_per_window(ending_in_block, aggregates, ["_block", *keys]).drop(
        "_block"
    )


def _explode_windows(
    df: DataFrame, epoch_s: Column, window: SlidingWindow | KeyedSlidingWindow
) -> DataFrame:
    ends = window_ends(epoch_s, window.size, window.slide)
    return df.withColumn("window_end", explode(ends))


def _aggregate_per_window(
    exploded: DataFrame, aggregates: Sequence[Column], keys: Sequence[str]
) -> DataFrame:
    aggregated = exploded.groupBy(*keys, "window_end").agg(*aggregates)
    return aggregated.withColumn("window_end", from_seconds(col("window_end")))
