"""Gap detection for integer sequences that should be contiguous."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    getbit,
    inline,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    zip_with,
)

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT

# Non-negative numbers are compared within nested blocks, computed by these right shifts.
# Each block holds at most 2^16 numbers or child blocks, regardless of key skew.
BLOCK_SHIFTS = (16, 32, 48, 63)


def build_bitmaps(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Encode each key's distinct numbers as bitmaps: bit i of ``bits`` represents ``base + i``.

    Dense sequences shrink up to 64x before the shuffle. The ``rows`` count includes duplicates.
    """
    position = col(seq_col).bitwiseAND(_WORD_BITS - 1)
    mask = call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
    base = (col(seq_col) - position).alias("base")
    return df.groupBy(*keys, base).agg(
        bit_or(mask).alias("bits"), count("*").alias("rows")
    )


def _set_bit_positions(bits: Column) -> Column:
    positions = sequence(lit(0), lit(_WORD_BITS - 1))
    return F.filter(positions, lambda position: getbit(bits, position) == 1)


def bitmaps_to_runs(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert :func:`build_bitmaps` output to runs ``low..high``, split at multiples of 64."""
    bits = col("bits")
    starts = _set_bit_positions(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    ends = _set_bit_positions(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1))))
    runs = zip_with(
        starts,
        ends,
        lambda start, end: struct(
            (col("base") + start).alias("low"), (col("base") + end).alias("high")
        ),
    )
    return bitmaps.select(*keys, inline(runs))


def runs_with_predecessors(
    df: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Return runs of non-negative numbers, each with the ``previous`` number for its key.

    Runs come from :func:`bitmaps_to_runs`. A block's first run is resolved in its parent block.
    """
    pending_df = bitmaps_to_runs(build_bitmaps(df, keys, seq_col), keys).withColumn(
        "reach", col("high")
    )
    resolved_dfs = []
    for shift in BLOCK_SHIFTS:
        pending_df = pending_df.withColumn("_block", shiftright("low", shift))
        previous = lag("reach").over(Window.partitionBy("_block", *keys).orderBy("low"))
        lagged_df = pending_df.select(*keys, "low", "high", previous.alias("previous"))
        resolved_dfs.append(lagged_df.filter("previous IS NOT NULL"))
        pending_df = pending_df.groupBy("_block", *keys).agg(
            F.min("low").alias("low"),
            F.min("high").alias("high"),
            F.max("reach").alias("reach"),
        )
    return reduce(DataFrame.union, resolved_dfs).union(
        pending_df.select(*keys, "low", "high", lit(None))
    )


def find_missing_ranges(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Return the gaps ``first_missing..last_missing`` between each key's non-negative numbers."""
    runs_df = runs_with_predecessors(df, keys, seq_col).filter("previous < low - 1")
    return runs_df.selectExpr(
        *keys, "previous + 1 AS first_missing", "low - 1 AS last_missing"
    )
