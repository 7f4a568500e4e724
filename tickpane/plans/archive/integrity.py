"""Data quality checks for feed guarantees: consistent totals, unique ids and gapless sequences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    last,
    length,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    substr,
    when,
)

from tickpane.functions.numbers import is_finite
from tickpane.functions.times import is_valid_epoch
from tickpane.functions.trades import (
    INSTRUMENT_COLUMNS,
    TRADE_KEY_COLUMNS,
    all_not_null,
    is_trade,
)
from tickpane.operators.ranking import aggregate_ranked
from tickpane.operators.screening import filter_instrument_trades
from tickpane.operators.sequences import BLOCK_SHIFTS, find_missing_ranges
from tickpane.sources.tables import TRADE_HISTORY

_SEQUENCE_COUNT_COLUMNS = (
    "trades",
    "numbers",
    "repeated_numbers",
    "conflicting_numbers",
)


def count_total_mismatches(history: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Count trades per instrument whose total differs from quantity times price.

    ``tolerance`` is relative to the total. Trades with a null or non-finite amount are counted
    as ``unchecked``.
    """
    qty = col("qty")
    price = col("price")
    total = col("total")
    has_finite_amounts = is_finite(qty) & is_finite(price) & is_finite(total)
    abs_error = F.abs(total - qty * price)
    violation = when(
        has_finite_amounts & (abs_error > tolerance * F.abs(total)), abs_error
    )
    return (
        history.filter(is_trade())
        .groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            count("*").alias("trades"),
            (count("*") - count_if(has_finite_amounts)).alias("unchecked"),
            count(violation).alias("violations"),
            F.max(violation).alias("worst_gap"),
        )
    )


def _sequenced_trades(history: DataFrame) -> DataFrame:
    return filter_instrument_trades(history).filter(col("ccseq") >= 0)


def find_sequence_gaps(history: DataFrame) -> DataFrame:
    """Return each contiguous range of missing sequence numbers per instrument, with its length."""
    gaps = find_missing_ranges(_sequenced_trades(history), INSTRUMENT_COLUMNS, "ccseq")
    return gaps.withColumn("missing", col("last_missing") - col("first_missing") + 1)


def count_sequence_anomalies(history: DataFrame) -> DataFrame:
    """Count duplicate or conflicting sequence numbers and trade time regressions per instrument.

    Trades are first summarized per sequence number. Adjacent summaries are then merged in
    progressively larger blocks, so no task has to sort all rows of a high-volume instrument.
    """
    content = struct("trade_id", "qty", "price")
    min_valid_ts = F.min(when(is_valid_epoch(col("ts")), col("ts")))
    summaries = aggregate_ranked(
        _sequenced_trades(history),
        [*INSTRUMENT_COLUMNS, "ccseq"],
        count("*").alias("trades"),
        lit(1).alias("numbers"),
        (count("*") > 1).cast("int").alias("repeated_numbers"),
        (F.min(content) != F.max(content)).cast("int").alias("conflicting_numbers"),
        lit(0).alias("backward_steps"),
        lit(0).alias("worst_step_s"),
        min_valid_ts.alias("first_time"),
        min_valid_ts.alias("last_time"),
    )
    for shift in BLOCK_SHIFTS:
        summaries = _merge_adjacent_summaries(summaries, shift)
    return summaries.select(
        *INSTRUMENT_COLUMNS, *_SEQUENCE_COUNT_COLUMNS, "backward_steps", "worst_step_s"
    )


def _merge_adjacent_summaries(summaries: DataFrame, shift: int) -> DataFrame:
    """Merge the summaries in each sequence number block, counting time regressions between them."""
    preceding_window = (
        Window.partitionBy("block", *INSTRUMENT_COLUMNS)
        .orderBy("ccseq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    regression_s = last("last_time", ignorenulls=True).over(preceding_window) - col(
        "first_time"
    )
    timestamped_seq = when(col("first_time").isNotNull(), col("ccseq"))
    return (
        summaries.withColumn("block", shiftright("ccseq", shift))
        .withColumn("step_back", regression_s)
        .groupBy("block", *INSTRUMENT_COLUMNS)
        .agg(
            F.min("ccseq").alias("ccseq"),
            *(F.sum(name).alias(name) for name in _SEQUENCE_COUNT_COLUMNS),
            (F.sum("backward_steps") + count_if(col("step_back") > 0)).alias(
                "backward_steps"
            ),
            F.max(greatest("worst_step_s", "step_back")).alias("worst_step_s"),
            min_by("first_time", timestamped_seq).alias("first_time"),
            max_by("last_time", timestamped_seq).alias("last_time"),
        )
    )


def find_duplicate_ids(history: DataFrame) -> DataFrame:
    """Return the trade ids that occur more than once within an instrument.

    A single version indicates redelivery; multiple versions indicate corrections. ``clock_made``
    flags ids that the feed generated from the epoch second and a three-digit counter. These can
    collide, so their duplicates may be different trades.
    """
    trade_id = col("trade_id")
    versions = (
        history.filter(is_trade() & all_not_null(*TRADE_KEY_COLUMNS))
        .groupBy(*TRADE_KEY_COLUMNS, "flags", "ts", "qty", "price")
        .agg(
            count("*").alias("copies"),
            F.min("rts").alias("first_rts"),
            F.max("rts").alias("last_rts"),
        )
    )
    ts_prefix = col("ts").cast("string")
    counter = substr(trade_id, length(ts_prefix) + 1)
    is_synthetic_id = trade_id.startswith(ts_prefix) & counter.rlike(r"\A[0-9]{3}\z")
    return (
        versions.groupBy(*TRADE_KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_rts").alias("first_rts"),
            F.max("last_rts").alias("last_rts"),
            coalesce(bool_or(is_synthetic_id), lit(False)).alias("clock_made"),
        )
        .filter(col("copies") > 1)
    )


def total_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the archive's totals equal quantity times price."""
    return count_total_mismatches(TRADE_HISTORY.read(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sequence number ranges to backfill in the archive."""
    return find_sequence_gaps(TRADE_HISTORY.read(spark, data_dir))


def sequence_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check sequence numbers for uniqueness and consistency with trade time order."""
    return count_sequence_anomalies(TRADE_HISTORY.read(spark, data_dir))


def duplicate_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trade ids as redeliveries, corrections or possible collisions."""
    return find_duplicate_ids(TRADE_HISTORY.read(spark, data_dir))
