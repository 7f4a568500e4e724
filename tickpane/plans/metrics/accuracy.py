"""Accuracy checks for the published average volume and the values shown on dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tickpane.functions.numbers import fits_int64, floor_to, truncated_mean
from tickpane.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    from_micros,
    from_seconds,
    is_valid_epoch,
    to_micros,
)
from tickpane.functions.trades import BTC_USD_BUYS, TradeRule, is_valid_amount
from tickpane.operators.metrics import LONG_WINDOWS, archive_volume, volume_sum
from tickpane.operators.ranking import aggregate_ranked
from tickpane.operators.windows import SlidingWindow, count_of, merge_windows
from tickpane.sources.tables import STORE_WRITES, TRADE_HISTORY

_TIME_BASES = {"event": "ts", "arrival": "rts"}
_POLLS_PER_BLOCK = 1440


def time_basis_differences(
    history: DataFrame,
    rule: TradeRule = BTC_USD_BUYS,
    windows: SlidingWindow = LONG_WINDOWS,
) -> DataFrame:
    """Return windows whose count or average differs between event time and arrival time."""
    buys = history.filter(
        rule.matches() & is_valid_epoch(col("ts")) & is_valid_epoch(col("rts"))
    )
    unpivoted = buys.unpivot("total", list(_TIME_BASES.values()), "timed_by", "second")
    measures, output_columns = [], []
    for basis, time_column in _TIME_BASES.items():
        matches_basis = col("timed_by") == time_column
        count_name = f"{basis}_buys"
        sum_name = f"{basis}_sum"
        measures += [
            count_of(count_name, matches_basis),
            volume_sum(sum_name, matches_basis, archive_volume()),
        ]
        output_columns += [
            count_name,
            truncated_mean(col(sum_name), col(count_name)).alias(f"{basis}_avg"),
        ]
    return (
        merge_windows(unpivoted, col("second"), windows, measures)
        .select("window_end", *output_columns)
        .filter("event_buys != arrival_buys OR event_avg != arrival_avg")
    )


def hourly_volume_bias(history: DataFrame, rule: TradeRule = BTC_USD_BUYS) -> DataFrame:
    """Compute hourly average volume as published, without truncation, and in the quote asset.

    The published metric truncates, treats invalid totals as 0, and leaves the totals of
    reversed trades unconverted, even though they are denominated in the base asset.
    """
    qty = col("qty")
    price = col("price")
    total = col("total")
    is_reversed = rule.matches_reversed()
    quote_amount = when(is_reversed, qty).otherwise(qty * price)
    truncated_sum = volume_sum("whole_sum", lit(True), archive_volume()).of_rows
    return (
        history.filter(rule.matches() & is_valid_epoch(col("ts")))
        .groupBy(floor_to(col("ts"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("buys"),
            count_if(is_reversed).alias("reversed_buys"),
            count_if(~fits_int64(total)).alias("zeroed_buys"),
            truncated_mean(truncated_sum, count("*")).alias("published_avg"),
            avg(when(fits_int64(total), total).otherwise(0.0)).alias("plain_avg"),
            avg(
                when(is_valid_amount(price) & is_valid_amount(qty), quote_amount)
            ).alias("usd_avg"),
        )
        .withColumn("hour_start", from_seconds(col("hour_start")))
    )


def simulate_store_polls(
    writes: DataFrame, poll_interval_s: int = MINUTE, ttl_s: int = 30 * MINUTE
) -> DataFrame:
    """Simulate the values returned by each poll of a last-write-wins store.

    A value is visible while its age is below ``ttl_s``. ``is_regressed`` flags polls where a late
    write had overwritten a newer window. Writes are reduced to one row per key and poll, then
    sorted within time buckets, so no task sorts a key's raw writes or its full history.
    """
    interval_micros = poll_interval_s * MICROS
    ttl_micros = ttl_s * MICROS
    writes_with_poll = writes.withColumn(
        "written", to_micros(col("written_at"))
    ).withColumn("first_poll", -floor_to(-col("written"), interval_micros))
    changes = aggregate_ranked(
        writes_with_poll,
        ["metric_key", "first_poll"],
        F.max(struct("written", "write_id", "metric_value", "window_end")).alias(
            "shown"
        ),
        F.max("window_end").alias("newest_window"),
    )
    visible_until = least("next_change", col("shown.written") + ttl_micros)
    spans = _with_next_change(changes, _POLLS_PER_BLOCK * interval_micros).withColumn(
        "until", visible_until
    )
    first_poll = col("first_poll")
    until = col("until")
    step = lit(interval_micros).cast("bigint")
    poll_times = when(first_poll < until, sequence(first_poll, until - 1, step))
    is_regressed = coalesce(col("newest_window") > col("shown.window_end"), lit(False))
    return spans.withColumn("poll", explode(poll_times)).select(
        "metric_key",
        from_micros(col("poll")).alias("polled_at"),
        "shown.metric_value",
        "shown.window_end",
        is_regressed.alias("is_regressed"),
    )


def _with_next_change(changes: DataFrame, bucket_micros: int) -> DataFrame:
    """Add each key's ``next_change`` poll time and set ``newest_window`` to its running maximum."""
    bucket_start = floor_to(col("first_poll"), bucket_micros).alias("start")
    changes = changes.withColumn("block", struct("metric_key", bucket_start))
    across_buckets = Window.partitionBy("block.metric_key").orderBy("block.start")
    preceding_buckets = across_buckets.rowsBetween(Window.unboundedPreceding, -1)
    boundary_values = (
        changes.groupBy("block")
        .agg(F.min("first_poll").alias("first"), F.max("newest_window").alias("newest"))
        .select(
            "block",
            lead("first").over(across_buckets).alias("first_after"),
            F.max("newest").over(preceding_buckets).alias("newest_before"),
        )
    )
    within_bucket = Window.partitionBy("block").orderBy("first_poll")
    return changes.join(boundary_values, "block").withColumns(
        {
            "next_change": coalesce(
                lead("first_poll").over(within_bucket), "first_after"
            ),
            "newest_window": greatest(
                F.max("newest_window").over(within_bucket), "newest_before"
            ),
        }
    )


def time_basis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute windows where BTC-USD metrics differ between event and arrival time."""
    return time_basis_differences(TRADE_HISTORY.read(spark, data_dir))


def avg_volume_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published BTC-USD average with the true USD average for each hour."""
    return hourly_volume_bias(TRADE_HISTORY.read(spark, data_dir))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a dashboard's per-minute time series from the store's writes."""
    return simulate_store_polls(STORE_WRITES.read(spark, data_dir))
