"""Latency between trade execution on the market and receipt by the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import HOUR, MICROS, from_seconds, is_valid_epoch
from tickpane.functions.trades import all_not_null, is_trade, lag_micros
from tickpane.sources.tables import TRADE_HISTORY

_PERCENTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def with_lag(history: DataFrame) -> DataFrame:
    """Filter to trades with a market and valid timestamps, and add trade-to-receipt ``lag_us``."""
    ts, rts = col("ts"), col("rts")
    valid_trades = history.filter(
        is_trade() & all_not_null("market") & is_valid_epoch(ts) & is_valid_epoch(rts)
    )
    return valid_trades.withColumn("lag_us", lag_micros())


def hourly_lag(history: DataFrame, late_threshold_s: int = 10) -> DataFrame:
    """Compute min, max and mean lag, and early and late counts, per market and hour received."""
    lag = col("lag_us")
    return (
        with_lag(history)
        .groupBy("market", floor_to(col("rts"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("trades"),
            F.min(lag).alias("min_lag_us"),
            F.max(lag).alias("max_lag_us"),
            avg(lag).alias("mean_lag_us"),
            count_if(lag < 0).alias("early_trades"),
            count_if(lag > late_threshold_s * MICROS).alias("late_trades"),
        )
        .withColumn("hour_start", from_seconds(col("hour_start")))
    )


def lag_percentiles(history: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate p50, p90 and p99 lag per market using mergeable sketches with bounded rank error."""
    estimates = percentile_approx(
        "lag_us", list(_PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        with_lag(history)
        .groupBy("market")
        .agg(
            count("*").alias("trades"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def feed_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed lag statistics per market."""
    return hourly_lag(TRADE_HISTORY.read(spark, data_dir))


def feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's median and tail lag to help tune allowed lateness."""
    return lag_percentiles(TRADE_HISTORY.read(spark, data_dir))
