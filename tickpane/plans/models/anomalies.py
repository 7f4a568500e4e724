"""Anomaly scoring of feed windows against per-market baselines.

Three signals are monitored: trade count, lag and price range. A market's baseline is the median
and interquartile range of each signal, which are robust to the anomalies themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    from_seconds,
    is_valid_epoch,
    to_seconds,
)
from tickpane.functions.trades import INSTRUMENT_COLUMNS, is_valid_amount, lag_micros
from tickpane.operators.joins import lookup_join
from tickpane.operators.ranges import explode_range
from tickpane.operators.screening import filter_instrument_trades
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import materialize

# Lower bound on each signal's spread, so that small fluctuations in a very stable market do not
# cause false positives. For the rate it is the standard deviation of sqrt(Poisson count).
_MIN_SPREAD = {"rate": 0.5, "lag": 0.25, "move": 0.5}
_INTERQUARTILE_SIGMAS = 1.349
_TYPICAL_PRICE_MOVE = 0.005


def feed_windows(history: DataFrame, period_s: int = 5 * MINUTE) -> DataFrame:
    """Compute trade count, mean lag and maximum log price range per market and receive-time period.

    Every period from a market's first trade to the end of the archive is included, so that outages
    of any length appear in the result.
    """
    rts = col("rts")
    price = when(is_valid_amount(col("price")), col("price"))
    lag_s = lag_micros() / MICROS
    active_windows = materialize(
        filter_instrument_trades(history)
        .filter(is_valid_epoch(rts))
        .groupBy(*INSTRUMENT_COLUMNS, floor_to(rts, period_s).alias("start"))
        .agg(
            count("*").alias("trades"),
            F.sum(lag_s).alias("lag_sum"),
            count(lag_s).alias("lags"),
            log(F.max(price) / F.min(price)).alias("price_move"),
        )
        .groupBy("market", "start")
        .agg(
            F.sum("trades").alias("trades"),
            try_divide(F.sum("lag_sum"), F.sum("lags")).alias("mean_lag_s"),
            F.max("price_move").alias("price_move"),
        )
    )
    markets = active_windows.groupBy("market").agg(F.min("start").alias("first"))
    last_start = lit(active_windows.agg(F.max("start")).first()[0]).cast("bigint")
    return (
        explode_range(markets, "start", col("first"), last_start, period_s)
        .join(active_windows, ["market", "start"], "left")
        .select(
            "market",
            from_seconds(col("start")).alias("window_start"),
            zeroifnull("trades").alias("trades"),
            "mean_lag_s",
            "price_move",
        )
    )


def _scaled_signals() -> dict[str, Column]:
    """Return the signals, transformed to compress their long tails."""
    return {
        "rate": sqrt("trades"),
        "lag": asinh("mean_lag_s"),
        "move": log1p(col("price_move") / _TYPICAL_PRICE_MOVE),
    }


def fit_baselines(windows: DataFrame) -> DataFrame:
    """Compute each signal's quartiles per market. They can be stored to score later windows.

    Only hours with trades are used, since a long outage would otherwise become the baseline.
    """
    with_hour = windows.withColumn(
        "hour", floor_to(to_seconds(col("window_start")), HOUR)
    )
    baseline_windows = with_hour.join(
        with_hour.filter("trades > 0"), ["market", "hour"], "left_semi"
    )
    return baseline_windows.groupBy("market").agg(
        *(
            percentile_approx(signal, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
            for name, signal in _scaled_signals().items()
        )
    )


def score_windows(windows: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add a robust z-score per signal, the largest magnitude as ``anomaly_score``, and its signal.

    Z-scores are in standard deviations of baseline traffic; a null signal scores 0.
    """
    z_scores = {}
    for name, signal in _scaled_signals().items():
        q1, median, q3 = (col(f"{name}_quartiles")[index] for index in range(3))
        spread = greatest((q3 - q1) / _INTERQUARTILE_SIGMAS, lit(_MIN_SPREAD[name]))
        z_scores[f"{name}_z"] = zeroifnull((signal - median) / spread)
    abs_scores = [
        struct(F.abs(f"{name}_z").alias("score"), lit(name).alias("signal"))
        for name in _scaled_signals()
    ]
    max_deviation = greatest(*abs_scores)
    return (
        lookup_join(windows, baselines, ["market"], "left")
        .withColumns(z_scores)
        .select(
            *windows.columns,
            *z_scores,
            max_deviation["score"].alias("anomaly_score"),
            when(max_deviation["score"] > 0, max_deviation["signal"]).alias(
                "main_signal"
            ),
        )
    )


def anomaly_scores(history: DataFrame) -> DataFrame:
    """Score each market's five-minute windows against that market's full history."""
    windows = materialize(feed_windows(history))
    return score_windows(windows, fit_baselines(windows))


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive for bursts, outages, lag and price spikes."""
    return anomaly_scores(TRADE_HISTORY.read(spark, data_dir))
