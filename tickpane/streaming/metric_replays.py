"""Replay a stored topic through the metrics job, from the first record until all windows close."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickpane.operators.metrics import MetricSettings, Statistic
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.metrics import JobSettings, MetricsJob, TimeBasis

ARRIVAL_TIME_SETTINGS = JobSettings(time_basis=TimeBasis.ARRIVAL)


def _replay(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    settings: JobSettings,
    rebalance: bool,
) -> DataFrame:
    job = MetricsJob(spark, folder or scratch_folder(spark), settings)
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance))
    return job.results.read()


def _single_metric_settings(
    statistic: Statistic, metrics: MetricSettings
) -> JobSettings:
    single_metric = replace(metrics, statistics=(statistic,))
    return replace(
        ARRIVAL_TIME_SETTINGS, metrics=single_metric, job_name=f"trade-{statistic}"
    )


def trade_metrics_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: JobSettings = ARRIVAL_TIME_SETTINGS,
    rebalance: bool = True,
) -> DataFrame:
    """Stream the topic to compute the sliding average volume and maximum price of BTC-USD buys."""
    results = _replay(spark, data_dir, folder, settings, rebalance)
    return results.select("metric_key", "window_end", "metric_value")


def avg_volume_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    metrics: MetricSettings = MetricSettings(),
    rebalance: bool = True,
) -> DataFrame:
    """Stream only the average volume, with its message and buy counts and console line."""
    results = _replay(
        spark,
        data_dir,
        folder,
        _single_metric_settings(Statistic.VOLUME, metrics),
        rebalance,
    )
    avg_volume = col("value_text").cast("bigint").alias("avg_volume")
    return results.select("window_end", "messages", "buys", avg_volume, "line")


def max_price_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    metrics: MetricSettings = MetricSettings(),
    rebalance: bool = True,
) -> DataFrame:
    """Stream only the maximum price, with the formatted value that is stored and printed."""
    results = _replay(
        spark,
        data_dir,
        folder,
        _single_metric_settings(Statistic.PRICE, metrics),
        rebalance,
    )
    return results.select(
        "window_end", col("metric_value").alias("max_price"), "value_text"
    )


def event_time_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    wait_s: int = 10,
    rebalance: bool = True,
) -> DataFrame:
    """Stream both metrics by event time, quarantining late and future-dated messages."""
    settings = JobSettings(
        time_basis=TimeBasis.TRADE, wait_s=wait_s, job_name="by-trade-time"
    )
    return trade_metrics_job(spark, data_dir, folder, settings, rebalance)


def wall_clock_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    window_long: int = 20,
    rebalance: bool = True,
) -> DataFrame:
    """Stream both metrics by processing time, and sum their windows to reconcile message counts.

    The run blocks until the last window closes in real time, hence the shorter ``window_long``.
    """
    metrics = MetricSettings(window_long=window_long)
    settings = JobSettings(metrics, TimeBasis.CLOCK, job_name="by-the-clock")
    return (
        _replay(spark, data_dir, folder, settings, rebalance)
        .groupBy("metric_key")
        .agg(
            count("*").alias("window_count"),
            F.sum("messages").alias("messages"),
            F.sum("buys").alias("buys"),
        )
    )
