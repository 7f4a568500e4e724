"""Message delivery reports: feeder-to-topic reconciliation, partition skew and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickpane.functions.numbers import floor_to
from tickpane.functions.payloads import payload_bytes, payload_digest
from tickpane.functions.times import is_valid_epoch, to_seconds
from tickpane.functions.trades import is_trade
from tickpane.operators.decode import decode
from tickpane.operators.running import running_max, with_running_aggregates
from tickpane.operators.sequences import build_bitmaps
from tickpane.sources.tables import FEED_FRAMES, TOPIC_RECORDS

ALLOWED_LATENESS_S = (0, 1, 2, 5, 10, 30, 60, 300, 3600)


def reconcile(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Return landed payloads with fewer (``lost``) or more (``doubled``) records than frames.

    Frames have a shorter retention period than topic records, so records older than the first
    frame are excluded. Both sides are counted by digest to avoid shuffling the payloads.
    """
    frame_counts = frames.groupBy(payload_digest().alias("digest")).agg(
        F.min("frame_id").alias("first_frame_id"),
        F.min("received_at").alias("first_received_at"),
        count_distinct("frame_id").alias("frames"),
    )
    record_counts = (
        records.filter(
            col("arrived_at") >= frames.select(F.min("received_at")).scalar()
        )
        .groupBy(payload_digest().alias("digest"))
        .agg(count("*").alias("record_count"))
    )
    expected = col("frames")
    actual = col("record_count")
    return (
        frame_counts.join(record_counts, "digest", "left")
        .withColumn("record_count", zeroifnull(actual))
        .filter(expected != actual)
        .withColumn("status", when(actual < expected, "lost").otherwise("doubled"))
        .drop("digest")
    )


def partition_load(records: DataFrame, burst_window_s: int = 5) -> DataFrame:
    """Compute each partition's size, offset range and gaps, peak burst and ratio to mean load."""
    window_start = floor_to(to_seconds(col("arrived_at")), burst_window_s)
    window_stats = records.groupBy("partition_no", window_start).agg(
        count("*").alias("records"),
        F.sum(payload_bytes()).alias("bytes"),
        F.min("offset_no").alias("low"),
        F.max("offset_no").alias("high"),
    )
    partition_stats = window_stats.groupBy("partition_no").agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("byte_count"),
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        F.max("records").alias("peak_records"),
    )
    offset_counts = (
        build_bitmaps(records, ["partition_no"], "offset_no")
        .groupBy("partition_no")
        .agg(F.sum(bit_count("bits")).alias("offsets"))
    )
    mean_records = records.groupBy("partition_no").count().select(avg("count")).scalar()
    missing_offsets = col("last_offset") - col("first_offset") - (col("offsets") - 1)
    return partition_stats.join(offset_counts, "partition_no").select(
        "partition_no",
        "record_count",
        "byte_count",
        "first_offset",
        "last_offset",
        missing_offsets.alias("missing_offsets"),
        "peak_records",
        (col("record_count") / mean_records).alias("load_ratio"),
    )


def late_trade_rates(
    records: DataFrame, thresholds_s: Sequence[int] = ALLOWED_LATENESS_S
) -> DataFrame:
    """Count the trades an event-time job would drop at each allowed lateness threshold.

    A trade's lateness is how far its event time is behind the maximum event time seen before it
    arrived, across all partitions.
    """
    arrivals = (
        decode(records, "ts")
        .filter(is_trade() & is_valid_epoch(col("ts")))
        .groupBy("msg_type", "arrived_at", "ts")
        .agg(count("*").alias("trades"))
    )
    # Break arrival time ties by event time, so simultaneous arrivals cannot make each other late.
    with_max_ts = with_running_aggregates(
        arrivals, ["msg_type"], ["arrived_at", "ts"], newest=running_max(col("ts"))
    )
    lateness = greatest(col("newest") - col("ts"), lit(0))
    threshold_stats = [
        struct(
            lit(threshold).alias("allowance_s"),
            zeroifnull(F.sum("trades")).alias("trades"),
            zeroifnull(F.sum(when(lateness > threshold, col("trades")))).alias(
                "late_trades"
            ),
        )
        for threshold in thresholds_s
    ]
    return (
        with_max_ts.agg(array(*threshold_stats).alias("report"))
        .select(inline("report"))
        .withColumn("late_share", zeroifnull(try_divide("late_trades", "trades")))
    )


def relay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages lost or duplicated by the feeder's unacknowledged sends."""
    return reconcile(
        FEED_FRAMES.read(spark, data_dir), TOPIC_RECORDS.read(spark, data_dir)
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load and skew across the topic's partitions."""
    return partition_load(TOPIC_RECORDS.read(spark, data_dir))


def lateness_allowance_report(
    spark: SparkSession, data_dir: str, rebalance: bool = True
) -> DataFrame:
    """Report how many trades would be dropped at each allowed lateness threshold."""
    return late_trade_rates(TOPIC_RECORDS.read(spark, data_dir, rebalance))
