"""Feed ingestion: relay landed frames to the topic, then aggregate them into the metric store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.payloads import payload_is_json
from tickpane.sinks.store import TableStore
from tickpane.sources.tables import FEED_FRAMES, maybe_rebalance
from tickpane.sources.topics import FolderTopic, Topic
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob
from tickpane.streaming.metric_replays import ARRIVAL_TIME_SETTINGS
from tickpane.streaming.metrics import MetricsJob


class RelayJob(StreamJob):
    """Appends every frame to the topic as UTF-8 bytes, without parsing or validation.

    Raw payloads are preserved so that consumers can reprocess them with a better parser. In a
    folder topic, the frame's session ID is the partition and its frame ID is the offset.
    """

    name = "feed-relay"

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer for the topic."""
        records = stream.select(
            col("frame_id").alias("record_id"),
            col("session_id").alias("partition_no"),
            col("frame_id").alias("offset_no"),
            col("received_at").alias("arrived_at"),
            col("payload").cast("binary"),
        )
        return {"topic": self.topic.writer(records)}


def _relay_landing_frames(
    spark: SparkSession, data_dir: str, folder: str
) -> FolderTopic:
    topic = FolderTopic(f"{folder}/topic", rebalance=False)
    RelayJob(spark, f"{folder}/relay", topic).finish(
        FEED_FRAMES.replay(spark, data_dir)
    )
    return topic


def feed_relay_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Relay the landed frames, then read the topic back and flag which records are valid JSON."""
    topic = _relay_landing_frames(spark, data_dir, folder or scratch_folder(spark))
    payloads = maybe_rebalance(topic.stored(spark), rebalance).select(
        col("record_id").alias("frame_id"),
        "payload",
        octet_length("payload").cast("bigint").alias("byte_count"),
    )
    return payloads.withColumn("is_json", payload_is_json())


def feed_to_store_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Run the relay and metrics jobs, and return stored metrics with window counts and peaks.

    The two jobs share only the topic, so each can be stopped and restarted independently.
    """
    folder = folder or scratch_folder(spark)
    topic = _relay_landing_frames(spark, data_dir, folder)
    store = TableStore(spark, f"{folder}/store")
    metrics_job = MetricsJob(spark, f"{folder}/metrics", ARRIVAL_TIME_SETTINGS, store)
    metrics_job.finish(maybe_rebalance(topic.read(spark), rebalance))
    window_stats = (
        metrics_job.results.read()
        .groupBy("metric_key")
        .agg(
            count("*").alias("window_count"), F.max("metric_value").alias("peak_value")
        )
    )
    stored = store.read().select(
        "metric_key", "window_end", col("metric_value").cast("double")
    )
    return stored.join(window_stats, "metric_key")
