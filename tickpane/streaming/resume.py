"""Resume consuming from the committed offsets of a stopped consumer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.times import utc_now
from tickpane.operators.ranking import max_row_per_key
from tickpane.sinks.console import Printer, print_at_once
from tickpane.sinks.log import BatchLog
from tickpane.sinks.store import MetricStore
from tickpane.sinks.table import KeyedTable, VersionedTable
from tickpane.sources.tables import GROUP_COMMITS, TOPIC_RECORDS
from tickpane.sources.topics import KafkaTopic
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob
from tickpane.streaming.metric_replays import ARRIVAL_TIME_SETTINGS
from tickpane.streaming.metrics import JobSettings, MetricsJob

_OFFSET_KEYS = ("group_name", "partition_no")


class ConsumerGroup:
    """Tracks the starting and current offsets of a job that resumes a consumer group."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.name = name
        self._start = VersionedTable(spark, f"{folder}/start", GROUP_COMMITS.schema)
        self._progress = KeyedTable(
            spark,
            f"{folder}/positions",
            GROUP_COMMITS.schema,
            _OFFSET_KEYS,
            rank=["next_offset"],
        )

    def seek(
        self, commits: DataFrame, existing_records: DataFrame | None = None
    ) -> None:
        """Set the starting offsets unless already set; later runs resume from the job's progress.

        Each partition uses the group's latest commit, even if it rewinds the offset. A partition
        with no committed offset starts after its last record in ``existing_records``.
        """
        group_commits = commits.filter(col("group_name") == self.name)
        offsets = max_row_per_key(
            group_commits, _OFFSET_KEYS, ["committed_at", "next_offset"]
        )
        if existing_records is not None:
            end_offsets = _get_end_offsets(existing_records).withColumnRenamed(
                "next_offset", "end"
            )
            offsets = offsets.join(end_offsets, "partition_no", "full")
            offsets = offsets.withColumn("next_offset", coalesce("next_offset", "end"))
        self._start.append(
            self._as_commits(offsets.filter("next_offset IS NOT NULL")), version=0
        )

    def seek_in_kafka(
        self, commits: DataFrame, topic: KafkaTopic, min_partitions: int = 0
    ) -> KafkaTopic:
        """Call :meth:`seek` and return the topic configured with the starting offsets.

        The topic is assumed to have at least ``min_partitions`` partitions, including every
        partition for which any group has a commit.
        """
        self.seek(commits)
        inferred_count = commits.agg(F.max("partition_no") + 1).first()[0] or 0
        return topic.starting_at(
            dict(self.starting_offsets().collect()), max(min_partitions, inferred_count)
        )

    def starting_offsets(self) -> DataFrame:
        """Return the ``partition_no`` and ``next_offset`` values set by :meth:`seek`."""
        if self._start.version().number < 0:
            raise RuntimeError(
                "seek() must fix the starting positions before the first run"
            )
        return self._start.read().select("partition_no", "next_offset")

    def unread(self, records: DataFrame) -> DataFrame:
        """Filter out records that precede their partition's starting offset."""
        with_offsets = records.join(self.starting_offsets(), "partition_no", "left")
        unread = with_offsets.filter("next_offset IS NULL OR offset_no >= next_offset")
        return unread.select(*records.columns)

    def advance(self, records: DataFrame) -> None:
        """Save each partition's next offset after these records."""
        self._progress.upsert(
            self._as_commits(_get_end_offsets(records.filter("offset_no IS NOT NULL")))
        )

    def positions(self) -> DataFrame:
        """Return the current offsets as commits from which another consumer can resume."""
        offsets = self._start.read().union(self._progress.read())
        return max_row_per_key(offsets, _OFFSET_KEYS, ["next_offset"])

    def _as_commits(self, offsets: DataFrame) -> DataFrame:
        return offsets.withColumns(
            {"group_name": lit(self.name), "committed_at": utc_now()}
        )


def _get_end_offsets(records: DataFrame) -> DataFrame:
    return records.groupBy("partition_no").agg(
        (F.max("offset_no") + 1).alias("next_offset")
    )


class ResumeJob(StreamJob):
    """Writes a :attr:`group`'s unread records to a table exactly once, and saves its offsets."""

    name = "topic-resume"

    def __init__(
        self, spark: SparkSession, folder: str, group: str = KafkaTopic.group_id
    ):
        super().__init__(spark, folder)
        self.group = ConsumerGroup(spark, folder, group)
        self.delivered = BatchLog(spark, f"{folder}/delivered", TOPIC_RECORDS.schema)

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer for the table of delivered records."""
        return {
            "delivered": self.group.unread(stream).writeStream.foreachBatch(
                self._deliver
            )
        }

    def _deliver(self, records: DataFrame, batch_id: int) -> None:
        self.delivered.append(records, batch_id)
        self.group.advance(self.delivered.read_batch(batch_id))


class ResumedMetricsJob(MetricsJob):
    """Runs the metrics job on a :attr:`group`'s unread records.

    To resume, set the group's starting offsets, then call :meth:`catch_up` and :meth:`start`.
    Backlog windows are then published once, regardless of differences in lag between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group: str = KafkaTopic.group_id,
        settings: JobSettings = ARRIVAL_TIME_SETTINGS,
        store: MetricStore | None = None,
        printer: Printer | None = print_at_once,
    ):
        super().__init__(spark, folder, settings, store, printer)
        self.group = ConsumerGroup(spark, folder, group)

    def timed_rows(self, records: DataFrame) -> DataFrame:
        """Return rows for the unread records. Consumed records are filtered out before decoding."""
        return super().timed_rows(self.group.unread(records))

    def after_counting(self, rows: DataFrame, batch_id: int) -> None:
        """Save the offsets last, so they never advance past the aggregated records."""
        super().after_counting(rows, batch_id)
        self.group.advance(rows)


def topic_resume_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    group: str = KafkaTopic.group_id,
) -> DataFrame:
    """Resume a consumer group from its committed offsets, and return its unread records."""
    job = ResumeJob(spark, folder or scratch_folder(spark), group)
    job.group.seek(
        GROUP_COMMITS.read(spark, data_dir), TOPIC_RECORDS.read(spark, data_dir)
    )
    job.finish(TOPIC_RECORDS.replay(spark, data_dir))
    return job.delivered.read().drop("arrived_at")


def resumed_metrics_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    group: str = KafkaTopic.group_id,
    settings: JobSettings = ARRIVAL_TIME_SETTINGS,
    rebalance: bool = True,
) -> DataFrame:
    """Compute both metrics over a stopped group's backlog, starting at its committed offsets."""
    job = ResumedMetricsJob(spark, folder or scratch_folder(spark), group, settings)
    job.group.seek(
        GROUP_COMMITS.read(spark, data_dir), TOPIC_RECORDS.read(spark, data_dir)
    )
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance))
    return job.results.read().select(
        "metric_key", "window_end", "messages", "metric_value"
    )
