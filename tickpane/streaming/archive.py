"""Archive the raw topic for backfills, in hourly partitions that are compacted and verified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    crc32,
    isnull,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import HOUR, from_seconds, to_seconds
from tickpane.session import session_settings
from tickpane.sinks.table import VersionedTable
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob, cached

_MANIFEST_SCHEMA = (
    "hour bigint, partition_no bigint, record_count bigint, null_payloads bigint, "
    "first_offset bigint, last_offset bigint, checksum bigint, hour_files bigint"
)


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same records as the originals."""


class ArchiveJob(StreamJob):
    """Appends every record to :attr:`records`, partitioned by ``hour`` in epoch seconds.

    Each batch adds small files to the partitions it writes to. Every ``compact_every`` batches, and
    at the end of the input, those partitions are compacted into files of about ``file_bytes``.
    """

    name = "topic-archive"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_bytes: int = 256 * 2**20,
        compact_every: int = 900,
    ):
        super().__init__(spark, folder)
        self._file_bytes = file_bytes
        self._compact_every = compact_every
        schema = f"{TOPIC_RECORDS.schema}, hour bigint"
        self.records = VersionedTable(spark, f"{folder}/records", schema, "hour")
        self._manifest = VersionedTable(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer for the archive table."""
        with_hour = stream.withColumn(
            "hour", floor_to(to_seconds(col("arrived_at")), HOUR)
        )
        return {"records": with_hour.writeStream.foreachBatch(self._append)}

    def finish(self, stream: DataFrame) -> None:
        """Archive the remaining input, then compact."""
        self.drain(stream)
        self.compact()

    def compact(self) -> None:
        """Compact the partitions with new records, committing only if the data is unchanged."""
        version = self.records.version()
        if hours := version.notes.get("uncompacted"):
            original = self.records.read(partitions=hours)
            # AQE splits a large hourly partition into tasks of this size, each writing one file.
            conf = {
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(self._file_bytes)
            }
            with session_settings(self.spark, conf):
                self.records.replace(
                    original.hint("rebalance", "hour"),
                    partitions=hours,
                    check=partial(self._verify_and_list, original, hours),
                    uncompacted=[],
                )

    def manifest(self) -> DataFrame:
        """Return counts, offsets and a payload checksum per compacted hour and topic partition."""
        entries = self._manifest.read().withColumn("hour", from_seconds(col("hour")))
        return entries.withColumnRenamed("hour", "hour_start")

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        metadata = self.records.version().notes
        if batch_id > metadata.get("last_batch", -1):
            batch_hours = (
                row.hour for row in batch.select("hour").distinct().collect()
            )
            hours = sorted({*batch_hours, *metadata.get("uncompacted", [])})
            self.records.append(batch, last_batch=batch_id, uncompacted=hours)
        if (batch_id + 1) % self._compact_every == 0:
            self.compact()

    def _verify_and_list(
        self, original: DataFrame, hours: list[int], compacted: DataFrame
    ) -> None:
        """Verify the compacted records against the originals and update the manifest.

        The manifest is committed first, since a failure after that only reruns the compaction.
        """
        with cached(_summarize_records(compacted)) as stats:
            comparison = (
                stats.union(_summarize_records(original))
                .groupBy(*stats.columns)
                .count()
            )
            if mismatch := comparison.filter("count = 1").first():
                raise CompactionError(
                    f"the merged files differ from the archive in {mismatch}"
                )
            n_files = count_distinct("_metadata.file_path").alias("hour_files")
            entries = stats.join(compacted.groupBy("hour").agg(n_files), "hour").drop(
                "fingerprint"
            )
            unchanged = self._manifest.read().filter(~col("hour").isin(hours))
            self._manifest.replace(unchanged.unionByName(entries).hint("rebalance"))


def _summarize_records(records: DataFrame) -> DataFrame:
    return records.groupBy("hour", "partition_no").agg(
        count("*").alias("record_count"),
        count_if(isnull("payload")).alias("null_payloads"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        zeroifnull(F.sum(crc32("payload"))).alias("checksum"),
        bit_xor(xxhash64(*TOPIC_RECORDS.columns)).alias("fingerprint"),
    )


def topic_archive_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    file_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Stream the topic into an hourly archive, compact it, and return its verified manifest."""
    job = ArchiveJob(spark, folder or scratch_folder(spark), file_bytes)
    job.finish(TOPIC_RECORDS.replay(spark, data_dir))
    return job.manifest()
