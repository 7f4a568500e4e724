"""Source tables of the trade feed, read in batch or replayed as streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickpane.storage import Folder

# A failure reprocesses at most one batch, so capping the input per core bounds the recovery cost.
_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class SourceTable:
    """A Parquet table with a declared schema, stored as ``<data_dir>/<name>.parquet``."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return [column.split()[0] for column in self.schema.split(", ")]

    def path(self, data_dir: str) -> str:
        """Return the path of the table's file or folder."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, rebalance: bool = False
    ) -> DataFrame:
        """Read the whole table in batch. See :func:`maybe_rebalance` for ``rebalance``."""
        return maybe_rebalance(
            spark.read.schema(self.schema).parquet(self.path(data_dir)), rebalance
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files with this table's schema as they arrive in ``path``."""
        return (
            file_stream_reader(spark, files_per_batch).schema(self.schema).parquet(path)
        )

    def replay(
        self,
        spark: SparkSession,
        data_dir: str,
        rebalance: bool = False,
        at_once: bool = False,
    ) -> DataFrame:
        """Replay the whole table as a stream of size-limited micro-batches, in file order.

        File order may differ from row order, so order-sensitive jobs should set ``at_once`` to
        read all files in a single batch.
        """
        if not Folder(spark, data_dir).has(f"{self.name}.parquet"):
            raise FileNotFoundError(f"there is no table at {self.path(data_dir)}")
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return maybe_rebalance(
            self.stream(spark, pattern, 2**31 - 1 if at_once else None), rebalance
        )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for files of any age, oldest first, limiting batches by count or size."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)


def maybe_rebalance(df: DataFrame, rebalance: bool) -> DataFrame:
    """Repartition evenly across all cores if ``rebalance`` is set.

    The shuffle is worthwhile before JSON parsing if there are fewer files or row groups than cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if rebalance else df


TRADE_HISTORY = SourceTable(
    "trade_history",
    "row_id bigint, msg_type string, market string, fsym string, tsym string, flags string, "
    "trade_id string, ts bigint, qty double, price double, total double, rts bigint, "
    "ccseq bigint, tsns bigint, rtsns bigint",
)
TOPIC_RECORDS = SourceTable(
    "topic_records",
    "record_id bigint, partition_no bigint, offset_no bigint, arrived_at timestamp_ntz, "
    "payload string",
)
QUARANTINE = SourceTable("quarantine", f"{TOPIC_RECORDS.schema}, reason string")
FEED_FRAMES = SourceTable(
    "feed_frames",
    "frame_id bigint, session_id bigint, received_at timestamp_ntz, payload string",
)
FEED_REQUESTS = SourceTable(
    "feed_requests",
    "request_id bigint, session_id bigint, sent_at timestamp_ntz, verb string, subs array<string>",
)
GROUP_COMMITS = SourceTable(
    "group_commits",
    "group_name string, partition_no bigint, next_offset bigint, committed_at timestamp_ntz",
)
STORE_WRITES = SourceTable(
    "store_writes",
    "write_id bigint, metric_key string, metric_value string, window_end timestamp_ntz, "
    "written_at timestamp_ntz",
)
METRIC_STORE = SourceTable(
    "metric_store", "metric_key string, metric_value string, window_end timestamp_ntz"
)
METRIC_SPECS = SourceTable(
    "metric_specs",
    "spec_id bigint, metric_key string, fsym string, tsym string, direct_flag string, "
    "reversed_flag string, stat_name string, amount_field string, window_s int, slide_s int",
)
