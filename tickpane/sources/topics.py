"""Message topics backed by Kafka or by a folder of Parquet files.

Both implementations are read as a stream with the ``TOPIC_RECORDS`` schema. Their writers expect
a stream with the same columns and a binary ``payload``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.times import from_micros
from tickpane.sources.tables import TOPIC_RECORDS, maybe_rebalance

_OFFSET_BITS = 48
_LATEST_OFFSET = -1


class Topic(Protocol):
    """Interface for a message log that streaming jobs read and append to."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's records as a stream."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends records to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. Appends are exactly-once, as readers use the file sink's metadata log.

    Disable ``rebalance`` if every batch has enough files to saturate the cluster.
    """

    path: str
    files_per_batch: int | None = None
    rebalance: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream records from existing and newly added files."""
        records = TOPIC_RECORDS.stream(spark, self.path, self.files_per_batch)
        return maybe_rebalance(records, self.rebalance)

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the currently stored records as a batch DataFrame."""
        return spark.read.schema(TOPIC_RECORDS.schema).parquet(self.path)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends Parquet files."""
        return records.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once appends. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector, e.g. security settings or starting offsets.
    """

    # These defaults match existing deployments.
    bootstrap_servers: str = "localhost:9092"
    name: str = "crypto-trade"
    group_id: str = "test"
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, tasks: int) -> dict[str, str]:
        """Return the connector options for reading with at least ``tasks`` tasks.

        The group id is only a prefix: each query is a separate consumer, and a shared consumer
        group would split the partitions among them. Offsets are tracked in the checkpoint.
        """
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "groupIdPrefix": self.group_id,
            "startingOffsets": "latest",
            "minPartitions": str(tasks),
            **self.options,
        }

    def starting_at(
        self, offsets: Mapping[int, int], num_partitions: int
    ) -> "KafkaTopic":
        """Return a copy of this topic that starts from ``offsets`` on a job's first run.

        The connector requires an offset for every partition, so missing ones default to latest.
        """
        starting_offsets = {
            p: offsets.get(p, _LATEST_OFFSET) for p in range(num_partitions)
        }
        overrides = {"startingOffsets": json.dumps({self.name: starting_offsets})}
        return replace(self, options={**self.options, **overrides})

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing, with ``acks=all`` by default."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream records using all cores, regardless of the topic's partition count."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each payload without a record key."""
        values = records.select(col("payload").alias("value"))
        return values.writeStream.format("kafka").options(**self.write_options())


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records, packing partition and offset into ``record_id``."""
    partition = col("partition").cast("bigint")
    return df.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("record_id"),
        partition.alias("partition_no"),
        col("offset").alias("offset_no"),
        from_micros(unix_micros("timestamp")).alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
