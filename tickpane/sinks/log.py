"""Append-only Parquet datasets in which each write atomically adds one numbered partition.

There is no metadata: any reader sees plain Parquet, partitioned by batch or run number.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickpane.operators.ranking import max_row_per_key
from tickpane.storage import Folder, write_parquet


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


class BatchLog:
    """Append-only log of micro-batches, stored as ``<path>/batch=<id>``. Replays are skipped.

    With a ``key``, :meth:`read` deduplicates by that key, keeping the row from the latest batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = key

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been appended."""
        return self._folder.has(f"batch={batch_id}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it already exists."""
        if not self.has_batch(batch_id):
            _publish(
                conform_to_schema(df, self._schema), self._folder, f"batch={batch_id}"
            )

    def read(self) -> DataFrame:
        """Read all batches in a single scan."""
        self._folder.create()
        schema_with_batch = StructType(list(self._schema)).add("batch", "long")
        df = self._spark.read.schema(schema_with_batch).parquet(self.path)
        return (max_row_per_key(df, self._key, ["batch"]) if self._key else df).drop(
            "batch"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._spark.read.schema(self._schema).parquet(
            f"{self.path}/batch={batch_id}"
        )


def write_run(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a batch job's output to the next ``<path>/run=<n>`` and read it back.

    Earlier runs are never modified, so a failed rerun does not affect readers.
    """
    folder = Folder(df.sparkSession, path)
    run_dir = f"run={_last_run_number(folder) + 1}"
    _publish(df, folder, run_dir, *partition_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/{run_dir}"
    )
    return written_df.select(*df.columns)


def read_last_run(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest run that :func:`write_run` wrote under ``path``."""
    return spark.read.parquet(f"{path}/run={_last_run_number(Folder(spark, path))}")


def _last_run_number(folder: Folder) -> int:
    return max(
        (int(name.removeprefix("run=")) for name in folder.names("run=*")), default=0
    )


def _publish(
    df: DataFrame, folder: Folder, target_dir: str, *partition_by: str
) -> None:
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    write_parquet(df, f"{folder.path}/{staging_dir}", *partition_by)
    folder.publish(staging_dir, target_dir)
