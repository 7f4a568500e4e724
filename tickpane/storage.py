"""Shared file system utilities: small-file I/O and per-run scratch space."""

import atexit
import tempfile
import uuid
from contextlib import suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tickpane.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Concurrent file writers let a task skip the sort when it writes to only a few partitions.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Folder:
    """A folder on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to ``name``, which must not already exist."""
        if self.has(name) or not self._fs.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries the caller created in this run."""
        self._fs.delete(self._entry(name), True)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tickpane-")


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a temp folder only in local mode.

    Use it for temporary per-run data, never for durable streaming checkpoints.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_root()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared root that is deleted on process exit."""
    root = Folder(spark, shared_root(spark))
    name = f"tickpane-{uuid.uuid4().hex}"
    atexit.register(_remove_scratch, root, name)
    return f"{root.path}/{name}"


def _remove_scratch(root: Folder, name: str) -> None:
    with suppress(Py4JError, ConnectionError):
        root.remove(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared root so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows as Parquet to a path that must not exist yet."""
    with session_settings(rows.sparkSession, _UNSORTED_WRITES):
        rows.write.partitionBy(*partition_by).parquet(path)


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write rows with :func:`write_parquet` and return a DataFrame over the written files."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
