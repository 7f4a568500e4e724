"""Streaming job lifecycle: groups of named queries that start, stop and fail together."""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickpane.session import session_settings
from tickpane.storage import Folder

# Query settings for state that grows with the stream and should be kept off the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Sentinel batch id used to flush pending results when a job finishes.
FINAL_BATCH_ID = 10**12 - 1

_POLL_S = 0.25
_STOP_POLL_S = 0.01
_SEALED_MARKER = "sealed"
# Let AQE coalesce small cached batches, to avoid writing one file per shuffle partition.
_SHARED_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


class RunningJob:
    """A handle to a job's started queries, keyed by output name."""

    def __init__(self) -> None:
        self.queries: dict[str, StreamingQuery] = {}

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries terminate or ``until()`` is true, then stop any still active.

        If a query fails, the others are stopped and its error is raised.
        """
        try:
            while True:
                active = [query for query in self.queries.values() if query.isActive]
                for query in self.queries.values():
                    if error := query.exception():
                        raise error
                if not active or until():
                    return
                active[0].awaitTermination(_POLL_S)
        finally:
            self.stop()

    def stop(self, timeout_s: float = math.inf) -> None:
        """Stop all queries gracefully. Restarting on the same folder resumes from the checkpoints.

        Waits up to ``timeout_s`` seconds for in-flight batches to complete.
        """
        deadline = time.monotonic() + timeout_s
        for query in self.queries.values():
            last_batch = _last_batch_id(query)
            while query.isActive and query.status["isTriggerActive"]:
                if _last_batch_id(query) != last_batch or time.monotonic() > deadline:
                    break
                time.sleep(_STOP_POLL_S)
            query.stop()


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return None if progress is None else progress.batchId


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoints and tables under ``folder``.

    The folder must be on a file system shared by all executors. Restarting a job on the same
    folder resumes it without losing or duplicating results.
    """

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by output name."""

    def query_settings(self) -> dict[str, str]:
        """Return the Spark SQL settings applied to the job's queries when they start."""
        return {}

    def start(self, stream: DataFrame, every_s: float | None = 1) -> RunningJob:
        """Start the queries, triggering every ``every_s`` seconds (``availableNow`` if None)."""
        if every_s is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{every_s} seconds"}
        if Folder(self.spark, self.folder).has(_SEALED_MARKER):
            error_message = (
                f"the job in {self.folder} has finished; new input needs a new folder"
            )
            stream = stream.filter(raise_error(error_message).isNull())
        running_job = RunningJob()
        writers = self.outputs(stream)
        try:
            with session_settings(self.spark, _SHARED_CONF | self.query_settings()):
                for output_name, writer in writers.items():
                    running_job.queries[output_name] = (
                        writer.queryName(f"{self.name}.{output_name}")
                        .option(
                            "checkpointLocation",
                            f"{self.folder}/checkpoints/{output_name}",
                        )
                        .trigger(**trigger)
                        .start()
                    )
        except BaseException:
            running_job.stop()
            raise
        return running_job

    def drain(self, stream: DataFrame) -> None:
        """Process all available input and stop, keeping pending state for the next run."""
        self.start(stream, every_s=None).wait()

    def finish(self, stream: DataFrame) -> None:
        """Process the remaining input and flush all pending results."""
        self.drain(stream)

    def _seal(self) -> None:
        """Mark the job's results as final, so that later runs fail on any new input row."""
        folder = Folder(self.spark, self.folder)
        if not folder.has(_SEALED_MARKER):
            folder.publish_text(_SEALED_MARKER, "")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within a ``with`` block, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
