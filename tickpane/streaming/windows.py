"""Jobs that aggregate the topic into sliding windows and publish each window when it closes."""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.times import MICROS
from tickpane.sources.ticks import heartbeat
from tickpane.streaming.job import FINAL_BATCH_ID, StreamJob, cached
from tickpane.streaming.panes import FOREVER, NEVER, PaneStore


class _WindowClosePolicy(Enum):
    NOT_YET = auto()
    BY_RECORDS = auto()
    BY_RECORDS_OR_CLOCK = auto()


class WindowedJob(StreamJob):
    """Reads the topic once, aggregates every record, and publishes each window when it closes.

    A window closes when the watermark (the latest arrival time minus ``wait_s``) reaches its end.
    While the job is live but idle, the wall clock advances the watermark instead, so windows close
    on an idle feed but not ahead of a backlog. Late records are still aggregated, and their windows
    are republished.
    """

    output: str

    def __init__(self, spark: SparkSession, folder: str, panes: PaneStore, wait_s: int):
        super().__init__(spark, folder)
        self.panes = panes
        self._wait_s = wait_s
        self._closing = _WindowClosePolicy.BY_RECORDS_OR_CLOCK

    @abstractmethod
    def timed_rows(self, records: DataFrame) -> DataFrame:
        """Return one row per record, with the measure inputs and two timestamps in epoch seconds.

        ``second`` assigns the record to windows, or is null if it belongs to none. ``heard`` is its
        arrival time.
        """

    @abstractmethod
    def publish(self, windows: DataFrame, batch_id: int) -> None:
        """Publish the result of :meth:`PaneStore.due_windows`. Batches may be replayed."""

    def after_counting(self, rows: DataFrame, batch_id: int) -> None:
        """Optionally post-process a batch's timestamped rows. Batches may be replayed."""

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer for the job's single streaming query."""
        rows = self.timed_rows(stream).unionByName(
            heartbeat(self.spark), allowMissingColumns=True
        )
        return {
            self.output: rows.writeStream.foreachBatch(
                partial(self._count, self._closing)
            )
        }

    def drain(self, stream: DataFrame) -> None:
        """Process the available input and stop. Only records close windows, not the wall clock."""
        with self._closing_windows(_WindowClosePolicy.BY_RECORDS):
            super().drain(stream)

    def catch_up(self, stream: DataFrame) -> None:
        """Aggregate the available input without closing windows, so its order does not matter."""
        with self._closing_windows(_WindowClosePolicy.NOT_YET):
            super().drain(stream)

    def finish(self, stream: DataFrame) -> None:
        """Process the remaining input and permanently close all windows."""
        self.catch_up(stream)
        self._seal()
        self.panes.close(FOREVER, FINAL_BATCH_ID)
        self._publish_due(FINAL_BATCH_ID)

    @contextmanager
    def _closing_windows(self, policy: _WindowClosePolicy) -> Iterator[None]:
        previous_policy, self._closing = self._closing, policy
        try:
            yield
        finally:
            self._closing = previous_policy

    def _count(
        self, policy: _WindowClosePolicy, batch: DataFrame, batch_id: int
    ) -> None:
        with cached(batch) as rows:
            now, wall_clock, coverage = rows.agg(
                F.max("heard"), F.max("clock"), self.panes.coverage()
            ).first()
            has_records = now is not None
            if (
                wall_clock
                and not has_records
                and policy is _WindowClosePolicy.BY_RECORDS_OR_CLOCK
            ):
                now = wall_clock // MICROS
            defer_close = now is None or policy is _WindowClosePolicy.NOT_YET
            self.panes.add(
                rows, coverage, NEVER if defer_close else now - self._wait_s, batch_id
            )
            if has_records:
                self.after_counting(rows, batch_id)
            self._publish_due(batch_id, rows)

    def _publish_due(self, batch_id: int, rows: DataFrame | None = None) -> None:
        if (windows := self.panes.due_windows(batch_id, rows)) is not None:
            self.publish(windows, batch_id)
