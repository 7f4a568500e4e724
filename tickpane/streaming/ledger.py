"""Deduplication of redelivered frames, with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import MICROS, MINUTE
from tickpane.sinks.table import VersionedTable

_PERIOD_MICROS = 10 * MINUTE * MICROS


def ledger_period() -> Column:
    """Return a frame's ledger partition, derived from its ``at`` time in epoch microseconds."""
    return floor_to(col("at"), _PERIOD_MICROS)


class FrameLedger:
    """Stores the IDs of the frames a job has processed, partitioned by receive time.

    Duplicates share the original's timestamp, so a batch only reads the ``periods`` of its frames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, "period bigint, frame_id bigint", "period"
        )

    def unseen(
        self, frames: DataFrame, periods: Sequence[int], batch_id: int
    ) -> DataFrame:
        """Return the distinct frames that no earlier batch has recorded."""
        return frames.distinct().join(
            self._table.read(batch_id, periods), "frame_id", "left_anti"
        )

    def file(self, frames: DataFrame, periods: Sequence[int], batch_id: int) -> None:
        """Record the IDs of frames returned by :meth:`unseen`."""
        ids = self._table.read(batch_id, periods).union(
            frames.select(ledger_period(), "frame_id")
        )
        self._table.replace(ids.hint("rebalance", "period"), batch_id, periods)
