"""Streaming health metrics for each feed session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.payloads import payload_bytes, payload_is_json
from tickpane.functions.times import to_micros
from tickpane.functions.trades import is_trade
from tickpane.operators.decode import decode
from tickpane.operators.windows import Measure, count_of, max_of, min_of, sum_of
from tickpane.sinks.table import KeyedTable
from tickpane.sources.tables import FEED_FRAMES
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob, cached
from tickpane.streaming.ledger import FrameLedger, ledger_period

_SESSION_SCHEMA = (
    "session_id bigint, first_frame_at timestamp_ntz, last_frame_at timestamp_ntz, "
    "frames bigint, byte_count bigint, invalid_frames bigint, trade_frames bigint, "
    "last_trade_at timestamp_ntz, batch_id bigint"
)


def _session_measures() -> list[Measure]:
    received_at = col("received_at")
    return [
        min_of("first_frame_at", received_at),
        max_of("last_frame_at", received_at),
        count_of("frames"),
        sum_of("byte_count", col("bytes")),
        count_of("invalid_frames", ~col("is_json")),
        count_of("trade_frames", col("is_trade")),
        max_of("last_trade_at", when(col("is_trade"), received_at)),
    ]


class SessionHealthJob(StreamJob):
    """Tracks the time range, traffic, trade count and invalid frame count of each feed session.

    Frame IDs are stored in a ledger so that duplicates are dropped however late they arrive.
    """

    name = "session-health"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark,
            f"{folder}/sessions",
            _SESSION_SCHEMA,
            key=["session_id"],
            rank=["batch_id"],
        )
        self._counted = FrameLedger(spark, f"{folder}/counted")

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer that aggregates deduplicated frames into the session table."""
        frames = decode(stream).select(
            "frame_id",
            "session_id",
            "received_at",
            to_micros(col("received_at")).alias("at"),
            payload_bytes().alias("bytes"),
            (col("is_object") | payload_is_json()).alias("is_json"),
            is_trade().alias("is_trade"),
        )
        return {"sessions": frames.writeStream.foreachBatch(self._count)}

    def sessions(self) -> DataFrame:
        """Return the current health metrics for each session."""
        return self._table.read().drop("batch_id")

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as frames:
            (periods,) = frames.agg(collect_set(ledger_period())).first()
            with cached(self._counted.unseen(frames, periods, batch_id)) as new_frames:
                self._add(new_frames, batch_id)
                self._counted.file(new_frames, periods, batch_id)

    def _add(self, frames: DataFrame, batch_id: int) -> None:
        """Upsert session totals. Each row stores its last batch ID, so replays are idempotent."""
        measures = _session_measures()
        deltas = frames.groupBy("session_id").agg(
            *(measure.partial() for measure in measures)
        )
        existing = self._table.read().join(deltas, "session_id", "left_semi")
        totals = (
            deltas.unionByName(existing, allowMissingColumns=True)
            .groupBy("session_id")
            .agg(
                *(measure.merged() for measure in measures),
                F.max("batch_id").alias("last"),
            )
        )
        updates = totals.filter(~col("last").eqNullSafe(batch_id))
        self._table.upsert(updates.withColumn("batch_id", lit(batch_id)))


def feed_session_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Stream the landed frames and return health metrics for each session."""
    job = SessionHealthJob(spark, folder or scratch_folder(spark))
    job.finish(FEED_FRAMES.replay(spark, data_dir, rebalance))
    return job.sessions()
