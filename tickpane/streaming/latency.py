"""Measure frame-to-topic latency and detect lost frames.

A stream-stream join would match each frame to every record with the same payload in the next
minute, and heartbeat payloads may all be identical. To avoid that fan-out, the streams are unioned
and ordered by time, and each frame is matched only to the next record with its payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    desc,
    desc_nulls_last,
    explode,
    last,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.numbers import floor_to
from tickpane.functions.payloads import payload_digest
from tickpane.functions.times import MICROS, MINUTE, to_micros
from tickpane.sinks.log import BatchLog
from tickpane.sinks.table import VersionedTable
from tickpane.sources.tables import FEED_FRAMES, TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.job import FINAL_BATCH_ID, StreamJob, cached
from tickpane.streaming.ledger import FrameLedger, ledger_period

_OUTCOME_SCHEMA = (
    "frame_id bigint, session_id bigint, record_id bigint, delay_us bigint"
)
_STATE_SCHEMA = f"digest binary, at bigint, {_OUTCOME_SCHEMA}"
_MIN_TIMESTAMP = -(2**62)


def union_latency_events(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Union feed frames and topic records into the input stream for :class:`LatencyJob`."""
    frame_events = frames.withColumn("at", to_micros(col("received_at")))
    record_events = records.withColumn("at", to_micros(col("arrived_at")))
    return frame_events.select("payload", "at", "frame_id", "session_id").unionByName(
        record_events.select("payload", "at", "record_id"), allowMissingColumns=True
    )


def _is_frame() -> Column:
    return col("frame_id").isNotNull()


class LatencyJob(StreamJob):
    """Appends each frame to :attr:`outcomes` with its first match within ``deadline_s``, if any.

    Either stream may run ahead of the other, and each may be up to ``grace_s`` out of order.
    :attr:`held` buffers pending frames and the records that could still match a frame, storing
    digests instead of payloads. For finalized frames only the id is retained, indexed by time,
    so that duplicates are detected no matter how late they arrive.
    """

    name = "relay-latency"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline_s: int = MINUTE,
        grace_s: int = MINUTE,
    ):
        super().__init__(spark, folder)
        self._deadline = deadline_s * MICROS
        self._grace = grace_s * MICROS
        self.outcomes = BatchLog(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
        self.held = VersionedTable(spark, f"{folder}/held", _STATE_SCHEMA)
        self._settled = FrameLedger(spark, f"{folder}/settled")

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the outcome table's writer for a stream from :func:`union_latency_events`."""
        events = stream.filter(col("payload").isNotNull()).withColumn(
            "digest", payload_digest()
        )
        return {
            "outcomes": events.drop("payload").writeStream.foreachBatch(self._settle)
        }

    def finish(self, stream: DataFrame) -> None:
        """Process the remaining input, mark the job as finished and flush all pending frames."""
        self.drain(stream)
        self._seal()
        self.outcomes.append(self.held.read().filter(_is_frame()), FINAL_BATCH_ID)

    def _settle(self, batch: DataFrame, batch_id: int) -> None:
        ts, is_frame = col("at"), _is_frame()
        state = self.held.read(before=batch_id).drop("delay_us")
        with cached(batch.unionByName(state)) as events:
            periods, frame_watermark, record_watermark = events.agg(
                collect_set(when(is_frame, ledger_period())),
                coalesce(F.max(when(is_frame, ts)) - self._grace, lit(_MIN_TIMESTAMP)),
                coalesce(F.max(when(~is_frame, ts)) - self._grace, lit(_MIN_TIMESTAMP)),
            ).first()
            frames = events.filter(is_frame).drop("record_id")
            records = events.filter(~is_frame)
            pending_frames = self._settled.unseen(frames, periods, batch_id)
            candidate_records = records.filter(
                ts >= min(periods, default=-_MIN_TIMESTAMP)
            )
            # A frame is final once the record watermark passes its match or, if none, its deadline.
            is_final = ts + coalesce("delay_us", lit(self._deadline)) < record_watermark
            with cached(
                self._with_first_record(pending_frames, candidate_records)
            ) as results:
                finalized = results.filter(is_final)
                self.outcomes.append(finalized, batch_id)
                self._settled.file(finalized, periods, batch_id)
                new_state = results.filter(~is_final).unionByName(
                    records.filter(ts >= min(frame_watermark, record_watermark)),
                    allowMissingColumns=True,
                )
                self.held.replace(new_state.hint("rebalance"), batch_id)

    def _with_first_record(self, frames: DataFrame, records: DataFrame) -> DataFrame:
        """Add the first matching record's ``record_id`` and ``delay_us`` to deduplicated frames.

        Events are partitioned by payload digest and time bucket, so each group spans only a few
        minutes. A record is replicated to the previous bucket if it could match a frame there.
        """
        ts = col("at")
        bucket_size = 4 * (self._deadline + 1)
        buckets = array(
            floor_to(ts, bucket_size), floor_to(ts - self._deadline, bucket_size)
        )
        bucketed_frames = frames.withColumn("block", floor_to(ts, bucket_size))
        bucketed_records = records.withColumn("block", explode(array_distinct(buckets)))
        lookahead_window = (
            Window.partitionBy("digest", "block")
            .orderBy(desc("at"), desc_nulls_last("record_id"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        record = when(~_is_frame(), struct("at", "record_id"))
        delay = col("next.at") - ts
        within_deadline = delay <= self._deadline
        outcome = {"record_id": col("next.record_id"), "delay_us": delay}
        return (
            bucketed_frames.unionByName(bucketed_records, allowMissingColumns=True)
            .withColumn("next", last(record, ignorenulls=True).over(lookahead_window))
            .filter(_is_frame())
            .withColumns(
                {name: when(within_deadline, value) for name, value in outcome.items()}
            )
            .drop("block", "next")
        )


def relay_latency_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream frames and topic records, and return each frame's latency (null if it was lost)."""
    frames = FEED_FRAMES.replay(spark, data_dir, at_once=True)
    records = TOPIC_RECORDS.replay(spark, data_dir, at_once=True)
    job = LatencyJob(spark, folder or scratch_folder(spark))
    job.finish(union_latency_events(frames, records))
    return job.outcomes.read()
