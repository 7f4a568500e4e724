"""Inactivity alerts for markets that stop sending trades, so stale metrics are detected."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import MICROS, MINUTE, from_micros, to_micros
from tickpane.functions.trades import is_trade
from tickpane.operators.decode import decode
from tickpane.sinks.table import KeyedTable, VersionedTable
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.sources.ticks import heartbeat
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob, cached

_ALERT_SCHEMA = "market string, silent_from timestamp_ntz, resumed_at timestamp_ntz, silent_s double"


class SilenceJob(StreamJob):
    """Raises an alert when a market has sent no trades for more than ``silent_after_s``.

    The latest record of any type advances stream time, so an alert opens while the market is still
    inactive, is extended by each batch and closes on the market's next trade. Batches must be in
    arrival order.

    To detect a full feed outage, set ``read_within_s`` to the maximum expected latency between a
    record's arrival and this job reading it. While the input is idle, stream time then follows the
    wall clock minus that latency. A trade that exceeds the latency and causes a false positive
    still closes that alert, with a duration below the threshold.
    """

    name = "market-silence"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silent_after_s: int = 2 * MINUTE,
        read_within_s: int | None = None,
    ):
        super().__init__(spark, folder)
        if silent_after_s < 1:
            raise ValueError(f"silent_after_s must be at least 1, got {silent_after_s}")
        self._limit = silent_after_s * MICROS
        self._read_within_s = read_within_s
        self._last_heard = VersionedTable(
            spark, f"{folder}/last_heard", "market string, at bigint"
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            _ALERT_SCHEMA,
            key=["market", "silent_from"],
            rank=["resumed_at", "silent_s"],
        )

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the alert table writer. Non-trade records are kept with a null market."""
        events = decode(stream, "market").select(
            when(is_trade(), col("market")).alias("market"),
            to_micros(col("arrived_at")).alias("at"),
            lit("record").alias("origin"),
        )
        if self._read_within_s is not None:
            watermark = col("clock") - self._read_within_s * MICROS
            heartbeats = heartbeat(self.spark).select(
                lit(None), watermark, lit("clock")
            )
            events = events.union(heartbeats)
        return {"alerts": events.writeStream.foreachBatch(self._update)}

    def _update(self, events: DataFrame, batch_id: int) -> None:
        """Update the alerts and each market's last-seen time from a micro-batch.

        Events are grouped into time buckets as wide as the inactivity threshold. A longer gap
        cannot fit inside a bucket, so only its first and last timestamps are needed. The number of
        rows to sort per market therefore depends on the bucket count rather than on traffic.
        """
        state = self._last_heard.read(before=batch_id).withColumn(
            "origin", lit("memory")
        )
        buckets = (
            events.union(state)
            .groupBy("market", "origin", floor_to(col("at"), self._limit))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        )
        with cached(buckets):
            max_ts = dict(buckets.groupBy("origin").max("last").collect())
            if "record" in max_ts:
                max_ts.pop("clock", None)
            if max_ts:
                rows = buckets.filter(col("origin").isin(*max_ts))
                self.alerts.upsert(
                    self._silences(rows, max_ts.get("memory"), max(max_ts.values()))
                )
                last_seen = rows.groupBy("market").agg(F.max("last").alias("at"))
                self._last_heard.replace(last_seen, batch_id)

    def _silences(
        self, buckets: DataFrame, prev_ts: int | None, current_ts: int
    ) -> DataFrame:
        """Return gaps over the threshold as of ``current_ts``, plus alerts open at ``prev_ts``."""
        market_window = Window.partitionBy("market").orderBy("first", "last")
        was_open = (col("origin") == "memory") & (
            lit(prev_ts) - col("last") > self._limit
        )
        return (
            buckets.filter(col("market").isNotNull())
            .withColumn("since", F.max("last").over(market_window))
            .withColumn("resumed", lead("first").over(market_window))
            .withColumn("length", coalesce("resumed", lit(current_ts)) - col("since"))
            .filter((col("length") > self._limit) | was_open)
            .select(
                "market",
                from_micros(col("since")).alias("silent_from"),
                from_micros(col("resumed")).alias("resumed_at"),
                (col("length") / MICROS).alias("silent_s"),
            )
        )


def market_silence_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Stream the topic and return every period of market inactivity longer than two minutes."""
    job = SilenceJob(spark, folder or scratch_folder(spark))
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance, at_once=True))
    return job.alerts.read()
