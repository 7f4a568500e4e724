"""Deduplicate the topic's trades using state with a time to live (TTL).

``dropDuplicatesWithinWatermark`` would keep an arbitrary duplicate and evict ids at times that
depend on batch boundaries. This job keeps the first occurrence and refreshes the TTL on each
duplicate, regardless of how the input is batched.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import MICROS, MINUTE, from_micros, to_micros
from tickpane.functions.trades import INSTRUMENT_SCHEMA, TRADE_KEY_COLUMNS
from tickpane.operators.decode import decode
from tickpane.operators.ranking import aggregate_ranked
from tickpane.operators.screening import filter_instrument_trades
from tickpane.sinks.log import BatchLog
from tickpane.sinks.table import VersionedTable
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob, cached

_OUTPUT_SCHEMA = (
    f"record_id bigint, {INSTRUMENT_SCHEMA}, trade_id string, arrived_at timestamp_ntz"
)
_STATE_SCHEMA = f"{INSTRUMENT_SCHEMA}, trade_id string, last_seen bigint"
_DEDUP_KEYS = (*TRADE_KEY_COLUMNS, "anonymous")
_BATCHES_PER_COMPACTION = 16


class DedupJob(StreamJob):
    """Appends each trade to :attr:`passed` unless its id was seen within the TTL, ``memory_s``.

    Batches must be processed in arrival order.
    """

    name = "trade-dedup"

    def __init__(self, spark: SparkSession, folder: str, memory_s: int = 5 * MINUTE):
        super().__init__(spark, folder)
        if memory_s < 1:
            raise ValueError(f"memory_s must be at least 1, got {memory_s}")
        self._memory = memory_s * MICROS
        self.passed = BatchLog(spark, f"{folder}/passed", _OUTPUT_SCHEMA)
        self._seen = VersionedTable(spark, f"{folder}/remembered", _STATE_SCHEMA)

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer for the deduplicated trades table."""
        trades = filter_instrument_trades(decode(stream, *TRADE_KEY_COLUMNS)).select(
            "record_id", *TRADE_KEY_COLUMNS, to_micros(col("arrived_at")).alias("at")
        )
        return {"passed": trades.writeStream.foreachBatch(self._pass_on)}

    def remembered(self, before: int | None = None) -> DataFrame:
        """Return the unexpired ids in the state, optionally as they were before a given batch."""
        cutoff = self._seen.version(before).notes.get("since", 0)
        return self._seen.read(before).filter(col("last_seen") >= cutoff)

    def _pass_on(self, trades: DataFrame, batch_id: int) -> None:
        with cached(self._sightings(trades)) as arrivals:
            max_ts = arrivals.agg(F.max("last_seen")).first()[0]
            if max_ts is not None:
                state = self.remembered(before=batch_id)
                self.passed.append(self._passing(arrivals, state), batch_id)
                self._remember(arrivals, state, max_ts, batch_id)

    def _sightings(self, trades: DataFrame) -> DataFrame:
        """Aggregate each id's first and last arrival per TTL-sized time bucket.

        Only the first occurrence in a bucket can be emitted, so bursts of duplicates are combined
        before the shuffle. Each trade with a null id forms its own group.
        """
        ts = col("at")
        keyed = trades.withColumns(
            {
                "anonymous": when(col("trade_id").isNull(), col("record_id")),
                "period": floor_to(ts, self._memory),
            }
        )
        first = F.min(struct(ts, "record_id")).alias("first")
        return aggregate_ranked(
            keyed, [*_DEDUP_KEYS, "period"], first, F.max(ts).alias("last_seen")
        )

    def _passing(self, arrivals: DataFrame, state: DataFrame) -> DataFrame:
        """Return the trades that are new or that reappear after a gap longer than the TTL."""
        prior_state = state.join(
            arrivals.select(*TRADE_KEY_COLUMNS), [*TRADE_KEY_COLUMNS], "left_semi"
        )
        window = Window.partitionBy(xxhash64(*_DEDUP_KEYS), *_DEDUP_KEYS).orderBy(
            "period", "last_seen"
        )
        arrived_at = from_micros(col("first.at")).alias("arrived_at")
        return (
            arrivals.unionByName(prior_state, allowMissingColumns=True)
            .withColumn("pause", col("first.at") - lag("last_seen").over(window))
            .filter(col("first").isNotNull())
            .filter(col("pause").isNull() | (col("pause") > self._memory))
            .select("first.record_id", *TRADE_KEY_COLUMNS, arrived_at)
        )

    def _remember(
        self, arrivals: DataFrame, state: DataFrame, max_ts: int, batch_id: int
    ) -> None:
        """Append the batch's ids to the state, periodically compacting it to evict expired ids."""
        cutoff = max_ts - self._memory
        is_active = col("trade_id").isNotNull() & (col("last_seen") >= cutoff)
        updates = arrivals.select(*state.columns)
        if len(self._seen.version().folders) < _BATCHES_PER_COMPACTION:
            self._seen.append(updates.filter(is_active), batch_id, since=cutoff)
        else:
            self._seen.replace(
                updates.union(state).filter(is_active), batch_id, since=cutoff
            )


def dedup_trades_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Stream the topic's trades and deduplicate them with a five-minute TTL."""
    job = DedupJob(spark, folder or scratch_folder(spark))
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance, at_once=True))
    return job.passed.read()
