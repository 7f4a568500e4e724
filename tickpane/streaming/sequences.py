"""Streaming detection of sequence number gaps in the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_construct_agg, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.bitmaps import BITMAP_BITS, bitmap_stats
from tickpane.functions.numbers import floor_to
from tickpane.functions.trades import INSTRUMENT_COLUMNS, INSTRUMENT_SCHEMA
from tickpane.operators.decode import decode
from tickpane.operators.screening import filter_instrument_trades
from tickpane.sinks.table import KeyedTable
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.job import ROCKSDB_STATE_CONF, StreamJob, cached

_BLOCK_SCHEMA = (
    f"{INSTRUMENT_SCHEMA}, base bigint, trades bigint, numbers bigint, runs bigint, "
    "low bigint, high bigint, first_run_end bigint"
)
_STATUS_SCHEMA = (
    f"{INSTRUMENT_SCHEMA}, first_seq bigint, last_seq bigint, complete_through bigint, "
    "missing bigint, open_gaps bigint, repeats bigint, trades bigint"
)


class SequenceJob(StreamJob):
    """Tracks missing sequence numbers per instrument.

    Spark's state store holds a bitmap per instrument and block of 32,768 numbers, and each batch
    updates only the affected bitmaps. The status is derived from one summary row per block, so
    old gaps add no per-batch cost and can still be filled by arbitrarily late trades.
    """

    name = "sequence-completeness"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # The trade count increases monotonically, so it identifies the latest row per key.
        block_key = [*INSTRUMENT_COLUMNS, "base"]
        rank = ["trades"]
        self.blocks = KeyedTable(
            spark, f"{folder}/blocks", _BLOCK_SCHEMA, block_key, rank
        )
        self._status = KeyedTable(
            spark, f"{folder}/status", _STATUS_SCHEMA, INSTRUMENT_COLUMNS, rank
        )

    def query_settings(self) -> dict[str, str]:
        """Use the RocksDB state store, since the state holds one bit per sequence number."""
        return ROCKSDB_STATE_CONF

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer for the status table."""
        seq = col("ccseq")
        base = col("base")
        stats = bitmap_stats(col("bitmap"))
        bitmap = bitmap_construct_agg(seq % BITMAP_BITS).alias("bitmap")
        block_stats = (
            filter_instrument_trades(decode(stream, *INSTRUMENT_COLUMNS, "ccseq"))
            .filter(seq >= 0)
            .groupBy(floor_to(seq, BITMAP_BITS).alias("base"), *INSTRUMENT_COLUMNS)
            .agg(bitmap, count("*").alias("trades"))
            .select(
                *INSTRUMENT_COLUMNS,
                base,
                "trades",
                *(stats[name].alias(name) for name in ("numbers", "runs")),
                *(
                    (base + stats[name]).alias(name)
                    for name in ("low", "high", "first_run_end")
                ),
            )
        )
        return {
            "status": block_stats.writeStream.outputMode("update").foreachBatch(
                self._update
            )
        }

    def status(self) -> DataFrame:
        """Return each instrument's sequence range, contiguous prefix end, gaps and duplicates."""
        return self._status.read().drop("trades")

    def _update(self, batch: DataFrame, _: int) -> None:
        with cached(batch.hint("rebalance")) as updated_blocks:
            self.blocks.upsert(updated_blocks)
            blocks = self.blocks.read().join(
                updated_blocks, [*INSTRUMENT_COLUMNS], "left_semi"
            )
            self._status.upsert(_compute_sequence_status(blocks))


def _compute_sequence_status(blocks: DataFrame) -> DataFrame:
    """Aggregate block summaries per instrument, merging runs that are contiguous across blocks."""
    next_blocks = blocks.select(
        *INSTRUMENT_COLUMNS, (col("low") - 1).alias("high"), lit(1).alias("joins")
    )
    first_run_ends = (col("runs") > 1) | col("joins").isNull()
    return (
        blocks.join(next_blocks, [*INSTRUMENT_COLUMNS, "high"], "left")
        .groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            F.min("low").alias("first_seq"),
            F.max("high").alias("last_seq"),
            F.min(when(first_run_ends, col("first_run_end"))).alias("complete_through"),
            (F.max("high") - F.min("low") - F.sum("numbers") + 1).alias("missing"),
            (F.sum("runs") - count("joins") - 1).alias("open_gaps"),
            (F.sum("trades") - F.sum("numbers")).alias("repeats"),
            F.sum("trades").alias("trades"),
        )
    )


def sequence_completeness_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Stream the topic into a table of sequence completeness per instrument."""
    job = SequenceJob(spark, folder or scratch_folder(spark))
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance))
    return job.status()
