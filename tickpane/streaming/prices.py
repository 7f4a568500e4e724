"""Streaming job that maintains a table of the latest price per instrument."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.times import (
    from_micros,
    to_epoch_micros,
    is_valid_epoch,
    nanos_or_zero,
)
from tickpane.functions.trades import (
    INSTRUMENT_COLUMNS,
    INSTRUMENT_SCHEMA,
    is_valid_amount,
)
from tickpane.operators.decode import decode
from tickpane.operators.screening import filter_instrument_trades
from tickpane.sinks.table import KeyedTable
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob

_PRICE_SCHEMA = (
    f"{INSTRUMENT_SCHEMA}, record_id bigint, last_price double, traded_at timestamp_ntz, "
    "trades bigint"
)


class LatestPriceJob(StreamJob):
    """Tracks each instrument's latest price by event time, so late trades cannot roll it back."""

    name = "latest-price"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # The trade count increases monotonically, so it identifies an instrument's latest row.
        self.prices = KeyedTable(
            spark,
            f"{folder}/prices",
            _PRICE_SCHEMA,
            key=INSTRUMENT_COLUMNS,
            rank=["trades"],
        )

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer that upserts prices for the instruments traded in each batch."""
        trades = filter_instrument_trades(
            decode(stream, *INSTRUMENT_COLUMNS, "price", "ts", "tsns")
        ).filter(is_valid_amount(col("price")) & is_valid_epoch(col("ts")))
        sort_key = struct(
            "ts", nanos_or_zero(col("tsns")).alias("tsns"), "record_id", "price"
        )
        traded_at = from_micros(to_epoch_micros(col("last.ts"), col("last.tsns")))
        latest_prices = (
            trades.groupBy(*INSTRUMENT_COLUMNS)
            .agg(F.max(sort_key).alias("last"), count("*").alias("trades"))
            .select(
                *INSTRUMENT_COLUMNS,
                "last.record_id",
                col("last.price").alias("last_price"),
                traded_at.alias("traded_at"),
                "trades",
            )
        )
        writer = latest_prices.writeStream.outputMode("update")
        return {
            "prices": writer.foreachBatch(lambda batch, _: self.prices.upsert(batch))
        }


def latest_price_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Stream the topic into a table of the latest price per instrument."""
    job = LatestPriceJob(spark, folder or scratch_folder(spark))
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance))
    return job.prices.read()
