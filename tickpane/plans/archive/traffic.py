"""Traffic estimates for capacity planning, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    to_json,
    xxhash64,
)

from tickpane.functions.times import is_valid_epoch, utc_date
from tickpane.functions.trades import (
    INSTRUMENT_COLUMNS,
    TRADE_KEY_COLUMNS,
    all_not_null,
)
from tickpane.operators.screening import filter_instrument_trades
from tickpane.sinks.log import write_run
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import scratch_folder

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14
# Frequent-items sketch error is below 3.5 / tracked items, here 0.035% of the day's trades.
_TRACKED_INSTRUMENTS = 10_000
_COUNT_ERROR = 3.5 / _TRACKED_INSTRUMENTS


def _with_received_date(history: DataFrame) -> DataFrame:
    valid_trades = filter_instrument_trades(history).filter(is_valid_epoch(col("rts")))
    return valid_trades.withColumn("received_date", utc_date(col("rts")))


def build_identity_sketches(history: DataFrame) -> DataFrame:
    """Count messages and build a HyperLogLog sketch of trade keys per market and date received."""
    return (
        _with_received_date(history)
        .filter(all_not_null("trade_id"))
        .groupBy("market", "received_date")
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64(*TRADE_KEY_COLUMNS), _REGISTER_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades over a cube of market and date. Rolled-up dimensions are null."""
    return sketches.cube("market", "received_date").agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
    )


def daily_heavy_hitters(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the instruments with at least ``min_share`` of a day's trades.

    Counts are approximate, so instruments just below the threshold may be included. Each task
    builds and shuffles one sketch per day, regardless of the number of instruments.
    """
    if min_share <= 3 * _COUNT_ERROR:
        raise ValueError(
            f"share must exceed {3 * _COUNT_ERROR:g} to stand out from the error"
        )
    max_candidates = int(1 / (min_share - 2 * _COUNT_ERROR))
    top_k = call_function(
        "approx_top_k",
        to_json(array(*INSTRUMENT_COLUMNS)),
        lit(max_candidates),
        lit(_TRACKED_INSTRUMENTS),
    )
    instrument = from_json("item", "array<string>")
    return (
        _with_received_date(history)
        .groupBy("received_date")
        .agg(count("*").alias("day_trades"), top_k.alias("top"))
        .select("received_date", "day_trades", inline("top"))
        .filter(col("count") >= (min_share - _COUNT_ERROR) * col("day_trades"))
        .select(
            "received_date",
            *(
                instrument[index].alias(name)
                for index, name in enumerate(INSTRUMENT_COLUMNS)
            ),
            col("count").alias("estimated_trades"),
            "day_trades",
        )
    )


def distinct_trades_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per market and day, then estimate distinct trades at every grouping level."""
    sketches = build_identity_sketches(TRADE_HISTORY.read(spark, data_dir))
    return estimate_distinct_trades(
        write_run(sketches, output_dir or scratch_folder(spark))
    )


def heavy_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments that account for at least 0.5% of a day's trades."""
    return daily_heavy_hitters(TRADE_HISTORY.read(spark, data_dir))
