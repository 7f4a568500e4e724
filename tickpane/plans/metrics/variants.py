"""Variants of the archive window metrics for other trade rules, amount fields and pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, try_divide, when, zeroifnull

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import DAY, HOUR, MINUTE, from_seconds, is_valid_epoch
from tickpane.functions.trades import (
    BTC_USD_BUYS,
    PAIR_COLUMNS,
    REVERSED_BIT,
    SIDE_BITS,
    TradeRule,
    all_not_null,
    is_pair,
    is_valid_amount,
    is_trade,
    side_from_flags,
    unreversed_pair,
)
from tickpane.operators.metrics import (
    LONG_WINDOWS,
    MINUTELY_WINDOWS,
    archive_summary_measures,
    avg_volume,
)
from tickpane.operators.windows import SlidingWindow, count_of, merge_windows, sum_of
from tickpane.sinks.log import write_run
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import scratch_folder

CHART_GRAINS_S = (5, MINUTE, 5 * MINUTE, HOUR, DAY)


def _aggregate_volume_and_price(
    df: DataFrame, condition: Column, windows: SlidingWindow, keys: Sequence[str] = ()
) -> DataFrame:
    valid_rows = df.filter(is_valid_epoch(col("ts")))
    summaries = merge_windows(
        valid_rows, col("ts"), windows, archive_summary_measures(condition), keys
    )
    return summaries.select(
        *keys,
        "window_end",
        col("buys").alias("trades"),
        avg_volume().alias("avg_volume"),
        "max_price",
    )


def sell_side_windows(
    history: DataFrame,
    base: str = "BTC",
    quote: str = "USD",
    windows: SlidingWindow = LONG_WINDOWS,
) -> DataFrame:
    """Compute average volume and maximum price per trade-time window under the sell-side rule.

    The rule matches reversed sells on the swapped pair and all other trades on the direct pair,
    including its buys.
    """
    is_reversed_sell = col("flags") == str(SIDE_BITS["SELL"] | REVERSED_BIT)
    matches_direct = is_pair(base, quote) & ~is_reversed_sell
    matches_reversed = is_pair(quote, base) & is_reversed_sell
    return _aggregate_volume_and_price(
        history, is_trade() & (matches_direct | matches_reversed), windows
    )


def pair_side_windows(
    history: DataFrame, windows: SlidingWindow = MINUTELY_WINDOWS
) -> DataFrame:
    """Compute average volume and maximum price per pair, side and trade-time window.

    Trades are aggregated across markets. As in the main metrics, a reversed trade is attributed to
    the swapped pair with its amounts unchanged.
    """
    trades = history.filter(is_trade() & all_not_null(*PAIR_COLUMNS)).select(
        *unreversed_pair(), side_from_flags().alias("side"), "ts", "total", "price"
    )
    trades_with_side = trades.filter(all_not_null("side"))
    return _aggregate_volume_and_price(
        trades_with_side, lit(True), windows, [*PAIR_COLUMNS, "side"]
    )


def trade_size_windows(
    history: DataFrame,
    rule: TradeRule = BTC_USD_BUYS,
    windows: SlidingWindow = LONG_WINDOWS,
) -> DataFrame:
    """Compute the mean quantity of matching trades per receive-time window, or 0 if none match.

    Reversed trades report their quantity in the quote asset, so ``direct_avg_size`` excludes them.
    """
    rts, qty = col("rts"), col("qty")
    is_match = rule.matches() & is_valid_amount(qty)
    is_direct_match = rule.matches_direct() & is_valid_amount(qty)
    measures = [
        count_of("sized_buys", is_match),
        sum_of("sized_qty", when(is_match, qty)),
        count_of("direct_buys", is_direct_match),
        sum_of("direct_qty", when(is_direct_match, qty)),
    ]
    return merge_windows(
        history.filter(is_valid_epoch(rts)), rts, windows, measures
    ).select(
        "window_end",
        "sized_buys",
        zeroifnull(try_divide("sized_qty", "sized_buys")).alias("avg_size"),
        zeroifnull(try_divide("direct_qty", "direct_buys")).alias("direct_avg_size"),
    )


def period_summaries(
    history: DataFrame,
    rule: TradeRule = BTC_USD_BUYS,
    grains_s: Sequence[int] = CHART_GRAINS_S,
) -> DataFrame:
    """Aggregate the summary metrics by trade time at several time grains.

    Trades are scanned once, at the finest grain; coarser grains are rolled up from it.
    """
    finest_grain = min(grains_s)
    if any(grain % finest_grain for grain in grains_s):
        raise ValueError(
            f"every grain must be a multiple of the finest, got {grains_s}"
        )
    measures = archive_summary_measures(rule.matches())
    return (
        history.filter(is_valid_epoch(col("ts")))
        .groupBy(floor_to(col("ts"), finest_grain).alias("second"))
        .agg(*(measure.partial() for measure in measures))
        .withColumn("grain_s", explode(lit(list(grains_s))))
        .groupBy("grain_s", floor_to(col("second"), col("grain_s")).alias("start"))
        .agg(*(measure.merged() for measure in measures))
        .select(
            "grain_s",
            from_seconds(col("start")).alias("period_start"),
            "messages",
            "buys",
            zeroifnull("volume_sum").alias("volume_sum"),
            avg_volume().alias("avg_volume"),
            "max_price",
        )
    )


def sell_rule_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute BTC-USD volume and price under the sell-side rule."""
    return sell_side_windows(TRADE_HISTORY.read(spark, data_dir))


def pair_side_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute volume and price each minute, for all pairs and sides."""
    return pair_side_windows(TRADE_HISTORY.read(spark, data_dir))


def avg_trade_size_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute average size of BTC-USD buys."""
    return trade_size_windows(TRADE_HISTORY.read(spark, data_dir))


def window_summary_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write BTC-USD buy summaries for zoomable charts, partitioned by grain (5 seconds to 1 day)."""
    summaries = period_summaries(TRADE_HISTORY.read(spark, data_dir))
    return write_run(summaries, output_dir or scratch_folder(spark), "grain_s")
