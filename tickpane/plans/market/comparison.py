"""Cross-market price comparison per pair: VWAP, spreads and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, max_by, min_by, struct

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import MINUTE
from tickpane.functions.trades import INSTRUMENT_COLUMNS, PAIR_COLUMNS
from tickpane.operators.joins import lookup_join
from tickpane.operators.medians import exact_medians
from tickpane.operators.metrics import MINUTELY_WINDOWS
from tickpane.operators.ranking import aggregate_ranked
from tickpane.operators.screening import TRADE_ORDER, filter_priced_trades
from tickpane.operators.windows import (
    Measure,
    SlidingWindow,
    aggregate_panes_by_window,
    count_of,
    max_of,
    merge_windows,
    min_of,
    sum_of,
)
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import materialize


def aggregate_pair_windows(
    history: DataFrame, *measures: Measure, windows: SlidingWindow = MINUTELY_WINDOWS
) -> DataFrame:
    """Compute the given measures over priced trades per pair and event-time window.

    For aggregates that cannot be merged, use :func:`tickpane.operators.windows.aggregate_windows`.
    """
    return merge_windows(
        filter_priced_trades(history), col("ts"), windows, measures, PAIR_COLUMNS
    )


def vwap_windows(
    history: DataFrame, windows: SlidingWindow = MINUTELY_WINDOWS
) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) and price range per pair and window."""
    qty, price = col("qty"), col("price")
    window_stats = aggregate_pair_windows(
        history,
        count_of("trades"),
        sum_of("qty_sum", qty),
        sum_of("turnover", qty * price),
        min_of("low_price", price),
        max_of("high_price", price),
        windows=windows,
    )
    # Clamp the VWAP so floating-point error cannot push it outside the price range.
    vwap = least(greatest(col("turnover") / col("qty_sum"), "low_price"), "high_price")
    return window_stats.select(
        *PAIR_COLUMNS,
        "window_end",
        "trades",
        "qty_sum",
        vwap.alias("vwap"),
        "low_price",
        "high_price",
    )


def compute_spreads(
    history: DataFrame, windows: SlidingWindow = MINUTELY_WINDOWS
) -> DataFrame:
    """Find the lowest- and highest-priced markets for each pair quoted by at least two markets.

    Quotes are sampled at each window end, using each market's last price within the window.
    """
    closes = aggregate_ranked(
        filter_priced_trades(history).withColumn(
            "pane", floor_to(col("ts"), windows.pane)
        ),
        [*INSTRUMENT_COLUMNS, "pane"],
        max_by("price", struct(*TRADE_ORDER)).alias("price"),
    )
    last_price = max_by("price", "pane").alias("price")
    price_ranges = aggregate_ranked(
        aggregate_panes_by_window(closes, windows, [last_price], INSTRUMENT_COLUMNS),
        [*PAIR_COLUMNS, "window_end"],
        count("*").alias("markets"),
        min_by("market", struct("price", "market")).alias("low_market"),
        F.min("price").alias("low_price"),
        min_by("market", struct(-col("price"), "market")).alias("high_market"),
        F.max("price").alias("high_price"),
    )
    return (
        price_ranges.filter(col("markets") >= 2)
        .withColumnRenamed("window_end", "quoted_at")
        .withColumn("price_ratio", col("high_price") / col("low_price"))
    )


def find_price_outliers(
    history: DataFrame,
    period_s: int = 5 * MINUTE,
    ratio_bounds: tuple[float, float] = (0.95, 1.05),
    min_group_size: int = 3,
) -> DataFrame:
    """Return trades whose price-to-median ratio is outside ``ratio_bounds``.

    The exact median is computed per pair and period. It lies within the group's price range, so
    groups with a narrow range cannot contain outliers and are pruned before ranking.
    """
    group_keys = [*PAIR_COLUMNS, "period"]
    trades = filter_priced_trades(history).select(
        "row_id",
        *INSTRUMENT_COLUMNS,
        "price",
        floor_to(col("ts"), period_s).alias("period"),
    )
    low, high = F.min("price"), F.max("price")
    has_wide_range = (low / high < ratio_bounds[0]) | (high / low > ratio_bounds[1])
    candidate_groups = (
        trades.groupBy(*group_keys)
        .agg(count("*").alias("peers"), has_wide_range.alias("is_wide"))
        .filter(col("is_wide") & (col("peers") >= min_group_size))
        .drop("is_wide")
    )
    candidate_trades = materialize(lookup_join(trades, candidate_groups, group_keys))
    medians = exact_medians(candidate_trades, group_keys, "price", "peers").drop(
        "peers"
    )
    return (
        lookup_join(candidate_trades, medians, group_keys)
        .select(
            "row_id",
            *INSTRUMENT_COLUMNS,
            "price",
            col("median").alias("median_price"),
            (col("price") / col("median")).alias("price_ratio"),
            "peers",
        )
        .filter(~col("price_ratio").between(*ratio_bounds))
    )


def sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's VWAP over five-minute windows, sliding every minute."""
    return vwap_windows(TRADE_HISTORY.read(spark, data_dir))


def cross_market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the markets' latest prices per pair and minute."""
    return compute_spreads(TRADE_HISTORY.read(spark, data_dir))


def price_outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades over 5% off their pair's five-minute median, which would distort a maximum."""
    return find_price_outliers(TRADE_HISTORY.read(spark, data_dir))
