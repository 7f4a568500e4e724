"""Hourly consensus price per pair, robust to outlier markets.

The market furthest from the mean always has the lowest or highest remaining price. With a pair's
markets sorted by price, iterative outlier removal is a two-pointer scan that runs within a single
row, in time linear in the number of markets. The row holds one price per market, regardless of
the trade count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import HOUR, from_seconds
from tickpane.functions.trades import INSTRUMENT_COLUMNS, PAIR_COLUMNS
from tickpane.operators.screening import filter_priced_trades
from tickpane.sources.tables import TRADE_HISTORY

_MIN_MARKETS = 2


def _sorted_quotes(history: DataFrame) -> DataFrame:
    """Collect the markets of each pair and hour into arrays sorted by VWAP.

    ``rising`` holds quotes by ascending price and ``falling`` holds market names by descending
    price. Both arrays break ties by market name.
    """
    qty, price = col("qty"), col("price")
    price_window = Window.partitionBy("hour", *PAIR_COLUMNS).orderBy(price, "market")
    return (
        filter_priced_trades(history)
        .groupBy(*INSTRUMENT_COLUMNS, floor_to(col("ts"), HOUR).alias("hour"))
        .agg((F.sum(qty * price) / F.sum(qty)).alias("price"))
        .withColumn("running_sum", F.sum(price).over(price_window))
        .groupBy("hour", *PAIR_COLUMNS)
        .agg(
            sort_array(collect_list(struct(price, "market", "running_sum"))).alias(
                "rising"
            ),
            sort_array(collect_list(struct(-price, "market")))["market"].alias(
                "falling"
            ),
        )
    )


def _span_struct(low: Column, high: Column, first_dropped: Column) -> Column:
    """Build the span of retained markets: indices ``low`` to ``high`` of ``rising``, inclusive."""
    return struct(
        low.alias("low"), high.alias("high"), first_dropped.alias("first_dropped")
    )


def _span_size(span: Column) -> Column:
    return span["high"] - span["low"] + 1


def _span_mean(span: Column) -> Column:
    lowest = col("rising")[span["low"]]
    highest = col("rising")[span["high"]]
    return (
        highest["running_sum"] - lowest["running_sum"] + lowest["price"]
    ) / _span_size(span)


def _drop_furthest_outlier(span: Column, tolerance: float) -> Column:
    """Drop the market furthest from the mean, unless within tolerance or at minimum span size."""
    low = span["low"]
    high = span["high"]
    first_dropped = span["first_dropped"]
    quotes, mean = col("rising"), _span_mean(span)
    low_diff = mean - quotes[low]["price"]
    low_market = quotes[low]["market"]
    high_diff = quotes[high]["price"] - mean
    high_market = element_at("falling", -1 - high)
    has_converged = (_span_size(span) <= _MIN_MARKETS) | (
        greatest(low_diff, high_diff) <= tolerance * mean
    )
    should_drop_low = (low_diff > high_diff) | (
        (low_diff == high_diff) & (low_market < high_market)
    )
    return (
        when(has_converged, span)
        .when(
            should_drop_low,
            _span_struct(low + 1, high, coalesce(first_dropped, low_market)),
        )
        .otherwise(_span_struct(low, high - 1, coalesce(first_dropped, high_market)))
    )


def hourly_consensus(history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the mean of market VWAPs per pair and hour after removing outliers.

    While more than two markets remain, drop the one furthest from the mean if its relative
    deviation exceeds ``tolerance``. On a tie, drop the market whose name sorts first.
    """
    market_count = size("rising")
    retained_span = col("kept")
    initial_span = _span_struct(lit(0), market_count - 1, lit(None).cast("string"))
    trimmed_span = aggregate(
        "falling", initial_span, lambda span, _: _drop_furthest_outlier(span, tolerance)
    )
    return (
        _sorted_quotes(history)
        .withColumn("kept", trimmed_span)
        .select(
            *PAIR_COLUMNS,
            from_seconds(col("hour")).alias("hour_start"),
            _span_mean(retained_span).alias("consensus_price"),
            _span_size(retained_span).cast("bigint").alias("markets_kept"),
            (market_count - _span_size(retained_span))
            .cast("bigint")
            .alias("markets_dropped"),
            "kept.first_dropped",
        )
    )


def consensus_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly consensus price per pair, excluding outlier markets."""
    return hourly_consensus(TRADE_HISTORY.read(spark, data_dir))
