"""Trading activity reports: order flow, market share, rankings and trade size distribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    rank,
    try_divide,
    when,
)

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_seconds,
    is_valid_epoch,
    utc_date,
)
from tickpane.functions.trades import (
    PAIR_COLUMNS,
    all_not_null,
    is_trade,
    side_from_flags,
)
from tickpane.operators.joins import lookup_join
from tickpane.operators.metrics import MINUTELY_WINDOWS
from tickpane.operators.ranking import top_n_per_key
from tickpane.operators.screening import filter_priced_trades
from tickpane.operators.windows import (
    Measure,
    SlidingWindow,
    aggregate_panes_by_window,
    count_of,
    aggregate_into_panes,
    merge_windows,
    sum_of,
)
from tickpane.sources.tables import TRADE_HISTORY

QUARTER_HOURLY_WINDOWS = SlidingWindow(size=HOUR, slide=15 * MINUTE)

_VOLUME_QUANTILES = {"p50_volume": 0.5, "p95_volume": 0.95}
# A KLL sketch of this size has a rank error below 0.2% with 99% confidence.
_SKETCH_SIZE = 1600


def _buy_share(buy_qty: Column, sell_qty: Column) -> Column:
    return try_divide(buy_qty, buy_qty + sell_qty)


def order_flow(history: DataFrame, period_s: int = 5 * MINUTE) -> DataFrame:
    """Sum quantity by side per pair and period, with the period and day-to-date buy shares."""
    sides = {"buy_qty": "BUY", "sell_qty": "SELL", "other_qty": "UNKNOWN"}
    qty_aggs = [
        F.sum(when(col("side") == side, col("qty")).otherwise(0.0)).alias(name)
        for name, side in sides.items()
    ]
    period_totals = (
        filter_priced_trades(history)
        .withColumn("side", coalesce(side_from_flags(), lit("UNKNOWN")))
        .groupBy(*PAIR_COLUMNS, floor_to(col("ts"), period_s).alias("start"))
        .agg(*qty_aggs)
        .withColumn("day", floor_to(col("start"), DAY))
    )
    intraday_window = Window.partitionBy("day", *PAIR_COLUMNS).orderBy("start")
    buy_qty = col("buy_qty")
    sell_qty = col("sell_qty")
    cum_buy_qty = F.sum(buy_qty).over(intraday_window)
    cum_sell_qty = F.sum(sell_qty).over(intraday_window)
    return period_totals.select(
        *PAIR_COLUMNS,
        from_seconds(col("start")).alias("period_start"),
        *sides,
        _buy_share(buy_qty, sell_qty).alias("buy_share"),
        _buy_share(cum_buy_qty, cum_sell_qty).alias("day_buy_share"),
    )


def market_shares(history: DataFrame) -> DataFrame:
    """Compute each market's share of a pair's daily quantity and its rank by trade count."""
    pair_day_window = Window.partitionBy("trade_date", *PAIR_COLUMNS)
    return (
        filter_priced_trades(history)
        .groupBy(utc_date(col("ts")).alias("trade_date"), *PAIR_COLUMNS, "market")
        .agg(count("*").alias("trades"), F.sum("qty").alias("qty_sum"))
        .withColumn(
            "qty_share", col("qty_sum") / F.sum("qty_sum").over(pair_day_window)
        )
        .withColumn("place", rank().over(pair_day_window.orderBy(desc("trades"))))
    )


def top_pairs_by_trade_count(
    history: DataFrame, top_n: int = 5, windows: SlidingWindow = MINUTELY_WINDOWS
) -> DataFrame:
    """Return the top N pairs by trade count in each window, with their share of its trades."""
    trades = history.filter(
        is_trade() & all_not_null(*PAIR_COLUMNS) & is_valid_epoch(col("ts"))
    )
    panes = aggregate_into_panes(
        trades, col("ts"), windows, [count_of("trades")], PAIR_COLUMNS
    )
    counts = aggregate_panes_by_window(
        panes, windows, [F.sum("trades").alias("trades")], PAIR_COLUMNS
    )
    totals = merge_windows(
        panes, col("pane"), windows, [sum_of("all_trades", col("trades"))]
    )
    top_pairs = top_n_per_key(
        counts, ["window_end"], [desc("trades"), *PAIR_COLUMNS], top_n
    )
    share = col("trades") / col("all_trades")
    return lookup_join(top_pairs, totals, ["window_end"]).select(
        "window_end", "place", *PAIR_COLUMNS, "trades", share.alias("trade_share")
    )


def daily_largest_trades(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N trades by quote volume per pair and day, with their daily volume share."""
    group_keys = ["trade_date", *PAIR_COLUMNS]
    volume = col("quote_volume")
    trades = filter_priced_trades(history).withColumns(
        {"trade_date": utc_date(col("ts")), "quote_volume": col("qty") * col("price")}
    )
    totals = trades.groupBy(*group_keys).agg(F.sum(volume).alias("day_volume"))
    top_trades = top_n_per_key(trades, group_keys, [volume.desc(), "row_id"], top_n)
    share = volume / col("day_volume")
    return lookup_join(top_trades, totals, group_keys).select(
        *group_keys, "place", "row_id", "market", volume, share.alias("volume_share")
    )


def volume_quantiles(
    history: DataFrame, windows: SlidingWindow = QUARTER_HOURLY_WINDOWS
) -> DataFrame:
    """Estimate the median and 95th percentile of trade volume per pair and window.

    Each trade is added only to its pane's sketch; pane sketches are then merged per window.
    """
    sketch = Measure(
        "sketch",
        kll_sketch_agg_double(col("qty") * col("price"), _SKETCH_SIZE),
        lambda sketches: kll_merge_agg_double(sketches, _SKETCH_SIZE),
    )
    measures = [count_of("trades"), sketch]
    merged = merge_windows(
        filter_priced_trades(history), col("ts"), windows, measures, PAIR_COLUMNS
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in _VOLUME_QUANTILES.items()
    ]
    return merged.select(*PAIR_COLUMNS, "window_end", "trades", *estimates)


def buy_sell_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buy and sell quantities per pair, by five-minute period and day to date."""
    return order_flow(TRADE_HISTORY.read(spark, data_dir))


def market_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily market share per pair to help choose subscriptions."""
    return market_shares(TRADE_HISTORY.read(spark, data_dir))


def top_pairs_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most traded pairs per five-minute window, sliding every minute."""
    return top_pairs_by_trade_count(TRADE_HISTORY.read(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest trades per pair and day."""
    return daily_largest_trades(TRADE_HISTORY.read(spark, data_dir))


def trade_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 trade volume per pair over one-hour sliding windows."""
    return volume_quantiles(TRADE_HISTORY.read(spark, data_dir))
