"""Price time series per instrument: OHLCV bars, moving averages and risk metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, log, max_by, min_by, sqrt, struct

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import MINUTE, from_seconds
from tickpane.functions.trades import INSTRUMENT_COLUMNS
from tickpane.operators.ranking import aggregate_ranked
from tickpane.operators.screening import TRADE_ORDER, filter_priced_trades
from tickpane.operators.smoothing import with_exponential_averages
from tickpane.sources.tables import TRADE_HISTORY


def build_ohlcv_bars(
    history: DataFrame, period_s: int = MINUTE, *extra_aggs: Column
) -> DataFrame:
    """Build an OHLCV bar for each instrument and period with at least one trade.

    ``extra_aggs`` adds aggregates over the same trades.
    """
    sort_key = struct(*TRADE_ORDER)
    return aggregate_ranked(
        filter_priced_trades(history).withColumn(
            "bar_start", floor_to(col("ts"), period_s)
        ),
        [*INSTRUMENT_COLUMNS, "bar_start"],
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        count("*").alias("trades"),
        F.sum("qty").alias("base_volume"),
        F.sum(col("qty") * col("price")).alias("quote_volume"),
        *extra_aggs,
    ).withColumn("bar_start", from_seconds(col("bar_start")))


def daily_risk(history: DataFrame, period_s: int = 5 * MINUTE) -> DataFrame:
    """Compute realized volatility and maximum drawdown per instrument and day.

    Days with fewer than two closes are excluded. Periods without trades are skipped rather than
    filled, and returns never cross midnight.
    """
    close = col("close_price")
    intraday_window = Window.partitionBy(*INSTRUMENT_COLUMNS, "trade_date").orderBy(
        "bar_start"
    )
    return (
        build_ohlcv_bars(history, period_s)
        .withColumn("trade_date", col("bar_start").cast("date"))
        .withColumns(
            {
                "log_return": log(close / lag(close).over(intraday_window)),
                "drawdown": 1 - close / F.max(close).over(intraday_window),
            }
        )
        .groupBy(*INSTRUMENT_COLUMNS, "trade_date")
        .agg(
            count("*").alias("closes"),
            sqrt(F.sum(col("log_return") ** 2)).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(col("closes") >= 2)
    )


def smooth_trade_prices(
    history: DataFrame, fast_alpha: float = 0.2, slow_alpha: float = 0.01
) -> DataFrame:
    """Compute fast and slow EMAs of each instrument's price, weighted per trade."""
    trades = filter_priced_trades(history).select(
        *INSTRUMENT_COLUMNS, *TRADE_ORDER, "price"
    )
    return with_exponential_averages(
        trades,
        INSTRUMENT_COLUMNS,
        TRADE_ORDER,
        "price",
        fast_price=fast_alpha,
        slow_price=slow_alpha,
    ).select("row_id", *INSTRUMENT_COLUMNS, "fast_price", "slow_price")


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars for every instrument."""
    return build_ohlcv_bars(TRADE_HISTORY.read(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily risk metrics from its five-minute closes."""
    return daily_risk(TRADE_HISTORY.read(spark, data_dir))


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each instrument's price with fast and slow exponential moving averages."""
    return smooth_trade_prices(TRADE_HISTORY.read(spark, data_dir))
