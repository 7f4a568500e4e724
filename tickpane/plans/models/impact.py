"""Price impact of buy/sell trade imbalance, per instrument."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tickpane.functions.times import MINUTE
from tickpane.functions.trades import INSTRUMENT_COLUMNS, side_from_flags
from tickpane.plans.market.prices import build_ohlcv_bars
from tickpane.sources.tables import TRADE_HISTORY


def _is_non_constant(column: str) -> Column:
    return F.min(column) != F.max(column)


def fit_price_impact(
    history: DataFrame, period_s: int = 5 * MINUTE, min_samples: int = 10
) -> DataFrame:
    """Fit a least-squares regression of period log return on trade imbalance, per instrument.

    The imbalance is buys minus sells as a share of all trades. A period needs at least two trades
    to have a return. Instruments with constant imbalance are dropped, as their slope is undefined.
    """
    net_buys = count_if(side_from_flags() == "BUY") - count_if(
        side_from_flags() == "SELL"
    )
    samples = (
        build_ohlcv_bars(history, period_s, net_buys.alias("net_buys"))
        .filter(col("trades") >= 2)
        .select(
            *INSTRUMENT_COLUMNS,
            (col("net_buys") / col("trades")).alias("x"),
            log(col("close_price") / col("open_price")).alias("y"),
        )
    )
    return (
        samples.groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            count("*").alias("points"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            when(_is_non_constant("y"), regr_r2("y", "x")).alias("r_squared"),
            _is_non_constant("x").alias("has_line"),
        )
        .filter(col("has_line") & (col("points") >= min_samples))
        .drop("has_line")
    )


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each instrument's five-minute log return on its trade imbalance."""
    return fit_price_impact(TRADE_HISTORY.read(spark, data_dir))
