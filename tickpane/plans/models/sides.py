"""Buy/sell classification for trades on markets that do not report a side.

Buyers pay the ask and sellers get the bid, so a buy tends to be priced above adjacent trades,
more reliably so the closer they are in time. Each trade is described by a few such ternary
features, and the model is the share of buys among training trades with the same feature values.
Training is therefore a single aggregation, regardless of the size of the archive.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    nullif,
    signum,
    struct,
    when,
    zeroifnull,
)

from tickpane.functions.numbers import int_div
from tickpane.functions.times import HOUR, MINUTE
from tickpane.functions.trades import INSTRUMENT_COLUMNS, side_from_flags
from tickpane.operators.running import with_lead_lag
from tickpane.operators.screening import TRADE_ORDER, filter_priced_trades
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import materialize

# Ordered from coarse to fine. Estimates for rare patterns are smoothed towards the parent level.
_SIGN_LEVELS = (
    ("against_last",),
    ("against_last", "against_next"),
    ("against_last", "against_next", "against_second_last"),
    (
        "against_last",
        "against_next",
        "against_second_last",
        "pause_before",
        "pause_after",
    ),
)
SIGNS = list(_SIGN_LEVELS[-1])
_PRIOR_TRADES = 30
_TICK_PRIOR = 0.2
_SHORT_PAUSE_S, _LONG_PAUSE_S = 10, 15 * MINUTE
_HOLD_OUT_EVERY_HOURS = 5


def _price_diff_sign(neighbour: str) -> Column:
    return zeroifnull(signum(col("price") - col(f"{neighbour}.price")).cast("tinyint"))


def _time_gap_bucket(neighbour: str) -> Column:
    gap_s = F.abs(col("ts") - col(f"{neighbour}.ts"))
    return when(gap_s < _SHORT_PAUSE_S, 0).when(gap_s < _LONG_PAUSE_S, 1).otherwise(2)


def trade_signs(history: DataFrame) -> DataFrame:
    """Return each priced trade's ``side`` and ``SIGNS`` features, which use only price and time."""
    side = side_from_flags().alias("side")
    trades = filter_priced_trades(history).select(
        *INSTRUMENT_COLUMNS, *TRADE_ORDER, "price", side
    )
    with_neighbours = with_lead_lag(
        trades,
        INSTRUMENT_COLUMNS,
        TRADE_ORDER,
        struct("price", "ts"),
        second_last=-2,
        last=-1,
        next=1,
    )
    return with_neighbours.select(
        "row_id",
        "ts",
        "side",
        *(
            _price_diff_sign(name).alias(f"against_{name}")
            for name in ("second_last", "last", "next")
        ),
        _time_gap_bucket("last").alias("pause_before"),
        _time_gap_bucket("next").alias("pause_after"),
    )


def fit_side_model(trades: DataFrame, is_training: Column) -> DataFrame:
    """Estimate ``buy_probability`` for each observed ``SIGNS`` pattern (at most 3^5 rows)."""
    pattern_counts = trades.groupBy(*SIGNS).agg(
        count_if(is_training & (col("side") == "BUY")).alias("buys"),
        count_if(is_training & col("side").isin("BUY", "SELL")).alias("labelled"),
    )
    probability = 0.5 + _TICK_PRIOR * col("against_last")
    for level in _SIGN_LEVELS:
        level_window = Window.partitionBy(*level)
        probability = (
            F.sum("buys").over(level_window) + _PRIOR_TRADES * probability
        ) / (F.sum("labelled").over(level_window) + _PRIOR_TRADES)
    return pattern_counts.select(*SIGNS, probability.alias("buy_probability"))


def infer_sides(history: DataFrame) -> DataFrame:
    """Predict the side of trades flagged as unknown and of labelled holdout trades.

    Every fifth hour is held out of training, so that accuracy can be evaluated from the result.
    """
    trades = materialize(trade_signs(history))
    is_held_out = int_div(col("ts"), HOUR) % _HOLD_OUT_EVERY_HOURS == 0
    model = fit_side_model(trades, ~is_held_out)
    side = col("side")
    predicted_side = when(col("buy_probability") >= 0.5, "BUY").otherwise("SELL")
    return (
        trades.filter((side == "UNKNOWN") | (side.isNotNull() & is_held_out))
        .join(broadcast(model), SIGNS)
        .select(
            "row_id",
            nullif(side, lit("UNKNOWN")).alias("known_side"),
            "buy_probability",
            predicted_side.alias("predicted_side"),
        )
    )


def unknown_side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled trades and predict the side of unknown-side trades."""
    return infer_sides(TRADE_HISTORY.read(spark, data_dir))
