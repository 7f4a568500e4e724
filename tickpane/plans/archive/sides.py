"""Decode trade sides from flags and normalize trades that the feed reversed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tickpane.functions.trades import (
    BTC_USD_BUYS,
    REVERSED_BIT,
    TradeRule,
    flag_bits,
    is_flagged_reversed,
    is_trade,
    side_from_bits,
    side_from_flags,
    unreversed_pair,
)
from tickpane.operators.screening import filter_priced_trades
from tickpane.sources.tables import TRADE_HISTORY


def decode_flags(history: DataFrame, rule: TradeRule = BTC_USD_BUYS) -> DataFrame:
    """Decode each trade's flags as a bitmask and report whether the trade matches ``rule``.

    The rule compares strings, so flags like ``02`` or ``18`` decode to a buy but do not match.
    """
    bits = col("flag_bits")
    return (
        history.filter(is_trade())
        .withColumn("flag_bits", flag_bits())
        .select(
            "row_id",
            bits,
            side_from_bits(bits).alias("side"),
            (bits.bitwiseAND(REVERSED_BIT) != 0).alias("is_reversed"),
            rule.matches().alias("is_counted"),
        )
    )


def normalize_reversed_trades(history: DataFrame) -> DataFrame:
    """Return priced trades as executed, swapping the pair and inverting the price if reversed."""
    was_reversed = is_flagged_reversed()
    price, qty = col("price"), col("qty")
    normalized = filter_priced_trades(history).select(
        "row_id",
        "market",
        *unreversed_pair(),
        coalesce(side_from_flags(), lit("UNKNOWN")).alias("side"),
        was_reversed.alias("was_reversed"),
        when(was_reversed, 1 / price).otherwise(price).alias("price"),
        when(was_reversed, qty * price).otherwise(qty).alias("qty"),
    )
    return normalized.withColumn("total", qty * price)


def trade_flag_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the flags of every archived trade into a side and a reversal indicator."""
    return decode_flags(TRADE_HISTORY.read(spark, data_dir))


def restore_reversed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize reversed trades so that they are comparable with direct ones."""
    return normalize_reversed_trades(TRADE_HISTORY.read(spark, data_dir))
