"""Column expressions for interpreting trade message fields.

Decoded messages and archived rows use the same column names, so these expressions apply to both.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tickpane.functions.times import to_epoch_micros

PAIR_COLUMNS = ("fsym", "tsym")
INSTRUMENT_COLUMNS = ("market", *PAIR_COLUMNS)
INSTRUMENT_SCHEMA = "market string, fsym string, tsym string"
TRADE_KEY_COLUMNS = (*INSTRUMENT_COLUMNS, "trade_id")
RULE_COLUMNS = ("msg_type", *PAIR_COLUMNS, "flags")

# The feed's message type for trades, and the bitmasks for trade flags.
TRADE_TYPE = "0"
SIDE_BITS = {"SELL": 1, "BUY": 2, "UNKNOWN": 4}
REVERSED_BIT = 8

# Prices and quantities outside this range are feed errors. Multiplying two valid values cannot overflow.
_VALID_AMOUNT_RANGE = (1e-15, 1e15)


def is_trade() -> Column:
    """Check whether the message is a trade rather than a control or order book message."""
    return col("msg_type") == TRADE_TYPE


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(lambda acc, name: acc & col(name).isNotNull(), columns, lit(True))


def is_valid_amount(amount: Column) -> Column:
    """Check whether a price or quantity is positive and within the plausible range."""
    return amount.between(*_VALID_AMOUNT_RANGE)


def lag_micros() -> Column:
    """Return the trade-to-receipt latency in microseconds; negative if the market's clock is ahead."""
    received_micros = to_epoch_micros(col("rts"), col("rtsns"))
    return received_micros - to_epoch_micros(col("ts"), col("tsns"))


def is_pair(base: str, quote: str) -> Column:
    """Check whether the message has exactly the given base and quote symbols."""
    return (col("fsym") == base) & (col("tsym") == quote)


def side_from_flags() -> Column:
    """Return the side if the flags are one side bit plus an optional reversal bit, otherwise null."""
    return coalesce(
        *(
            when(col("flags").isin(str(bit), str(bit | REVERSED_BIT)), side)
            for side, bit in SIDE_BITS.items()
        )
    )


def is_flagged_reversed() -> Column:
    """Check whether the flags are exactly one side bit plus the reversal bit. Never null."""
    reversed_flags = [str(bit | REVERSED_BIT) for bit in SIDE_BITS.values()]
    return coalesce(col("flags").isin(reversed_flags), lit(False))


def unreversed_pair() -> list[Column]:
    """Return ``fsym`` and ``tsym``, swapped back if the feed reversed the trade."""
    is_reversed = is_flagged_reversed()
    return [
        when(is_reversed, col("tsym")).otherwise(col("fsym")).alias("fsym"),
        when(is_reversed, col("fsym")).otherwise(col("tsym")).alias("tsym"),
    ]


def flag_bits() -> Column:
    """Parse the flags as an integer if they are one to nine ASCII digits, otherwise return null."""
    return when(col("flags").rlike(r"\A[0-9]{1,9}\z"), col("flags").try_cast("int"))


def side_from_bits(bits: Column) -> Column:
    """Return the side if exactly one side bit is set, otherwise ``INVALID``."""
    side_bits = bits.bitwiseAND(sum(SIDE_BITS.values()))
    side_cases = (when(side_bits == bit, side) for side, bit in SIDE_BITS.items())
    return coalesce(*side_cases, lit("INVALID"))


@dataclass(frozen=True)
class TradeRule:
    """Trade filter for a metric, with one flag value for a pair and another for the reversed pair.

    Flags are compared as strings, not bitmasks. The default selects BTC-USD buys.
    """

    base: str = "BTC"
    quote: str = "USD"
    direct_flag: str = "2"
    reversed_flag: str = "10"

    def on_pair(self) -> Column:
        """Check whether the message is for the rule's pair, in either direction."""
        return is_pair(self.base, self.quote) | is_pair(self.quote, self.base)

    def matches_direct(self) -> Column:
        """Check whether the message is a matching trade on the direct pair. Never null."""
        return self._matches(self.base, self.quote, self.direct_flag)

    def matches_reversed(self) -> Column:
        """Check whether the message is a matching trade on the reversed pair. Never null."""
        return self._matches(self.quote, self.base, self.reversed_flag)

    def matches(self) -> Column:
        """Check whether the message is a matching trade in either direction. Never null."""
        return self.matches_direct() | self.matches_reversed()

    @staticmethod
    def _matches(fsym: str, tsym: str, flags: str) -> Column:
        return (
            col("msg_type").eqNullSafe(TRADE_TYPE)
            & col("fsym").eqNullSafe(fsym)
            & col("tsym").eqNullSafe(tsym)
            & col("flags").eqNullSafe(flags)
        )


BTC_USD_BUYS = TradeRule()
