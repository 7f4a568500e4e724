"""Size, validation and hash expressions for the raw ``payload`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, octet_length, sha2, unhex, zeroifnull

from tickpane.functions.json_objects import KeyLayout, is_json

# The key layout of a trade message as serialized by the feed.
TRADE_LAYOUT = KeyLayout(
    strings=("TYPE", "M", "FSYM", "TSYM", "F", "ID"),
    numbers=("TS", "Q", "P", "TOTAL", "RTS"),
    optional_numbers=("CCSEQ", "TSNS", "RTSNS"),
)


def payload_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or 0 for null."""
    return zeroifnull(octet_length("payload"))


def payload_is_json() -> Column:
    """Check whether the payload is exactly one RFC 8259 JSON value. Returns false for null."""
    return expr(is_json("payload"))


def payload_is_regular() -> Column:
    """Check whether the payload matches ``TRADE_LAYOUT``. This is cheaper than decoding it."""
    return expr(TRADE_LAYOUT.matches("payload"))


def payload_digest() -> Column:
    """Return a 32-byte SHA-256 digest to replace the payload in shuffles and state; null for null."""
    return unhex(sha2("payload", 256))
