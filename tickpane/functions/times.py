"""Conversions between epoch values and timezone-naive UTC timestamps.

All conversions use interval arithmetic from the epoch, so results are unaffected by the session
time zone and its daylight-saving gaps.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    expr,
    unix_micros,
    when,
)

from tickpane.functions.numbers import floor_to, int_div

MICROS = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

# Feeds send 0 for an unknown time, and occasionally milliseconds instead of seconds.
_VALID_EPOCH_RANGE = (1, 4_000_000_000)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return from_micros(seconds * MICROS)


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return int_div(timestamp - expr(_EPOCH), expr(_MICROSECOND))


def utc_now() -> Column:
    """Return the UTC timestamp of the query, or of the micro-batch when streaming."""
    return from_micros(unix_micros(current_timestamp()))


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return int_div(floor_to(to_micros(timestamp), MICROS), MICROS)


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned period of ``period_seconds`` containing ``seconds``."""
    return from_seconds(floor_to(seconds, period_seconds))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(int_div(floor_to(seconds, DAY), DAY).cast("int"))


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether reported epoch seconds are within the plausible range."""
    return seconds.between(*_VALID_EPOCH_RANGE)


def nanos_or_zero(nanos: Column) -> Column:
    """Return the sub-second nanoseconds, or 0 if they are null or out of range."""
    return when(nanos.between(0, 999_999_999), nanos).otherwise(0)


def to_epoch_micros(seconds: Column, nanos: Column) -> Column:
    """Combine seconds and nanoseconds into epoch microseconds; null if ``seconds`` is invalid."""
    return when(
        is_valid_epoch(seconds), seconds * MICROS + int_div(nanos_or_zero(nanos), 1000)
    )
