"""Arithmetic that tolerates invalid amounts, and string formatting of results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    get,
    lit,
    octet_length,
    pmod,
    printf,
    regexp_replace,
    sequence,
    transform,
    when,
    zeroifnull,
)

WIDE_INTEGER = "decimal(38,0)"

_INT64_LIMIT = 2.0**63
_EXACT_DOUBLE_DIGITS = 15
_MAX_DOUBLE_DIGITS = 17


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a 64-bit integer, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def is_finite(amount: Column) -> Column:
    """Check that the amount is neither NaN nor infinite. Returns null for null input."""
    return F.abs(amount) < math.inf


def fits_int64(amount: Column) -> Column:
    """Check whether a double's integer part fits in int64. Returns false for null and NaN."""
    return coalesce((amount >= -_INT64_LIMIT) & (amount < _INT64_LIMIT), lit(False))


def truncate_or_zero(amount: Column) -> Column:
    """Truncate a double toward zero, or return 0 if it is null, NaN or outside the int64 range."""
    return when(fits_int64(amount), amount.cast("bigint")).otherwise(0)


def parse_integer(number: Column) -> Column:
    """Parse a JSON number string as int64, or return null if it has a fraction or exponent."""
    return number.try_cast("bigint")


def parse_finite(number: Column) -> Column:
    """Parse a JSON number string as a double, or return null on overflow."""
    amount = number.cast("double")
    return when(is_finite(amount), amount)


def parse_whole_amount(number: Column) -> Column:
    """Apply :func:`truncate_or_zero` to a JSON number string, keeping integers beyond 2^53 exact."""
    is_long = (octet_length(number) > _EXACT_DOUBLE_DIGITS) & ~number.contains(".")
    exact_integer = when(
        is_long & number.rlike(r"\A-?\d+\z"), zeroifnull(parse_integer(number))
    )
    return exact_integer.otherwise(truncate_or_zero(number.cast("double")))


def positive_or_zero(amount: Column) -> Column:
    """Return the amount if it is finite and positive, otherwise 0."""
    return when((amount > 0) & is_finite(amount), amount).otherwise(0.0)


def truncated_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` truncated toward zero, or 0 if the count is zero."""
    return when(count > 0, int_div(total, count)).otherwise(0)


def format_double(value: Column) -> Column:
    """Format a finite double as its shortest round-trip string, like ``0.0``, ``13.5`` or ``2.5E7``.

    A plain cast uses the same format, but before Java 19 it prints extra digits for some numbers in
    scientific notation (2E23 as 1.9999999999999998E23). For that notation, search for the lowest
    precision that round-trips, so that stored values do not depend on the Java version.
    """
    precisions = sequence(lit(1), lit(_MAX_DOUBLE_DIGITS - 1))
    candidates = transform(
        precisions, lambda precision: printf(format_string("%%.%dE", precision), value)
    )
    shortest = get(F.filter(candidates, lambda text: text.cast("double") == value), 0)
    cast_text = value.cast("string")
    return when(
        cast_text.contains("E"), regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(cast_text)
