"""Boundary-value tests for column expressions."""

import math

from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from tests.rows import T0, at, create_df
from tickpane.functions.numbers import format_double, truncated_mean, truncate_or_zero
from tickpane.functions.times import (
    from_micros,
    period_start,
    to_micros,
    to_seconds,
    utc_date,
)
from tickpane.functions.trades import (
    BTC_USD_BUYS,
    flag_bits,
    side_from_bits,
    side_from_flags,
)


def assert_cases(spark, schema, cases, *exprs):
    """Check ``exprs`` against cases, each an input row for ``schema`` followed by the expected values."""
    input_df = create_df(spark, schema, [case[: -len(exprs)] for case in cases])
    assert_rows_equal(input_df.select("*", *exprs), cases)


def test_amounts_truncate_toward_zero_or_default_to_zero(spark):
    cases = [
        (71.8, 71),
        (-3.9, -3),
        (-(2.0**63), -(2**63)),
        (2.0**63, 0),
        (math.nan, 0),
        (None, 0),
    ]
    assert_cases(spark, "x double", cases, truncate_or_zero(col("x")))


def test_means_truncate_toward_zero(spark):
    cases = [(7, 2, 3), (-7, 2, -3), (None, 0, 0)]
    assert_cases(
        spark, "total bigint, n bigint", cases, truncated_mean(col("total"), col("n"))
    )


def test_format_double_uses_shortest_representation(spark):
    texts = [
        "0.0",
        "27406.75",
        "0.001",
        "9.99E-4",
        "2.13E-5",
        "9999999.0",
        "1.0E7",
        "2.0E23",
    ]
    cases = [(float(text), text) for text in [*texts, "1.7976931348623157E308"]]
    assert_cases(spark, "x double", cases, format_double(col("x")))


def test_time_functions_ignore_session_time_zone(spark):
    cases = [
        (at(9000.25), T0 + 9000, at(9000.25), at(7200), at(0).date()),
        (at(-0.000001), T0 - 1, at(-0.000001), at(-3600), at(-1).date()),
        (at(-T0 - 0.5), -1, at(-T0 - 0.5), at(-T0 - 3600), at(-T0 - 1).date()),
    ]
    epoch_seconds = to_seconds(col("x"))
    round_trip = from_micros(to_micros(col("x")))
    exprs = (
        epoch_seconds,
        round_trip,
        period_start(epoch_seconds, 3600),
        utc_date(epoch_seconds),
    )
    assert_cases(spark, "x timestamp_ntz", cases, *exprs)


def test_trade_side_is_parsed_from_flag_bits_and_flag_strings(spark):
    cases = [
        ("2", "BUY", "BUY"),
        ("9", "SELL", "SELL"),
        ("12", "UNKNOWN", "UNKNOWN"),
        ("02", "BUY", None),
        ("18", "BUY", None),
        *((flags, "INVALID", None) for flags in ("6", " 2", "2\n", "", None)),
    ]
    assert_cases(
        spark, "flags string", cases, side_from_bits(flag_bits()), side_from_flags()
    )


def test_default_rule_matches_direct_and_reversed_buys(spark):
    cases = [
        ("0", "BTC", "USD", "2", True),
        ("0", "USD", "BTC", "10", True),
        ("0", "BTC", "USD", "10", False),
        ("0", "USD", "BTC", "2", False),
        ("2", "BTC", "USD", "2", False),
        ("0", "BTC", None, "2", False),
    ]
    schema = "msg_type string, fsym string, tsym string, flags string"
    assert_cases(spark, schema, cases, BTC_USD_BUYS.matches())
