"""Validation and filtering of messages and trades."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error, when

from tickpane.functions.json_tokens import is_present
from tickpane.functions.payloads import payload_is_json, payload_is_regular
from tickpane.functions.times import is_valid_epoch
from tickpane.functions.trades import (
    BTC_USD_BUYS,
    INSTRUMENT_COLUMNS,
    RULE_COLUMNS,
    TradeRule,
    all_not_null,
    is_valid_amount,
    is_trade,
)
from tickpane.operators.decode import FIELDS, Field, decode

QUARANTINE_COLUMNS = ("record_id", "partition_no", "offset_no", "reason", "payload")
QUARANTINE_SCHEMA = "record_id bigint, partition_no bigint, offset_no bigint, reason string, payload string"
TRADE_ORDER = ("ts", "tsns", "row_id")


class BadRecordPolicy(StrEnum):
    """How a job handles malformed records."""

    QUARANTINE = "quarantine"
    IGNORE = "ignore"
    FAIL = "fail"


def syntax_error_reason() -> Column:
    """Return ``not_json`` or ``not_object`` for a decoded row, or null for a JSON object."""
    reason = when(payload_is_json(), "not_object").otherwise("not_json")
    return when(~col("is_object"), reason)


def screen(
    records: DataFrame, *columns: str, rule: TradeRule = BTC_USD_BUYS, **fields: Field
) -> DataFrame:
    """Run :func:`decode` with the rule's columns and set ``reason`` if it cannot be evaluated.

    ``reason`` is null for valid records. Only the keys needed to evaluate the rule are required,
    and a key with a null value counts as present.
    """
    presence_fields = {
        f"has_{name}": Field(FIELDS[name].key, is_present) for name in RULE_COLUMNS
    }
    reason = (
        syntax_error_reason()
        .when(~col("has_msg_type"), "no_type")
        .when(is_trade() & ~(col("has_fsym") & col("has_tsym")), "no_symbol")
        .when(is_trade() & rule.on_pair() & ~col("has_flags"), "no_flag")
    )
    decoded_df = decode(records, *RULE_COLUMNS, *columns, **fields, **presence_fields)
    return decoded_df.withColumn("reason", reason).drop(*presence_fields)


def bad_records(records: DataFrame, rule: TradeRule = BTC_USD_BUYS) -> DataFrame:
    """Return records with a :func:`screen` ``reason``. Standard-layout payloads skip decoding."""
    irregular_df = records.filter(~payload_is_regular())
    invalid_df = screen(irregular_df, rule=rule).filter("reason IS NOT NULL")
    return invalid_df.select(*records.columns, "reason")


def is_accepted(reason: Column, policy: BadRecordPolicy) -> Column:
    """Return whether a topic record's ``reason`` is null. Under ``FAIL``, bad records raise."""
    if BadRecordPolicy(policy) is not BadRecordPolicy.FAIL:
        return reason.isNull()
    error_message = format_string(
        "bad record (%s) at partition %d, offset %d",
        reason,
        "partition_no",
        "offset_no",
    )
    return when(reason.isNull(), True).otherwise(raise_error(error_message).isNull())


def filter_instrument_trades(messages: DataFrame) -> DataFrame:
    """Return the trades whose market and both asset symbols are non-null."""
    return messages.filter(is_trade() & all_not_null(*INSTRUMENT_COLUMNS))


def filter_priced_trades(archive: DataFrame) -> DataFrame:
    """Return the archived trades that are valid for price and volume analysis.

    They must have a non-null instrument and a plausible timestamp, price and quantity. Null
    nanoseconds default to 0, so that ``TRADE_ORDER`` is a total ordering.
    """
    is_valid = (
        is_valid_epoch(col("ts"))
        & is_valid_amount(col("price"))
        & is_valid_amount(col("qty"))
    )
    return (
        filter_instrument_trades(archive)
        .filter(is_valid)
        .withColumn("tsns", coalesce("tsns", lit(0)))
    )
