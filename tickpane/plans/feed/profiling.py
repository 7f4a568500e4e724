"""Data profiling for the topic: message types, field coverage and amount formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from tickpane.functions import json_tokens
from tickpane.functions.json_objects import extract_member_types
from tickpane.functions.payloads import TRADE_LAYOUT, payload_bytes, payload_is_regular
from tickpane.functions.times import MINUTE, period_start, to_seconds
from tickpane.functions.trades import is_trade
from tickpane.operators.decode import AMOUNT_COLUMNS, DOCUMENTED_KEYS, Field, decode
from tickpane.operators.joins import with_group_total
from tickpane.sources.tables import TOPIC_RECORDS

_INT64_LIMIT = 2**63


def message_type_stats(records: DataFrame) -> DataFrame:
    """Count records and bytes per arrival minute and message type (null if unparseable)."""
    minute = period_start(to_seconds(col("arrived_at")), MINUTE).alias("minute_start")
    counts = (
        decode(records)
        .groupBy(minute, "msg_type")
        .agg(
            count("*").alias("record_count"), F.sum(payload_bytes()).alias("byte_count")
        )
    )
    return with_group_total(counts, ["minute_start"], col("record_count")).select(
        *counts.columns,
        (col("record_count") / col("group_total")).alias("record_share"),
    )


def _amount_format_sql(token: str) -> str:
    number = json_tokens.number_text(token)
    # Compare as decimal at the int64 limit, where a double cannot distinguish adjacent integers.
    is_too_large = f"""if(abs(double({number})) = {_INT64_LIMIT}D,
        abs(try_cast({number} AS decimal(38,18))) >= {_INT64_LIMIT}BD,
        abs(double({number})) > {_INT64_LIMIT}D)"""
    return f"""CASE
        WHEN NOT {json_tokens.is_present(token)} THEN 'absent'
        WHEN {token} = 'null' THEN 'null'
        WHEN {number} IS NULL THEN 'unusable'
        WHEN {is_too_large} THEN 'too_large'
        WHEN {json_tokens.is_string(token)} THEN 'quoted'
        ELSE 'number' END"""


def _is_negative_sql(token: str) -> str:
    number = json_tokens.number_text(token)
    return f"(startswith({number}, '-') AND {number} RLIKE '^-[0.]*[1-9]')"


def profile_amount_formats(records: DataFrame) -> DataFrame:
    """Count trades and negative values per market, amount field and format.

    The metrics silently cast ``quoted`` amounts and treat ``absent``, ``null``, ``unusable`` and
    ``too_large`` totals as 0. This report exposes those coercions.
    """
    format_fields = {
        f"form_{key}": Field(key, _amount_format_sql) for key in AMOUNT_COLUMNS
    }
    sign_fields = {
        f"negative_{key}": Field(key, _is_negative_sql) for key in AMOUNT_COLUMNS
    }
    trades = decode(records, "market", **format_fields, **sign_fields).filter(
        is_trade()
    )
    field_structs = [
        struct(
            lit(key).alias("field_name"),
            col(f"form_{key}").alias("written_as"),
            col(f"negative_{key}").alias("is_negative"),
        )
        for key in AMOUNT_COLUMNS
    ]
    return (
        trades.groupBy("market", *format_fields, *sign_fields)
        .agg(count("*").alias("trades"))
        .select("market", "trades", inline(array(*field_structs)))
        .groupBy("market", "field_name", "written_as")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum(when(col("is_negative"), col("trades")).otherwise(0)).alias(
                "negatives"
            ),
        )
    )


def _deduplicate_keys(members: Column) -> Column:
    keys = members["key"]
    last_occurrences = F.filter(
        members,
        lambda member, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), member["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), members).otherwise(
        last_occurrences
    )


def _member_struct(key: str, json_type: Column) -> Column:
    return struct(lit(key).alias("key"), json_type.alias("json_type"))


def _count_layouts(records: DataFrame) -> DataFrame:
    """Count trades by market and ``members``, an array of their keys and JSON types.

    Regular payloads differ only in their optional keys, so only irregular ones are fully parsed.
    """
    optional_fields = {
        f"type_of_{key}": Field(key, json_tokens.json_type)
        for key in TRADE_LAYOUT.optional_numbers
    }
    regular_members = array(
        *(_member_struct(key, lit("string")) for key in TRADE_LAYOUT.strings),
        *(_member_struct(key, lit("number")) for key in TRADE_LAYOUT.numbers),
        *(
            _member_struct(field.key, col(name))
            for name, field in optional_fields.items()
        ),
    )
    irregular_members = when(
        ~payload_is_regular(), expr(extract_member_types("payload"))
    )
    return (
        decode(records, "market", **optional_fields)
        .filter(is_trade())
        .groupBy("market", *optional_fields, irregular_members.alias("members"))
        .agg(
            count("*").alias("trades"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("members", coalesce("members", regular_members))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Report trade coverage and first/last seen times per market, top-level key and JSON type.

    Each market has few distinct layouts, so explode those instead of individual trades.
    """
    field_stats = (
        _count_layouts(records)
        .select("*", inline(_deduplicate_keys(col("members"))))
        .filter(col("json_type").isNotNull())
        .groupBy("market", col("key").alias("field_name"), "json_type")
        .agg(
            F.sum("trades").alias("trades"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # Every trade has exactly one TYPE key, so the TYPE rows sum to the market's trade count.
    type_key_count = when(col("field_name") == "TYPE", col("trades"))
    return with_group_total(field_stats, ["market"], type_key_count).select(
        "market",
        "field_name",
        "json_type",
        "trades",
        (col("trades") / col("group_total")).alias("coverage"),
        "first_seen",
        "last_seen",
        col("field_name").isin(*DOCUMENTED_KEYS).alias("documented"),
    )


def message_type_mix(
    spark: SparkSession, data_dir: str, rebalance: bool = True
) -> DataFrame:
    """Count the topic's trades, control messages and unparseable payloads per minute."""
    return message_type_stats(TOPIC_RECORDS.read(spark, data_dir, rebalance))


def amount_coercion_audit(
    spark: SparkSession, data_dir: str, rebalance: bool = True
) -> DataFrame:
    """Profile the formats each market uses for quantities, prices and totals."""
    return profile_amount_formats(TOPIC_RECORDS.read(spark, data_dir, rebalance))


def message_field_census(
    spark: SparkSession, data_dir: str, rebalance: bool = True
) -> DataFrame:
    """List the fields observed for each market, including undocumented ones."""
    return profile_fields(TOPIC_RECORDS.read(spark, data_dir, rebalance))
