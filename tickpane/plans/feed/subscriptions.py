"""Reconciliation of feed subscriptions against received frames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    size,
    split,
    when,
    zeroifnull,
)

from tickpane.functions.times import to_seconds
from tickpane.functions.trades import (
    BTC_USD_BUYS,
    INSTRUMENT_COLUMNS,
    TRADE_KEY_COLUMNS,
    TradeRule,
    all_not_null,
)
from tickpane.operators.decode import decode
from tickpane.operators.joins import lookup_join
from tickpane.operators.metrics import (
    LONG_WINDOWS,
    avg_volume,
    message_volume,
    volume_sum,
)
from tickpane.operators.windows import SlidingWindow, count_of, merge_windows
from tickpane.sources.tables import FEED_FRAMES, FEED_REQUESTS

# The feed's subscribe action and channel name format: TYPE~M~FSYM~TSYM.
SUBSCRIBE_VERB = "SubAdd"
CHANNEL_SEPARATOR = "~"
CHANNEL_PARTS = ("msg_type", *INSTRUMENT_COLUMNS)


def with_channel(messages: DataFrame) -> DataFrame:
    """Add a ``channel`` column to decoded messages, dropping rows with a null channel part."""
    channel = concat_ws(CHANNEL_SEPARATOR, *CHANNEL_PARTS)
    return messages.filter(all_not_null(*CHANNEL_PARTS)).withColumn("channel", channel)


def is_well_formed(channel: Column) -> Column:
    """Check whether a channel name has exactly four parts, all non-empty."""
    parts = split(channel, CHANNEL_SEPARATOR)
    return (size(parts) == len(CHANNEL_PARTS)) & ~array_contains(parts, "")


def extract_subscriptions(requests: DataFrame) -> DataFrame:
    """Return the earliest subscription time for each session and channel."""
    return (
        requests.filter(col("verb") == SUBSCRIBE_VERB)
        .select("session_id", "sent_at", explode("subs").alias("channel"))
        .filter(col("channel").isNotNull())
        .groupBy("session_id", "channel")
        .agg(F.min("sent_at").alias("subscribed_at"))
    )


def _filter_subscribed(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return lookup_join(
        with_channel(messages), subscriptions, ["session_id", "channel"]
    ).filter(col("subscribed_at") <= col("received_at"))


def subscribed_frames(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Return distinct frames on well-formed channels their session had already subscribed to."""
    subscriptions = extract_subscriptions(requests).filter(
        is_well_formed(col("channel"))
    )
    matched_frames = _filter_subscribed(
        decode(frames.distinct(), *INSTRUMENT_COLUMNS), subscriptions
    )
    return matched_frames.select(
        "frame_id", "session_id", "channel", "subscribed_at", "payload"
    )


def channel_coverage(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each requested or received channel as malformed, unrequested, idle or live."""
    requested = (
        extract_subscriptions(requests)
        .groupBy("channel")
        .agg(count("*").alias("sessions"))
    )
    received = (
        with_channel(decode(frames, *INSTRUMENT_COLUMNS))
        .groupBy("channel")
        .agg(
            count_distinct("frame_id").alias("frames"),
            F.max("received_at").alias("last_frame_at"),
        )
    )
    status = (
        when(~is_well_formed(col("channel")), "malformed")
        .when(col("sessions").isNull(), "unrequested")
        .when(col("frames").isNull(), "idle")
        .otherwise("live")
    )
    return requested.join(received, "channel", "full").select(
        "channel",
        zeroifnull("sessions").alias("sessions"),
        zeroifnull("frames").alias("frames"),
        "last_frame_at",
        status.alias("status"),
    )


def subscribed_volume(
    frames: DataFrame,
    requests: DataFrame,
    rule: TradeRule = BTC_USD_BUYS,
    windows: SlidingWindow = LONG_WINDOWS,
) -> DataFrame:
    """Compute the average volume of subscribed trades per market and arrival-time window.

    Several connections can receive the same trade, so trades are deduplicated, keeping the lowest
    ``frame_id``. Trades without a ``trade_id`` can only be deduplicated by ``frame_id``.
    """
    buys = decode(frames, *TRADE_KEY_COLUMNS, "flags", volume=message_volume()).filter(
        rule.matches() & (col("market") != "")
    )
    fallback_key = when(col("trade_id").isNull(), col("frame_id"))
    deduplicated_buys = (
        _filter_subscribed(buys, extract_subscriptions(requests))
        .groupBy(*TRADE_KEY_COLUMNS, fallback_key)
        .agg(
            *(
                min_by(name, "frame_id").alias(name)
                for name in ("received_at", "volume")
            )
        )
    )
    measures = [count_of("buys"), volume_sum("volume_sum", lit(True), col("volume"))]
    return merge_windows(
        deduplicated_buys, to_seconds(col("received_at")), windows, measures, ["market"]
    ).select("market", "window_end", "buys", avg_volume().alias("avg_volume"))


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw frames to those matching their session's subscriptions."""
    return subscribed_frames(
        FEED_FRAMES.read(spark, data_dir), FEED_REQUESTS.read(spark, data_dir)
    )


def subscription_coverage(
    spark: SparkSession, data_dir: str, rebalance: bool = True
) -> DataFrame:
    """Find malformed or idle subscriptions, and channels received without a subscription."""
    frames = FEED_FRAMES.read(spark, data_dir, rebalance)
    return channel_coverage(frames, FEED_REQUESTS.read(spark, data_dir))


def subscribed_market_metrics(
    spark: SparkSession, data_dir: str, rebalance: bool = True
) -> DataFrame:
    """Compute each market's five-minute average BTC-USD buy volume directly from raw frames."""
    frames = FEED_FRAMES.read(spark, data_dir, rebalance)
    return subscribed_volume(frames, FEED_REQUESTS.read(spark, data_dir))
