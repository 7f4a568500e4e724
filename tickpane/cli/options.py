"""Command-line option groups and the functions that build settings from them."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace

from pyspark.sql import SparkSession

from tickpane.functions.trades import TradeRule
from tickpane.operators.decode import AMOUNT_COLUMNS
from tickpane.operators.metrics import MetricSettings, Statistic
from tickpane.operators.screening import BadRecordPolicy
from tickpane.sinks.store import MetricStore, RedisStore, TableStore
from tickpane.sources.topics import FolderTopic, KafkaTopic, Topic
from tickpane.streaming.metrics import JobSettings, TimeBasis


def add_metric_options(parser: ArgumentParser) -> None:
    """Add options for metric selection, trade filters and windows."""
    add = parser.add_argument_group("metrics").add_argument
    add(
        "--window_long",
        type=int,
        default=MetricSettings.window_long,
        help="volume window, in s",
    )
    add(
        "--window_short",
        type=int,
        default=MetricSettings.window_short,
        help="price window, in s",
    )
    add(
        "--slide",
        type=int,
        default=MetricSettings.slide,
        help="time between windows, in s",
    )
    add(
        "--only",
        type=Statistic,
        choices=list(Statistic),
        help="compute one metric alone",
    )
    add(
        "--volume_key",
        default=MetricSettings.volume_key,
        help="key of the average volume",
    )
    add(
        "--price_key", default=MetricSettings.price_key, help="key of the maximum price"
    )
    add(
        "--volume_field",
        choices=list(AMOUNT_COLUMNS),
        default=MetricSettings.volume_field,
        help="amount that is averaged",
    )
    add("--base", default=TradeRule.base, help="base asset of the counted trades")
    add("--quote", default=TradeRule.quote, help="quote asset of the counted trades")
    add(
        "--direct_flag",
        default=TradeRule.direct_flag,
        help="flags that count on the pair",
    )
    add(
        "--reversed_flag",
        default=TradeRule.reversed_flag,
        help="flags that count when swapped",
    )


def build_metric_settings(options: Namespace) -> MetricSettings:
    """Build metric settings from the options in :func:`add_metric_options`."""
    return MetricSettings(
        window_long=options.window_long,
        window_short=options.window_short,
        slide=options.slide,
        volume_key=options.volume_key,
        price_key=options.price_key,
        volume_field=options.volume_field,
        rule=TradeRule(
            options.base, options.quote, options.direct_flag, options.reversed_flag
        ),
        statistics=(options.only,) if options.only else tuple(Statistic),
    )


def add_job_options(parser: ArgumentParser) -> None:
    """Add options for the metrics job's name, time basis, allowed lateness and bad record policy."""
    add = parser.add_argument_group("job").add_argument
    add(
        "--job_name",
        default=JobSettings.job_name,
        help="name of the application and its queries",
    )
    add(
        "--time_basis",
        type=TimeBasis,
        choices=list(TimeBasis),
        default=JobSettings.time_basis,
        help="time that places a message in its windows",
    )
    add(
        "--wait",
        type=int,
        default=JobSettings.wait_s,
        help="time to wait for stragglers, in s",
    )
    add(
        "--bad_records",
        type=BadRecordPolicy,
        choices=list(BadRecordPolicy),
        default=JobSettings.bad_records,
        help="what to do with a record that cannot be interpreted",
    )


def build_job_settings(options: Namespace) -> JobSettings:
    """Build job settings from the options in :func:`add_job_options` and :func:`add_metric_options`."""
    return JobSettings(
        metrics=build_metric_settings(options),
        time_basis=options.time_basis,
        wait_s=options.wait,
        bad_records=options.bad_records,
        job_name=options.job_name,
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def add_topic_options(parser: ArgumentParser) -> None:
    """Add options for the Kafka or folder-backed topic."""
    add = parser.add_argument_group("topic").add_argument
    add(
        "--kafka_bootstrap_servers",
        default=KafkaTopic.bootstrap_servers,
        help="brokers",
    )
    add("--kafka_topic", default=KafkaTopic.name, help="name of the topic")
    add(
        "--kafka_group_id",
        default=KafkaTopic.group_id,
        help="prefix of the consumer groups",
    )
    add(
        "--kafka_option",
        type=_parse_setting,
        action="append",
        metavar="NAME=VALUE",
        help="further setting of the connector; may be repeated",
    )
    add("--topic_folder", help="use a folder of Parquet files instead of Kafka")
    add(
        "--rebalance",
        action=BooleanOptionalAction,
        default=True,
        help="deal that folder out",
    )


def topic(options: Namespace) -> Topic:
    """Build the topic from the options in :func:`add_topic_options`."""
    if options.topic_folder:
        return FolderTopic(options.topic_folder, rebalance=options.rebalance)
    return KafkaTopic(
        bootstrap_servers=options.kafka_bootstrap_servers,
        name=options.kafka_topic,
        group_id=options.kafka_group_id,
        options=dict(options.kafka_option or ()),
    )


def add_store_options(parser: ArgumentParser) -> None:
    """Add options for the Redis or table-backed key/value store."""
    add = parser.add_argument_group("store").add_argument
    add("--redis_host", default=RedisStore.host, help="address of the Redis server")
    add(
        "--redis_port",
        type=int,
        default=RedisStore.port,
        help="port of the Redis server",
    )
    add("--store_folder", help="use a table in this folder instead of Redis")


def store(spark: SparkSession, options: Namespace) -> MetricStore:
    """Build the metric store from the options in :func:`add_store_options`."""
    if options.store_folder:
        return TableStore(spark, options.store_folder)
    return RedisStore(options.redis_host, options.redis_port)


def add_stream_options(parser: ArgumentParser) -> None:
    """Add options for the checkpoint location, trigger interval and stop condition."""
    add = parser.add_argument_group("stream").add_argument
    add(
        "--folder",
        help="checkpoints and tables; if unset, <spark.checkpoint.dir>/<job name>",
    )
    add("--every", type=float, default=1, help="time between batches, in s")
    add(
        "--until",
        choices=["stopped", "drained", "finished"],
        default="stopped",
        help="run on, stop after the present input, or also emit what is still open, for good",
    )
