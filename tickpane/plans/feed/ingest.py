"""Ingest raw messages into a typed trade table, a quarantine table and a human-readable log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tickpane.functions.times import from_micros, to_epoch_micros
from tickpane.functions.trades import (
    BTC_USD_BUYS,
    INSTRUMENT_COLUMNS,
    TradeRule,
    is_trade,
)
from tickpane.operators.decode import FIELDS, decode
from tickpane.operators.echo import with_echo
from tickpane.operators.joins import lookup_join
from tickpane.operators.screening import (
    QUARANTINE_COLUMNS,
    BadRecordPolicy,
    bad_records,
    is_accepted,
    screen,
)
from tickpane.sinks.log import write_run
from tickpane.sources.tables import FEED_FRAMES, TOPIC_RECORDS
from tickpane.storage import materialize, scratch_folder


class BadRecordsError(ValueError):
    """Raised when a topic has bad records under the ``FAIL`` policy. ``report`` locates them."""

    def __init__(self, report: DataFrame, partition_no: int, offset_no: int):
        super().__init__(f"bad record at partition {partition_no}, offset {offset_no}")
        self.report = report


def parse_trades(records: DataFrame) -> DataFrame:
    """Parse trades from topic records into typed columns with microsecond UTC timestamps."""
    trades = decode(records, *FIELDS).filter(is_trade())
    return trades.select(
        "record_id",
        *INSTRUMENT_COLUMNS,
        "flags",
        "trade_id",
        "qty",
        "price",
        "total",
        "ccseq",
        from_micros(to_epoch_micros(col("ts"), col("tsns"))).alias("traded_at"),
        from_micros(to_epoch_micros(col("rts"), col("rtsns"))).alias("received_at"),
    )


def ingest_records(
    records: DataFrame,
    path: str,
    policy: BadRecordPolicy = BadRecordPolicy.QUARANTINE,
    rule: TradeRule = BTC_USD_BUYS,
) -> tuple[DataFrame, DataFrame]:
    """Validate and write topic records, and return the stored accepted and quarantined rows.

    The run's ``verdict=accepted`` and ``verdict=quarantined/reason=...`` partitions are written
    in a single pass, so each record lands in exactly one. ``IGNORE`` drops bad records. ``FAIL``
    aborts on the first one, reporting its partition and offset, and writes nothing.
    """
    reason = col("reason")
    validated = screen(records, rule=rule)
    if policy != BadRecordPolicy.QUARANTINE:
        validated = validated.filter(is_accepted(reason, policy))
    status = when(reason.isNull(), "accepted").otherwise("quarantined")
    classified = validated.select(*records.columns, reason, status.alias("verdict"))
    stored = write_run(classified, path, "verdict", "reason")
    return (
        stored.filter(col("verdict") == "accepted").select(*records.columns),
        stored.filter(col("verdict") == "quarantined").select(*QUARANTINE_COLUMNS),
    )


def bad_record_report(records: DataFrame, invalid_records: DataFrame) -> DataFrame:
    """Report, per partition, where a fail-fast consumer stops and how many records are blocked.

    Only the partition and offset columns of ``records`` are read.
    """
    error_stats = invalid_records.groupBy("partition_no").agg(
        count("*").alias("bad_records"), F.min("offset_no").alias("first_bad_offset")
    )
    offsets = records.select("partition_no", "offset_no")
    blocked_count = count_if(col("offset_no") >= col("first_bad_offset"))
    return (
        lookup_join(offsets, error_stats, ["partition_no"], "left")
        .groupBy("partition_no")
        .agg(
            zeroifnull(F.max("bad_records")).alias("bad_records"),
            F.max("first_bad_offset").alias("first_bad_offset"),
            (count("*") - blocked_count).alias("readable_records"),
            blocked_count.alias("blocked_records"),
            (blocked_count == 0).alias("passed"),
        )
    )


def pretty_print_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate frames and pretty-print valid JSON payloads, leaving other text unchanged."""
    return with_echo(frames.select("frame_id", "payload").distinct()).drop("payload")


def decode_trade_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Write the topic's trades to a typed table with microsecond trade and receive times."""
    trades = parse_trades(TOPIC_RECORDS.read(spark, data_dir, rebalance))
    return write_run(trades, output_dir or scratch_folder(spark))


def bad_record_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Quarantine records that the metrics cannot process, with partition, offset and reason."""
    records = TOPIC_RECORDS.read(spark, data_dir, rebalance)
    _, quarantined = ingest_records(records, output_dir or scratch_folder(spark))
    return quarantined


def bad_record_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: BadRecordPolicy = BadRecordPolicy.QUARANTINE,
    rebalance: bool = True,
) -> DataFrame:
    """Report which partitions have no bad records, and the first bad offset of the others.

    ``QUARANTINE`` also writes the bad records to ``output_dir``, and ``IGNORE`` only counts them.
    ``FAIL`` raises :class:`BadRecordsError` unless all partitions pass; the error identifies a
    bad record and includes the report.
    """
    policy = BadRecordPolicy(policy)
    invalid_records = bad_records(TOPIC_RECORDS.read(spark, data_dir, rebalance))
    if policy is BadRecordPolicy.QUARANTINE:
        invalid_records = write_run(
            invalid_records, output_dir or scratch_folder(spark)
        )
    report = bad_record_report(TOPIC_RECORDS.read(spark, data_dir), invalid_records)
    if policy is BadRecordPolicy.FAIL:
        report = materialize(report)
        first_failure = report.filter(~col("passed")).orderBy("partition_no").first()
        if first_failure:
            raise BadRecordsError(
                report, first_failure.partition_no, first_failure.first_bad_offset
            )
    return report


def payload_validate_echo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a human-readable log of the landed frames, partitioned by JSON validity."""
    formatted = pretty_print_frames(FEED_FRAMES.read(spark, data_dir))
    return write_run(formatted, output_dir or scratch_folder(spark), "is_json")
