"""Quarantine reprocessing: replay repairable records and dead-letter the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.json_repair import unwrap_json, with_upper_case_keys
from tickpane.functions.trades import BTC_USD_BUYS, RULE_COLUMNS, TradeRule
from tickpane.operators.decode import decode
from tickpane.operators.screening import bad_records, screen
from tickpane.sources.tables import QUARANTINE, TOPIC_RECORDS, file_stream_reader
from tickpane.sources.topics import FolderTopic, Topic
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob

_REPAIRABLE_REASONS = ("not_object", "no_type", "no_symbol", "no_flag")


class QuarantineJob(StreamJob):
    """Copies the topic's bad records to :attr:`path`, for use when no metrics job does so."""

    name = "quarantine"

    def __init__(
        self, spark: SparkSession, folder: str, rule: TradeRule = BTC_USD_BUYS
    ):
        super().__init__(spark, folder)
        self.path = f"{folder}/quarantine"
        self._rule = rule

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer for quarantined records."""
        writer = bad_records(stream, self._rule).writeStream.format("parquet")
        return {"records": writer.option("path", self.path)}


class ReplayJob(StreamJob):
    """Streams quarantined records and publishes those it can repair to a topic.

    Replayed records keep their partition, offset and arrival time, so the metrics job assigns them
    to their original windows. The rest are dead-lettered unchanged, with their rejection reason.
    """

    name = "quarantine-replay"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        rule: TradeRule = BTC_USD_BUYS,
    ):
        super().__init__(spark, folder)
        self.topic = topic
        self._rule = rule
        self._parked_path = f"{folder}/parked"

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for replayed and dead-lettered (``parked``) records."""
        results = repair_records(stream, self._rule)
        repaired = col("record").withField("payload", col("repaired").cast("binary"))
        replayed = results.filter("repaired IS NOT NULL").select(
            inline(array(repaired))
        )
        parked = (
            results.filter("repaired IS NULL")
            .select("record.*")
            .writeStream.format("parquet")
        )
        return {
            "replayed": self.topic.writer(replayed.drop("reason")),
            "parked": parked.option("path", self._parked_path),
        }

    def parked(self) -> DataFrame:
        """Return the dead-lettered records that could not be repaired."""
        return self.spark.read.schema(QUARANTINE.schema).parquet(self._parked_path)


def read_quarantine_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantine output of a metrics job or :class:`QuarantineJob` as a stream."""
    reader = file_stream_reader(spark).option("recursiveFileLookup", True)
    return reader.schema(QUARANTINE.schema).parquet(path)


def repair_records(quarantined: DataFrame, rule: TradeRule = BTC_USD_BUYS) -> DataFrame:
    """Return each quarantined ``record`` with its ``repaired`` payload, null if repair fails.

    The JSON object is first unwrapped from a single-element array or a JSON string, then its
    top-level keys are uppercased. Values are never modified.
    """
    record = struct(*QUARANTINE.columns).alias("record")
    unwrapped = decode(
        quarantined.select(record, unwrap_json("payload").alias("payload"))
    )
    normalized_payload = with_upper_case_keys(when(col("is_object"), col("payload")))
    validated = screen(
        unwrapped.select("record", normalized_payload.alias("payload")), rule=rule
    )
    # A record quarantined for a timestamp error would be rejected again on replay.
    is_repaired = isnull("reason") & col("record.reason").isin(*_REPAIRABLE_REASONS)
    return validated.select(
        "record", when(is_repaired, col("payload")).alias("repaired")
    )


def quarantine_replay_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Quarantine the topic's bad records, replay the repairable ones, and dead-letter the rest."""
    folder = folder or scratch_folder(spark)
    quarantine_job = QuarantineJob(spark, f"{folder}/screening")
    quarantine_job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance))
    topic = FolderTopic(f"{folder}/replayed")
    replay_job = ReplayJob(spark, f"{folder}/repair", topic)
    replay_job.finish(read_quarantine_stream(spark, quarantine_job.path))
    fields = (*RULE_COLUMNS, "trade_id")
    replayed = decode(topic.stored(spark), *fields).withColumn(
        "outcome", lit("replayed")
    )
    parked = replay_job.parked().withColumn("outcome", lit("parked"))
    outcomes = replayed.unionByName(parked, allowMissingColumns=True)
    return outcomes.select("record_id", "outcome", "payload", *fields)
