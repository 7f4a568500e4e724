"""Plain-text producer that relays landed lines to the topic and echoes them to the console."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    element_at,
    encode,
    make_valid_utf8,
    posexplode,
    size,
    split,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tickpane.functions.times import utc_now
from tickpane.operators.echo import with_echo
from tickpane.sinks.console import ConsoleSink, Printer, print_at_once
from tickpane.sinks.log import BatchLog
from tickpane.sources.tables import file_stream_reader
from tickpane.sources.topics import FolderTopic, Topic
from tickpane.streaming.job import StreamJob

_ECHO_SCHEMA = (
    "partition_no bigint, offset_no bigint, payload string, is_json boolean, echo string, "
    "line_count bigint"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of existing and new files in a folder as records with binary payloads.

    Lines are terminated only by a line feed or EOF. Each record is identified by a hash of its file
    path and line number. Spark's text reader would strip a byte order mark, so files are read
    whole; upstream writers should roll over to a new file every few megabytes.
    """
    reader = file_stream_reader(spark).format("binaryFile").schema(_FILE_SCHEMA)
    lines = split(decode("content", _SINGLE_BYTE_ENCODING), "\n")
    line_count = size("lines") - (element_at("lines", -1) == "").cast("int")
    return (
        reader.load(path)
        .select("path", lines.alias("lines"))
        .select(
            "path", posexplode(F.slice("lines", 1, line_count)).alias("number", "line")
        )
        .select(
            xxhash64("path", "number").alias("record_id"),
            xxhash64("path").alias("partition_no"),
            col("number").cast("bigint").alias("offset_no"),
            utc_now().alias("arrived_at"),
            encode("line", _SINGLE_BYTE_ENCODING).alias("payload"),
        )
    )


class TextRelayJob(StreamJob):
    """Appends each record from :func:`landed_lines` to the topic, and prints and logs its echo.

    The echo runs as a separate streaming query, so a slow terminal does not block the relay.
    """

    name = "text-relay"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        printer: Printer | None = print_at_once,
    ):
        super().__init__(spark, folder)
        self.topic = topic
        self.echoes = BatchLog(spark, f"{folder}/echoes", _ECHO_SCHEMA)
        self._console = printer and ConsoleSink(spark, f"{folder}/printed", printer)

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the topic and echo writers."""
        decoded = stream.withColumn(
            "payload", make_valid_utf8(col("payload").cast("string"))
        )
        echo_writer = with_echo(decoded).writeStream.foreachBatch(self._echo)
        return {"topic": self.topic.writer(stream), "echo": echo_writer}

    def _echo(self, batch: DataFrame, batch_id: int) -> None:
        self.echoes.append(batch, batch_id)
        if self._console:
            logged_batch = self.echoes.read_batch(batch_id)
            self._console.print_batch(
                logged_batch, "echo", ["partition_no", "offset_no"], batch_id
            )


def relay_text(spark: SparkSession, landing_dir: str, folder: str) -> DataFrame:
    """Relay and echo the landed text, then count each message in the topic and the echo log."""
    topic = FolderTopic(f"{folder}/topic")
    job = TextRelayJob(spark, f"{folder}/relay", topic)
    job.finish(landed_lines(spark, landing_dir))
    relayed = topic.stored(spark).select(make_valid_utf8("payload").alias("payload"))
    topic_counts = relayed.groupBy("payload").agg(count("*").alias("relayed"))
    echoes = job.echoes.read().groupBy("payload", "is_json", "echo", "line_count")
    return topic_counts.join(
        echoes.agg(count("*").alias("echoed")), "payload", "full"
    ).select(
        col("payload").alias("message"),
        *(zeroifnull(col_name).alias(col_name) for col_name in ("relayed", "echoed")),
        "is_json",
        "echo",
        "line_count",
    )
