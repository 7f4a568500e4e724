"""Streaming job that reads the topic and writes average volume and maximum price to the store."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from tickpane.functions.times import MICROS, to_micros, to_seconds, utc_now
from tickpane.functions.trades import RULE_COLUMNS
from tickpane.operators.decode import decode
from tickpane.operators.metrics import (
    SUMMARY_SCHEMA,
    Metric,
    MetricSettings,
    message_volume,
    summary,
)
from tickpane.operators.screening import (
    BadRecordPolicy,
    is_accepted,
    screen,
    syntax_error_reason,
)
from tickpane.sinks.console import (
    ConsoleSink,
    Printer,
    print_at_once,
    format_result_line,
)
from tickpane.sinks.log import BatchLog
from tickpane.sinks.store import MetricStore, TableStore
from tickpane.sources.tables import QUARANTINE
from tickpane.streaming.job import RunningJob
from tickpane.streaming.panes import PaneStore
from tickpane.streaming.windows import WindowedJob

_RESULT_SCHEMA = (
    "output string, metric_key string, window_end timestamp_ntz, messages bigint, buys bigint, "
    "metric_value double, value_text string, line string"
)


class TimeBasis(StrEnum):
    """The timestamp used to assign a message to windows."""

    CLOCK = "clock"
    """Processing time. Windows close on wall-clock time, even if the feed is idle."""
    ARRIVAL = "arrival"
    """Broker ingestion time. Replays are deterministic."""
    TRADE = "trade"
    """Event time reported by the market. Messages too far from their arrival are quarantined."""


@dataclass(frozen=True)
class JobSettings:
    """Configuration for the metrics job.

    ``wait_s`` is the tolerance for out-of-order arrivals across partitions. With trade time, it is
    the maximum allowed skew between a message's event time and its arrival time.
    """

    metrics: MetricSettings = MetricSettings()
    time_basis: TimeBasis = TimeBasis.CLOCK
    wait_s: int = 10
    bad_records: BadRecordPolicy = BadRecordPolicy.QUARANTINE
    # Existing monitoring identifies the job by this name.
    job_name: str = "crypto-trade"

    def __post_init__(self) -> None:
        if self.wait_s < 0:
            raise ValueError(f"wait_s must not be negative, got {self.wait_s}")

    @property
    def closing_delay_s(self) -> int:
        """The number of seconds by which window closing lags the latest message."""
        if self.time_basis == TimeBasis.TRADE:
            # A trade may be read wait_s out of order, with an event time another wait_s earlier.
            return 2 * self.wait_s
        return 0 if self.time_basis == TimeBasis.CLOCK else self.wait_s


class MetricsJob(WindowedJob):
    """Computes windowed metrics for a topic, and prints, stores and logs each closed window.

    The ``volume`` and ``price`` outputs and the quarantine share a single query,
    ``<job name>.metrics``, so the topic is decoded once and they stay in sync. :attr:`results`
    holds the latest published version of each window.
    """

    output = "metrics"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: JobSettings = JobSettings(),
        store: MetricStore | None = None,
        printer: Printer | None = print_at_once,
    ):
        windows = {
            metric.statistic.value: metric.windows
            for metric in settings.metrics.metrics()
        }
        measures = summary(col("counted"), col("volume"), col("price"))
        panes = PaneStore(spark, f"{folder}/panes", SUMMARY_SCHEMA, windows, measures)
        super().__init__(spark, folder, panes, settings.closing_delay_s)
        self.name = settings.job_name
        self.settings = settings
        self.store = store or TableStore(spark, f"{folder}/store")
        self.results = BatchLog(
            spark, f"{folder}/results", _RESULT_SCHEMA, key=["metric_key", "window_end"]
        )
        self._quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE.schema)
        self._console = printer and ConsoleSink(spark, f"{folder}/printed", printer)

    def start(self, stream: DataFrame, every_s: float | None = 1) -> RunningJob:
        """Start the query.

        With processing time, all rows in a batch share one timestamp, so the trigger interval
        must not exceed the slide interval.
        """
        slide = self.settings.metrics.slide
        if self.settings.time_basis == TimeBasis.CLOCK and (every_s or 0) > slide:
            raise ValueError(
                f"a batch every {every_s} s is too seldom for a slide of {slide} s"
            )
        return super().start(stream, every_s)

    def finish(self, stream: DataFrame) -> None:
        """Drain the input and close all windows. With processing time, wait for them to close."""
        if self.settings.time_basis == TimeBasis.CLOCK:
            self.drain(stream)
            self.start(stream).wait(until=self.panes.all_closed)
        else:
            super().finish(stream)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, each with its ``reason``."""
        return self._quarantine.read()

    def timed_rows(self, records: DataFrame) -> DataFrame:
        """Return each record's timestamps, amounts, partition and offset.

        Records to be quarantined also include their ``reason`` and payload.
        """
        settings = self.settings
        payload_error = col("reason")
        volume = message_volume(settings.metrics.volume_field)
        use_processing_time = settings.time_basis == TimeBasis.CLOCK
        received_s = to_seconds(utc_now() if use_processing_time else col("arrived_at"))
        if settings.time_basis == TimeBasis.TRADE:
            # Any on-time JSON object counts as feed activity, even if a rule field is missing.
            decoded = decode(records, *RULE_COLUMNS, "price", "ts", volume=volume)
            validated = decoded.withColumn("reason", syntax_error_reason())
            timestamp_s = col("ts")
            timestamp_error = _timestamp_error_reason(settings.wait_s)
        else:
            validated = screen(
                records, "price", rule=settings.metrics.rule, volume=volume
            )
            timestamp_s = received_s
            timestamp_error = lit(None).cast("string")
        is_included = (
            is_accepted(payload_error, settings.bad_records) & timestamp_error.isNull()
        )
        quarantine_invalid = settings.bad_records == BadRecordPolicy.QUARANTINE
        reason = (
            coalesce(payload_error, timestamp_error)
            if quarantine_invalid
            else timestamp_error
        )
        matches_rule = settings.metrics.rule.matches()
        quarantine_record = struct(
            "record_id", "arrived_at", "payload", reason.alias("reason")
        )
        return validated.select(
            when(is_included, timestamp_s).alias("second"),
            received_s.alias("heard"),
            matches_rule.alias("counted"),
            *(
                when(matches_rule, col(name)).alias(name)
                for name in ("volume", "price")
            ),
            "partition_no",
            "offset_no",
            when(reason.isNotNull(), quarantine_record).alias("aside"),
        )

    def after_counting(self, rows: DataFrame, batch_id: int) -> None:
        """Quarantine the rejected records."""
        rejected = rows.filter("aside IS NOT NULL").select(
            "partition_no", "offset_no", "aside.*"
        )
        if not rejected.isEmpty():
            self._quarantine.append(rejected.hint("rebalance"), batch_id)

    def publish(self, windows: DataFrame, batch_id: int) -> None:
        """Log, store and print the windows. Each step is idempotent."""
        per_metric = array(*map(_metric_result, self.settings.metrics.metrics()))
        results = windows.select("window_end", inline(array_compact(per_metric)))
        line = format_result_line(col("metric_key"), col("value_text"))
        self.results.append(results.withColumn("line", line), batch_id)
        batch_results = self.results.read_batch(batch_id)
        # The batch ID ensures a restated value supersedes the earlier one for the same window.
        columns = {
            "metric_value": col("value_text"),
            "write_id": lit(batch_id).cast("bigint"),
        }
        self.store.upsert(batch_results.withColumns(columns))
        if self._console:
            self._console.print_batch(
                batch_results, "line", ["window_end", "metric_key"], batch_id
            )


def _timestamp_error_reason(wait_s: int) -> Column:
    """Return the error reason for a JSON object with no event time within ``wait_s`` of arrival.

    The reason is ``late``, ``future`` or ``untimed``. Lateness is measured against each record's
    own arrival time, so the result does not depend on micro-batch boundaries.
    """
    lag = try_subtract(to_micros(col("arrived_at")), try_multiply("ts", lit(MICROS)))
    return (
        when(~col("is_object") | lag.between(-wait_s * MICROS, wait_s * MICROS), None)
        .when(lag > 0, "late")
        .when(lag < 0, "future")
        .otherwise("untimed")
    )


def _metric_result(metric: Metric) -> Column:
    window = col(metric.statistic.value)
    result = struct(
        lit(metric.statistic.value).alias("output"),
        lit(metric.key).alias("metric_key"),
        window["messages"].alias("messages"),
        window["buys"].alias("buys"),
        metric.value(window).alias("metric_value"),
        metric.value_text(window).alias("value_text"),
    )
    return when(window["is_due"], result)
