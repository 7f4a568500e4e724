"""Event-time backfill of the window metrics from stored raw messages."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tickpane.functions.times import is_valid_epoch
from tickpane.operators.metrics import MetricSettings, message_volume, summary
from tickpane.operators.screening import QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, screen
from tickpane.operators.windows import aggregate_panes_by_window
from tickpane.sinks.table import KeyedTable, VersionedTable
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import materialize, scratch_folder

_RESULT_SCHEMA = (
    "metric_key string, window_end timestamp_ntz, metric_value double, window_date date"
)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. Defaults to all dates."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last


class Backfill:
    """A job that writes results partitioned by window end date and quarantines skipped records."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: MetricSettings = MetricSettings(),
    ):
        self._settings = settings
        self.results = VersionedTable(
            spark, f"{path}/results", _RESULT_SCHEMA, "window_date"
        )
        self.skipped = KeyedTable(
            spark,
            f"{path}/skipped",
            QUARANTINE_SCHEMA,
            key=["record_id"],
            rank=["reason"],
        )

    def run(self, records: DataFrame, dates: DateRange = DateRange()) -> None:
        """Overwrite the result partitions for the given dates, leaving all others unchanged.

        The date range filters windows, not records, so windows spanning midnight are complete.
        Payloads are parsed once: a single aggregation reduces valid records to one row per second
        and passes skipped records through individually.
        """
        settings = self._settings
        volume = message_volume(settings.volume_field)
        screened = screen(records, "ts", "price", rule=settings.rule, volume=volume)
        timestamp_error = when(is_valid_epoch(col("ts")), None).otherwise("untimed")
        screened = screened.withColumn("reason", coalesce("reason", timestamp_error))
        is_valid = col("reason").isNull()
        measures = summary(settings.rule.matches(), col("volume"), col("price"))
        partial_aggs = materialize(
            screened.groupBy(
                when(is_valid, col("ts")).alias("pane"),
                when(~is_valid, struct(*QUARANTINE_COLUMNS)).alias("skipped"),
            ).agg(*(measure.partial() for measure in measures))
        )
        self.skipped.upsert(
            partial_aggs.filter(col("pane").isNull()).select("skipped.*")
        )

        panes = partial_aggs.filter(col("pane").isNotNull())
        merge_aggs = [
            struct(*(measure.merged() for measure in measures)).alias("summary")
        ]
        metric_results = [
            aggregate_panes_by_window(panes, metric.windows, merge_aggs).select(
                lit(metric.key).alias("metric_key"),
                "window_end",
                metric.value(col("summary")).alias("metric_value"),
                col("window_end").cast("date").alias("window_date"),
            )
            for metric in settings.metrics()
        ]
        date_filter = (
            f"window_date BETWEEN DATE '{dates.first}' AND DATE '{dates.last}'"
        )
        existing_partitions = self.results.version().partitions()
        self.results.replace(
            reduce(DataFrame.union, metric_results).filter(date_filter),
            partitions=[
                day for day in existing_partitions if date.fromisoformat(day) in dates
            ],
        )


def trade_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: MetricSettings = MetricSettings(),
    dates: DateRange = DateRange(),
    rebalance: bool = True,
) -> DataFrame:
    """Backfill both metrics by event time from the stored topic into a date-partitioned table."""
    backfill = Backfill(spark, folder or scratch_folder(spark), settings)
    backfill.run(TOPIC_RECORDS.read(spark, data_dir, rebalance), dates)
    return backfill.results.read().drop("window_date")
