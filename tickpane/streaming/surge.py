"""Alerts for surges in buy volume relative to its recent average."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickpane.functions.numbers import WIDE_INTEGER
from tickpane.functions.times import to_seconds
from tickpane.functions.trades import BTC_USD_BUYS, RULE_COLUMNS, TradeRule
from tickpane.operators.decode import decode
from tickpane.operators.metrics import LONG_WINDOWS, SHORT_WINDOWS, volume_sum
from tickpane.operators.windows import SlidingWindow, count_of
from tickpane.sinks.log import BatchLog
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.panes import PaneStore
from tickpane.streaming.windows import WindowedJob

_ALERT_SCHEMA = (
    "window_end timestamp_ntz, short_volume bigint, long_volume bigint, long_buys bigint, "
    "is_surge boolean"
)


@dataclass(frozen=True)
class SurgeSettings:
    """Windows and thresholds for surge detection.

    A surge occurs when the short window's volume per second exceeds ``factor`` times the long
    window's, and the long window contains at least ``min_buys`` buys. A total above ``max_total``
    or below 0 is treated as invalid feed data and adds no volume.
    """

    rule: TradeRule = BTC_USD_BUYS
    short: SlidingWindow = SHORT_WINDOWS
    long: SlidingWindow = LONG_WINDOWS
    factor: int = 3
    min_buys: int = 5
    max_total: float = 1e12
    wait_s: int = 10


class SurgeJob(WindowedJob):
    """Appends one alert per surge once both of its arrival-time windows have closed.

    A late record causes its windows to be re-evaluated, which can update, raise or retract alerts.
    """

    name = "volume-surge"
    output = "alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SurgeSettings = SurgeSettings(),
    ):
        matches_rule = col("counted")
        panes = PaneStore(
            spark,
            f"{folder}/panes",
            f"buys bigint, volume {WIDE_INTEGER}",
            {"short": settings.short, "long": settings.long},
            [
                count_of("buys", matches_rule),
                volume_sum("volume", matches_rule, col("volume")),
            ],
        )
        super().__init__(spark, folder, panes, settings.wait_s)
        self.settings = settings
        self._alerts = BatchLog(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, key=["window_end"]
        )

    def timed_rows(self, records: DataFrame) -> DataFrame:
        """Return one timestamped row per record, with the volume of each matching buy.

        Other records still advance the watermark, so alerts do not wait for the next buy.
        """
        matches_rule = self.settings.rule.matches()
        total = col("total")
        has_volume = matches_rule & total.between(0, self.settings.max_total)
        arrival_s = to_seconds(col("arrived_at"))
        return decode(records, *RULE_COLUMNS, "total").select(
            when(matches_rule, arrival_s).alias("second"),
            arrival_s.alias("heard"),
            matches_rule.alias("counted"),
            when(has_volume, total.cast("bigint")).otherwise(0).alias("volume"),
        )

    def publish(self, windows: DataFrame, batch_id: int) -> None:
        """Append detected surges and the updated surge status of each restated window."""
        settings = self.settings
        short_volume = col("short.volume")
        long_volume = col("long.volume")
        short_s = settings.short.size
        long_s = settings.long.size
        exceeds_threshold = (
            short_volume * long_s > settings.factor * long_volume * short_s
        )
        is_surge = exceeds_threshold & (col("long.buys") >= settings.min_buys)
        alert_updates = windows.filter(is_surge | col("restated")).select(
            "window_end",
            short_volume.alias("short_volume"),
            long_volume.alias("long_volume"),
            col("long.buys").alias("long_buys"),
            is_surge.alias("is_surge"),
        )
        self._alerts.append(alert_updates, batch_id)

    def alerts(self) -> DataFrame:
        """Return all alerts that have not been retracted."""
        return self._alerts.read().filter("is_surge").drop("is_surge")


def volume_surge_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Stream the topic and return alerts for surges in BTC-USD buy volume.

    An alert is raised when the ten-second volume rate exceeds three times the five-minute rate.
    """
    job = SurgeJob(spark, folder or scratch_folder(spark))
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance))
    return job.alerts()
