"""Streaming average volume and maximum price for all pairs and sides in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickpane.functions.times import to_seconds
from tickpane.functions.trades import (
    PAIR_COLUMNS,
    RULE_COLUMNS,
    all_not_null,
    is_trade,
    side_from_flags,
    unreversed_pair,
)
from tickpane.operators.decode import decode
from tickpane.operators.metrics import (
    MINUTELY_WINDOWS,
    SUMMARY_SCHEMA,
    avg_volume,
    message_volume,
    summary,
)
from tickpane.operators.windows import SlidingWindow
from tickpane.sinks.log import BatchLog
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.storage import scratch_folder
from tickpane.streaming.panes import PaneStore
from tickpane.streaming.windows import WindowedJob

_KEYS = (*PAIR_COLUMNS, "side")
_KEY_SCHEMA = "fsym string, tsym string, side string"
_RESULT_SCHEMA = f"{_KEY_SCHEMA}, window_end timestamp_ntz, trades bigint, avg_volume bigint, max_price double"


class PairMetricsJob(WindowedJob):
    """Appends both metrics for every pair and side that traded in a window, once it has closed.

    This avoids decoding the whole topic in a separate job for each pair. Windows use arrival time.
    A reversed trade is attributed to the swapped pair, with its amounts unchanged.
    """

    name = "pair-metrics"
    output = "results"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindow = MINUTELY_WINDOWS,
        wait_s: int = 10,
    ):
        schema = f"{_KEY_SCHEMA}, {SUMMARY_SCHEMA}"
        measures = summary(lit(True), col("volume"), col("price"))
        panes = PaneStore(
            spark, f"{folder}/panes", schema, {"totals": windows}, measures, _KEYS
        )
        super().__init__(spark, folder, panes, wait_s)
        self._results = BatchLog(
            spark, f"{folder}/results", _RESULT_SCHEMA, [*_KEYS, "window_end"]
        )

    def timed_rows(self, records: DataFrame) -> DataFrame:
        """Extract each trade's pair, side and amounts. Other records only advance stream time."""
        received_s = to_seconds(col("arrived_at"))
        timestamp_s = when(is_trade() & all_not_null(*_KEYS), received_s)
        return (
            decode(records, *RULE_COLUMNS, "price", volume=message_volume())
            .withColumns({"side": side_from_flags(), "heard": received_s})
            .select(
                *unreversed_pair(),
                "side",
                "volume",
                "price",
                "heard",
                timestamp_s.alias("second"),
            )
        )

    def publish(self, windows: DataFrame, batch_id: int) -> None:
        """Append the windows to the results."""
        totals = windows.select(*_KEYS, "window_end", "totals.*")
        metrics = {"trades": col("messages"), "avg_volume": avg_volume()}
        self._results.append(totals.withColumns(metrics), batch_id)

    def results(self) -> DataFrame:
        """Return the latest published version of each closed window."""
        return self._results.read()


def pair_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Stream volume and price per pair and side over five-minute windows sliding every minute."""
    job = PairMetricsJob(spark, folder or scratch_folder(spark))
    job.finish(TOPIC_RECORDS.replay(spark, data_dir, rebalance))
    return job.results()
