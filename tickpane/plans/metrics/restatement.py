"""Restatement of published averages for late-arriving trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_add, zeroifnull

from tickpane.functions.numbers import WIDE_INTEGER, truncated_mean
from tickpane.functions.times import is_valid_epoch
from tickpane.functions.trades import BTC_USD_BUYS, TradeRule
from tickpane.operators.metrics import LONG_WINDOWS, archive_volume, volume_sum
from tickpane.operators.windows import SlidingWindow, count_of, merge_windows
from tickpane.sinks.table import KeyedTable
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import scratch_folder

_WINDOW_SCHEMA = (
    f"window_end timestamp_ntz, first_buys bigint, first_sum {WIDE_INTEGER}, "
    f"final_buys bigint, final_sum {WIDE_INTEGER}"
)


class RestatedWindows:
    """Stores the original and restated average volume per trade-time window.

    Late buys are upserted by archive row ID, and a restatement is the published window plus all
    stored late buys. It is therefore idempotent and safe to interrupt between the two writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: TradeRule = BTC_USD_BUYS,
        windows: SlidingWindow = LONG_WINDOWS,
        late_after_s: int = 10,
    ):
        self._rule = rule
        self._windows = windows
        self._late_after_s = late_after_s
        self._table = KeyedTable(
            spark,
            f"{path}/windows",
            _WINDOW_SCHEMA,
            key=["window_end"],
            rank=["final_buys"],
        )
        self._late_buys = KeyedTable(
            spark,
            f"{path}/late_buys",
            "row_id bigint, ts bigint, volume bigint",
            key=["row_id"],
            rank=["ts"],
        )

    def publish(self, history: DataFrame) -> None:
        """Aggregate the on-time buys in ``history`` by window and upsert the results."""
        windows = self._summed(self._buys(history, ~self._is_late()), "first")
        final_columns = {"final_buys": col("first_buys"), "final_sum": col("first_sum")}
        self._table.upsert(windows.withColumns(final_columns))

    def restate(self, history: DataFrame) -> None:
        """Merge the late buys in ``history``, upserting only the windows that change."""
        self._late_buys.upsert(self._buys(history, self._is_late()))
        late_totals = self._summed(self._late_buys.read(), "late")
        first_buys = zeroifnull("first_buys")
        first_sum = zeroifnull("first_sum")
        final_buys = first_buys + col("late_buys")
        changed_windows = late_totals.join(
            self._table.read(), "window_end", "left"
        ).filter(final_buys > zeroifnull("final_buys"))
        self._table.upsert(
            changed_windows.select(
                "window_end",
                first_buys.alias("first_buys"),
                first_sum.alias("first_sum"),
                final_buys.alias("final_buys"),
                (first_sum + col("late_sum")).alias("final_sum"),
            )
        )

    def read(self) -> DataFrame:
        """Return each window's original and current buy count and average volume."""
        return self._table.read().select(
            "window_end",
            "first_buys",
            truncated_mean(col("first_sum"), col("first_buys")).alias("first_avg"),
            "final_buys",
            truncated_mean(col("final_sum"), col("final_buys")).alias("final_avg"),
        )

    def _is_late(self) -> Column:
        deadline = try_add("ts", lit(self._late_after_s))
        return coalesce(col("rts") > deadline, lit(False))

    def _buys(self, history: DataFrame, condition: Column) -> DataFrame:
        buys = history.filter(
            self._rule.matches() & is_valid_epoch(col("ts")) & condition
        )
        return buys.select("row_id", "ts", archive_volume().alias("volume"))

    def _summed(self, buys: DataFrame, prefix: str) -> DataFrame:
        measures = [
            count_of(f"{prefix}_buys"),
            volume_sum(f"{prefix}_sum", lit(True), col("volume")),
        ]
        return merge_windows(buys, col("ts"), self._windows, measures)


def late_trade_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish five-minute averages, restate them for late buys, and return the restated windows."""
    history = TRADE_HISTORY.read(spark, data_dir)
    windows = RestatedWindows(spark, output_dir or scratch_folder(spark))
    windows.publish(history)
    windows.restate(history)
    return windows.read().filter(col("final_buys") > col("first_buys"))
