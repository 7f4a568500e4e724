"""The two core metrics, average volume and maximum price, for batch and streaming jobs.

Both derive from one mergeable summary: ``messages``, ``buys``, ``volume_sum`` and ``max_price``.
Trades are selected by conditional aggregation rather than a filter, so a window with only other
messages is still reported, with value 0. This distinguishes a quiet market from a feed outage.
"""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tickpane.functions.json_tokens import number_text
from tickpane.functions.numbers import (
    WIDE_INTEGER,
    format_double,
    parse_whole_amount,
    positive_or_zero,
    truncated_mean,
    truncate_or_zero,
)
from tickpane.functions.trades import BTC_USD_BUYS, TradeRule
from tickpane.operators.decode import AMOUNT_COLUMNS, Field
from tickpane.operators.windows import Measure, SlidingWindow, count_of, max_of, sum_of

LONG_WINDOWS = SlidingWindow(size=300, slide=5)
SHORT_WINDOWS = SlidingWindow(size=10, slide=5)
MINUTELY_WINDOWS = SlidingWindow(size=300, slide=60)
SUMMARY_SCHEMA = (
    f"messages bigint, buys bigint, volume_sum {WIDE_INTEGER}, max_price double"
)


def volume_sum(name: str, condition: Column, volume: Column) -> Measure:
    """Sum the integer volumes of rows matching ``condition``, in a wide type to avoid overflow."""
    return sum_of(name, when(condition, volume).cast(WIDE_INTEGER))


def summary(is_buy: Column, volume: Column, price: Column) -> list[Measure]:
    """Build the measures for both metrics. Only rows matching ``is_buy`` count as buys."""
    return [
        count_of("messages"),
        count_of("buys", is_buy),
        volume_sum("volume_sum", is_buy, volume),
        max_of("max_price", when(is_buy, positive_or_zero(price)).otherwise(0.0)),
    ]


def archive_summary_measures(is_buy: Column) -> list[Measure]:
    """Build the :func:`summary` measures for rows of the trade archive."""
    return summary(is_buy, archive_volume(), col("price"))


def archive_volume() -> Column:
    """Return the volume of an archived trade: its ``total``, truncated."""
    return truncate_or_zero(col("total"))


def message_volume(key: str = "TOTAL") -> Field:
    """Return the field for a trade message's volume: the amount under ``key``, truncated."""
    return Field(key, number_text, parse_whole_amount)


def avg_volume() -> Column:
    """Return a summary's average volume, truncated to an integer, or 0 if there are no buys."""
    return truncated_mean(col("volume_sum"), col("buys"))


class Statistic(StrEnum):
    """The statistic that a metric computes over the matching trades in a window."""

    VOLUME = "volume"
    PRICE = "price"


@dataclass(frozen=True)
class Metric:
    """A statistic over sliding windows, published under a key."""

    statistic: Statistic
    key: str
    windows: SlidingWindow

    def value(self, window_summary: Column) -> Column:
        """Return the metric as a double, given a struct that holds a window's :func:`summary`."""
        return self._exact_value(window_summary).cast("double")

    def value_text(self, window_summary: Column) -> Column:
        """Format the metric as a string for storage and display."""
        exact = self._exact_value(window_summary)
        return (
            exact.cast("string")
            if self.statistic is Statistic.VOLUME
            else format_double(exact)
        )

    def _exact_value(self, window_summary: Column) -> Column:
        if self.statistic is Statistic.VOLUME:
            return truncated_mean(window_summary["volume_sum"], window_summary["buys"])
        return window_summary["max_price"]


@dataclass(frozen=True)
class MetricSettings:
    """Configuration of the metrics, their trade filter and windows. Durations are in seconds."""

    window_long: int = LONG_WINDOWS.size
    window_short: int = SHORT_WINDOWS.size
    slide: int = LONG_WINDOWS.slide
    # Existing dashboards depend on these keys. They say SELL although the default rule counts buys.
    volume_key: str = "BTC-USD-SELL"
    price_key: str = "BTC-USD-SELL-P"
    volume_field: str = "TOTAL"
    rule: TradeRule = BTC_USD_BUYS
    statistics: tuple[Statistic, ...] = tuple(Statistic)

    def __post_init__(self) -> None:
        if self.volume_field not in AMOUNT_COLUMNS:
            raise ValueError(f"volume_field must be one of {', '.join(AMOUNT_COLUMNS)}")
        keys = [metric.key for metric in self.metrics()]
        if not keys or len(set(keys)) < len(keys):
            raise ValueError(
                "at least one metric is needed, and each needs its own key"
            )

    def metrics(self) -> list[Metric]:
        """Return the enabled metrics: volume over long windows, price over short windows."""
        all_metrics = [
            Metric(
                Statistic.VOLUME,
                self.volume_key,
                SlidingWindow(self.window_long, self.slide),
            ),
            Metric(
                Statistic.PRICE,
                self.price_key,
                SlidingWindow(self.window_short, self.slide),
            ),
        ]
        return [metric for metric in all_metrics if metric.statistic in self.statistics]
