"""Window metrics configured by the rows of a metric spec table.

The archive is scanned twice regardless of the number of metrics: once for the seconds in which the
feed was active, and once for the trades that match at least one spec.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tickpane.functions.numbers import (
    WIDE_INTEGER,
    fits_int64,
    floor_to,
    positive_or_zero,
    truncated_mean,
    truncate_or_zero,
)
from tickpane.functions.times import from_seconds, is_valid_epoch
from tickpane.functions.trades import is_trade
from tickpane.operators.decode import AMOUNT_COLUMNS
from tickpane.operators.metrics import LONG_WINDOWS, SHORT_WINDOWS
from tickpane.operators.ranges import explode_range
from tickpane.operators.sequences import runs_with_predecessors
from tickpane.operators.windows import KeyedSlidingWindow, aggregate_panes_by_window
from tickpane.sinks.log import write_run
from tickpane.sources.tables import METRIC_SPECS, TRADE_HISTORY
from tickpane.storage import scratch_folder

_WINDOW_COLUMNS = ("window_s", "slide_s")
_SELECTOR_COLUMNS = ("fsym", "tsym", "flags")


def resolve_specs(specs: DataFrame) -> DataFrame:
    """Fill in spec defaults and add the validation failure ``reason`` (null for valid specs)."""
    is_average = col("stat_name") == "avg"
    defaults = {
        "slide_s": lit(LONG_WINDOWS.slide),
        "window_s": when(is_average, LONG_WINDOWS.size).otherwise(SHORT_WINDOWS.size),
        "amount_field": when(is_average, "TOTAL").otherwise("P"),
    }
    reason = (
        when(
            col("stat_name").isNull() | ~col("stat_name").isin("avg", "max"),
            "unknown_stat",
        )
        .when(~col("amount_field").isin(*AMOUNT_COLUMNS), "unknown_amount_field")
        .when(col("window_s") < 1, "window_below_one_second")
        .when(col("slide_s") < 1, "slide_below_one_second")
    )
    filled_columns = {
        name: coalesce(name, default) for name, default in defaults.items()
    }
    return specs.withColumns(filled_columns).withColumn("reason", reason)


def _windows() -> KeyedSlidingWindow:
    return KeyedSlidingWindow(*(col(name).cast("bigint") for name in _WINDOW_COLUMNS))


def _pane_start() -> Column:
    """Return the latest window start or end at or before ``rts``.

    All seconds with the same pane start belong to the same windows.
    """
    rts = col("rts")
    size = _windows().size
    slide = _windows().slide
    return greatest(floor_to(rts, slide), floor_to(rts - size, slide) + size).alias(
        "pane"
    )


def _non_empty_windows(messages: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the windows that contain at least one message, for each spec.

    Every spec is paired with every run of consecutive active seconds using a salted join: runs are
    bucketed by ``lane`` and the specs are replicated to each bucket. A run emits only windows that
    no earlier run covers, so each window is generated once regardless of its size-to-slide ratio.
    """
    num_buckets = messages.sparkSession.sparkContext.defaultParallelism
    runs = runs_with_predecessors(messages, [], "rts").withColumn(
        "lane", pmod("low", num_buckets)
    )
    replicated_specs = specs.select(
        "spec_id",
        "metric_key",
        *_WINDOW_COLUMNS,
        explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    size, slide = _windows().size, _windows().slide
    first_end = floor_to(greatest(col("low") - size, "previous"), slide) + slide + size
    last_end = floor_to(col("high"), slide) + size
    spec_runs = runs.join(replicated_specs.withColumnRenamed("col", "lane"), "lane")
    return explode_range(spec_runs, "window_end", first_end, last_end, slide).select(
        "spec_id", "metric_key", from_seconds(col("window_end")).alias("window_end")
    )


def _selector(*spec_columns: str) -> Column:
    """Build a join key struct that aliases spec columns to a trade's ``_SELECTOR_COLUMNS``."""
    column_pairs = zip(spec_columns, _SELECTOR_COLUMNS, strict=True)
    return struct(*(col(source).alias(target) for source, target in column_pairs))


def _aggregate_matching_trades(messages: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute each spec's metric for the windows that contain a matching trade."""
    direct_key = _selector("fsym", "tsym", "direct_flag")
    reversed_key = _selector("tsym", "fsym", "reversed_flag")
    spec_columns = ("spec_id", "stat_name", *_WINDOW_COLUMNS)
    selectors = specs.select(
        *spec_columns,
        "amount_field",
        inline(array_distinct(array(direct_key, reversed_key)))
    )
    amount = col("amount")
    field = col("amount_field")
    amount_cases = (
        when(field == key, col(name)) for key, name in AMOUNT_COLUMNS.items()
    )
    panes = (
        messages.filter(is_trade())
        .join(selectors, list(_SELECTOR_COLUMNS))
        .withColumn("amount", coalesce(*amount_cases))
        .groupBy(*spec_columns, _pane_start())
        .agg(
            count("*").alias("trades"),
            F.sum(truncate_or_zero(amount).cast(WIDE_INTEGER)).alias("whole_sum"),
            F.max(positive_or_zero(when(fits_int64(amount), amount))).alias("greatest"),
        )
    )
    mean = truncated_mean(F.sum("whole_sum"), F.sum("trades")).cast("double")
    value = when(col("stat_name") == "avg", mean).otherwise(F.max("greatest"))
    metrics = aggregate_panes_by_window(
        panes, _windows(), [value.alias("metric_value")], spec_columns
    )
    return metrics.select("spec_id", "window_end", "metric_value")


def metrics_by_spec(
    history: DataFrame, specs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each valid spec's metric per receive-time window, and the skipped invalid specs.

    A window is reported if it contains any message, with value 0 if none of them matches.
    """
    resolved_specs = resolve_specs(specs)
    valid_specs = resolved_specs.filter(col("reason").isNull())
    messages = history.filter(is_valid_epoch(col("rts")))
    metrics = (
        _non_empty_windows(messages, valid_specs)
        .join(
            _aggregate_matching_trades(messages, valid_specs),
            ["spec_id", "window_end"],
            "left",
        )
        .withColumn("metric_value", zeroifnull("metric_value"))
        .select("spec_id", "metric_key", "window_end", "metric_value")
    )
    return metrics, resolved_specs.filter(col("reason").isNotNull())


def configured_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the metrics in the spec table and write the invalid specs to a report."""
    metrics, invalid_specs = metrics_by_spec(
        TRADE_HISTORY.read(spark, data_dir), METRIC_SPECS.read(spark, data_dir)
    )
    write_run(invalid_specs, output_dir or scratch_folder(spark))
    return metrics
