"""One-hour-ahead forecasts of each pair's traded quantity.

Quantities are normalized by the pair's mean, so that one pooled regression covers all pairs and
illiquid pairs benefit from the data of liquid ones. A square-root transform keeps outlier hours
from dominating the fit and targets a typical hour. The features are the pair's mean level,
time-of-day seasonality, the pair's recent hours and the previous hour across all pairs.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tickpane.functions.numbers import int_div
from tickpane.functions.times import HOUR, from_seconds
from tickpane.functions.trades import PAIR_COLUMNS
from tickpane.operators.ranges import explode_range
from tickpane.operators.screening import filter_priced_trades
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import materialize

_HOURS_PER_DAY = 24
_RECENT_HOURS = 6
_RIDGE_PENALTY = 0.001
_FEATURES = [
    "usual",
    "usual_at_this_time",
    "last_hour",
    "recent_hours",
    "all_pairs_last_hour",
]


def hourly_series(
    hourly_qty: DataFrame, test_hours: list[int], min_hours: int
) -> DataFrame:
    """Build each active pair's training and test series, zero-filling hours without trades.

    Training covers every hour from the pair's first trade until the test period, and ``usual`` is
    the mean level over those hours.
    """
    hour = col("hour")
    first_test_hour = min(test_hours, default=0)
    level_sum = F.sum(sqrt("qty")) / sqrt(avg("qty"))
    pair_stats = (
        hourly_qty.filter(hour < first_test_hour)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias("traded_hours"),
            F.min(hour).alias("first_hour"),
            avg("qty").alias("mean_qty"),
            (level_sum / (first_test_hour - F.min(hour))).alias("usual"),
        )
        .filter(col("traded_hours") >= min_hours)
    )
    train_rows = explode_range(
        pair_stats, "hour", col("first_hour"), lit(first_test_hour - 1)
    )
    test_rows = pair_stats.withColumn(
        "hour", explode(lit(test_hours).cast("array<bigint>"))
    )
    return (
        train_rows.union(test_rows)
        .join(hourly_qty, [*PAIR_COLUMNS, "hour"], "left")
        .withColumn("qty", zeroifnull("qty"))
        .withColumn("level", sqrt(col("qty") / col("mean_qty")))
        .withColumn("trained_level", when(hour < first_test_hour, col("level")))
    )


def _with_features(series: DataFrame) -> DataFrame:
    """Add ``_FEATURES``, derived only from earlier hours and training-set averages."""
    pair_window = Window.partitionBy(*PAIR_COLUMNS)
    last_hour_window = pair_window.orderBy("hour").rangeBetween(-1, -1)
    recent_hours_window = pair_window.orderBy("hour").rangeBetween(-_RECENT_HOURS, -1)
    series = materialize(
        series.withColumns(
            {
                "last_hour": zeroifnull(F.sum("level").over(last_hour_window)),
                "recent_hours": zeroifnull(F.sum("level").over(recent_hours_window)),
                "time_of_day": col("hour") % _HOURS_PER_DAY,
            }
        )
    )
    activity = series.groupBy("hour", "time_of_day").agg(
        avg(col("level") / col("usual")).alias("actual"),
        avg(col("trained_level") / col("usual")).alias("trained"),
    )
    # Exclude each training hour from its own time-of-day average to avoid target leakage.
    seasonal_window = Window.partitionBy("time_of_day")
    other_days = count("trained").over(seasonal_window) - col(
        "trained"
    ).isNotNull().cast("int")
    other_sum = zeroifnull(F.sum("trained").over(seasonal_window)) - zeroifnull(
        "trained"
    )
    seasonal = activity.select(
        "hour", ((other_sum + 1) / (other_days + 1)).alias("seasonal")
    )
    lagged = activity.select(
        (col("hour") + 1).alias("hour"), col("actual").alias("carried")
    )
    return (
        series.join(seasonal.join(lagged, "hour", "left"), "hour")
        .withColumn("usual_at_this_time", col("usual") * col("seasonal"))
        .withColumn("all_pairs_last_hour", col("usual") * zeroifnull("carried"))
    )


def hourly_forecasts(
    history: DataFrame, num_test_hours: int = 12, min_hours: int = 24
) -> DataFrame:
    """Return actual and forecast quantities for the last ``num_test_hours`` hours with trades.

    The model is fitted on all earlier hours, for the pairs that traded in at least ``min_hours``
    of them.
    """
    hourly_qty = materialize(
        filter_priced_trades(history)
        .groupBy(*PAIR_COLUMNS, int_div(col("ts"), HOUR).alias("hour"))
        .agg(F.sum("qty").alias("qty"))
    )
    latest_hours = (
        hourly_qty.select("hour").distinct().orderBy(desc("hour")).head(num_test_hours)
    )
    dataset = _with_features(
        hourly_series(hourly_qty, [row.hour for row in latest_hours], min_hours)
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    dataset = assembler.transform(materialize(dataset))
    is_training = col("trained_level").isNotNull()
    if dataset.isEmpty():
        predictions = dataset.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="level", regParam=_RIDGE_PENALTY, solver="normal"
        )
        model = regression.fit(dataset.filter(is_training))
        predictions = model.transform(dataset.filter(~is_training))
    return predictions.select(
        *PAIR_COLUMNS,
        from_seconds(col("hour") * HOUR).alias("hour_start"),
        col("qty").alias("actual_qty"),
        (greatest("prediction", lit(0.0)) ** 2 * col("mean_qty")).alias("forecast_qty"),
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the active pairs' quantity for each of the archive's last twelve hours."""
    return hourly_forecasts(TRADE_HISTORY.read(spark, data_dir))
