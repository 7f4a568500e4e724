"""Tests comparing the shared operators with brute-force results on skewed data."""

import statistics
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tests.comparison import assert_rows_equal
from tests.rows import T0, at, create_df
from tickpane.operators.joins import as_of_join, lookup_join, with_group_total
from tickpane.operators.medians import exact_medians
from tickpane.operators.ranges import explode_range
from tickpane.operators.ranking import max_row_per_key, top_n_per_key
from tickpane.operators.running import (
    running_max,
    running_sum,
    with_lead_lag,
    with_running_aggregates,
)
from tickpane.operators.sequences import find_missing_ranges
from tickpane.operators.smoothing import with_exponential_averages
from tickpane.operators.windows import (
    SlidingWindow,
    aggregate_windows,
    count_of,
    max_of,
    merge_windows,
)
from tickpane.session import session_settings

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def series():
    """Return ordered ``(position, value)`` pairs for each key, including duplicate values."""
    rng = Random(3)
    points_by_key = defaultdict(list, single=[(5, 1.0)])
    for position in range(400):
        key = rng.choice(["hot"] * 12 + ["", "a", "b", "z"])
        points_by_key[key].append((position, float(rng.randrange(-20, 60))))
    return dict(points_by_key)


@pytest.fixture
def rows(spark, series):
    records = [(key, *point) for key, points in series.items() for point in points]
    Random(4).shuffle(records)
    return create_df(spark, "key string, position bigint, value double", records)


@pytest.mark.parametrize(
    "windows",
    [SlidingWindow(300, 5), SlidingWindow(7, 5), SlidingWindow(20, 60)],
    ids=str,
)
def test_pane_based_and_direct_window_aggregates_match_brute_force(
    rows, series, windows
):
    expected = []
    for key, points in series.items():
        for start in range(-600, 600, windows.slide):
            window_values = [
                value
                for second, value in points
                if start <= second < start + windows.size
            ]
            if window_values:
                expected.append(
                    (
                        key,
                        at(start + windows.size),
                        len(window_values),
                        max(window_values),
                    )
                )
    epoch_seconds = col("position") + T0
    measures = [count_of("rows"), max_of("peak", col("value"))]
    aggregates = [measure.partial() for measure in measures]
    assert_rows_equal(
        merge_windows(rows, epoch_seconds, windows, measures, ["key"]), expected
    )
    assert_rows_equal(
        aggregate_windows(rows, epoch_seconds, windows, aggregates, ["key"]), expected
    )


def test_sliding_window_rejects_zero_slide():
    with pytest.raises(ValueError, match="at least 1 second"):
        SlidingWindow(10, 0)


def test_running_aggregates_carry_across_partitions(rows, series):
    expected = []
    for key, points in series.items():
        values = [value for _, value in points]
        for index, point in enumerate(points):
            preceding = values[:index]
            expected.append(
                (key, *point, sum(preceding, 0.0), max(preceding, default=None))
            )
    value_col = col("value")
    aggregates = {"total": running_sum(value_col), "peak": running_max(value_col)}
    assert_rows_equal(
        with_running_aggregates(rows, ["key"], ["position"], **aggregates), expected
    )


@pytest.mark.parametrize(
    "size", [400, 12], ids=["long parts", "parts shorter than the reach"]
)
def test_lead_and_lag_cross_partition_boundaries(rows, series, size):
    expected = []
    for key, points in series.items():
        subset = [point for point in points if point[0] < size]
        padded = [None, None, *(value for _, value in subset), None]
        expected += [
            (key, *point, padded[i], padded[i + 3]) for i, point in enumerate(subset)
        ]
    subset_df = rows.filter(col("position") < size)
    result_df = with_lead_lag(
        subset_df, ["key"], ["position"], col("value"), back=-2, ahead=1
    )
    assert_rows_equal(result_df, expected)


def test_exponential_averages_carry_across_partitions_and_batches(rows, series):
    expected = []
    for key, points in series.items():
        fast = slow = points[0][1]
        for position, value in points:
            fast = 0.2 * value + 0.8 * fast
            slow = 0.01 * value + 0.99 * slow
            expected.append((key, position, value, fast, slow))
    smoothed_df = with_exponential_averages(
        rows, ["key"], ["position"], "value", fast=0.2, slow=0.01
    )
    assert_rows_equal(smoothed_df, expected)


def test_retried_tasks_do_not_change_running_aggregates(spark):
    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        yield from batches

    hot_key_df = spark.range(200, numPartitions=2).select(lit("hot").alias("key"), "id")
    flaky_df = hot_key_df.mapInArrow(fail_once, hot_key_df.schema)
    totals_df = with_running_aggregates(
        flaky_df, ["key"], ["id"], total=running_sum(col("id"))
    )
    expected = [("hot", number, sum(range(number))) for number in range(200)]
    assert_rows_equal(totals_df.mapInArrow(fail_once, totals_df.schema), expected)


def test_running_aggregates_distribute_hot_key_across_partitions(spark):
    hot_key_df = spark.range(40_000).select(lit("hot").alias("key"), "id")
    totals_df = with_running_aggregates(
        hot_key_df, ["key"], ["id"], total=running_sum(col("id"))
    )
    partition_counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count("total").alias("rows")
    )
    assert max(partition.rows for partition in partition_counts_df.collect()) < 12_000


def test_medians_are_exact(rows, series):
    with_counts_df = with_group_total(rows, ["key"], lit(1))
    expected = [
        (key, len(points), statistics.median(value for _, value in points))
        for key, points in series.items()
    ]
    assert_rows_equal(
        exact_medians(with_counts_df, ["key"], "value", "group_total"), expected
    )


def test_max_row_and_top_n_per_key(rows, series):
    ranked = {
        key: sorted(points, key=lambda point: point[::-1])
        for key, points in series.items()
    }
    expected_max = [(key, *points[-1]) for key, points in ranked.items()]
    assert_rows_equal(
        max_row_per_key(rows, ["key"], ["value", "position"]), expected_max
    )
    expected_top_n = [
        (key, *point, rank)
        for key, points in ranked.items()
        for rank, point in enumerate(points[:3], 1)
    ]
    assert_rows_equal(
        top_n_per_key(rows, ["key"], ["value", "position"], 3), expected_top_n
    )


def test_as_of_join_matches_latest_quote_within_tolerance(spark, rows, series):
    facts = [
        (key, second) for key in ("hot", "a", "unquoted") for second in range(-2, 410)
    ] * 2
    expected = []
    for key, second in facts:
        candidates = [
            value for time, value in series.get(key, []) if second - 3 <= time <= second
        ]
        expected.append((key, second, candidates[-1] if candidates else None))
    facts_df = create_df(spark, "key string, position bigint", facts)
    assert_rows_equal(
        as_of_join(facts_df, rows, ["key"], "position", tolerance=3), expected
    )


def test_explode_range_distributes_long_range_across_partitions(spark):
    bounds_df = create_df(
        spark, "low bigint, high bigint", [(1, 200_000), (-5, -5), (3, 2)]
    )
    exploded_df = explode_range(bounds_df, "value", col("low"), col("high"), step=7)
    assert_rows_equal(exploded_df.select("value"), zip([-5, *range(1, 200_001, 7)]))
    assert exploded_df.select(spark_partition_id()).distinct().count() > 4


def test_missing_ranges_span_word_and_block_boundaries(spark):
    boundary_values = [
        edge + offset
        for edge in (64, 128, 2**16, 2**32, 2**48)
        for offset in (-3, -1, 0, 2)
    ]
    numbers = sorted({0, *range(200, 400), *boundary_values, 2**63 - 1})
    df = create_df(
        spark, "key string, n bigint", [("k", n) for n in 2 * numbers] + [("lone", 9)]
    )
    expected = [
        ("k", low + 1, high - 1) for low, high in pairwise(numbers) if high - low > 1
    ]
    assert_rows_equal(find_missing_ranges(df, ["key"], "n"), expected)


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    facts_df = spark.range(60_000, numPartitions=6).withColumn(
        "key", expr("if(id < 900, id, NULL)")
    )
    with session_settings(spark, skew_join_conf):
        joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
