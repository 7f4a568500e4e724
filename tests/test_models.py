"""Tests for model quality on held-out data and behaviour with insufficient training data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.comparison import assert_rows_equal
from tests.rows import T0, at, create_df, history
from tickpane.functions.trades import INSTRUMENT_COLUMNS, PAIR_COLUMNS
from tickpane.operators.screening import TRADE_ORDER, filter_priced_trades
from tickpane.plans.market.prices import smoothed_price
from tickpane.plans.models.anomalies import anomaly_scores
from tickpane.plans.models.clusters import (
    FEATURES,
    cluster_profiles,
    instrument_profiles,
)
from tickpane.plans.models.forecast import hourly_forecasts, hourly_series
from tickpane.plans.models.sides import infer_sides
from tickpane.sources.tables import TRADE_HISTORY


def to_pandas(df):
    return df.toArrow().to_pandas()


def sort_trades(archive):
    trades_pdf = to_pandas(filter_priced_trades(archive)).sort_values(list(TRADE_ORDER))
    return trades_pdf.assign(hour=trades_pdf.ts // 3600).set_index("row_id")


@pytest.fixture(scope="module")
def archive(spark, medium_dir):
    return TRADE_HISTORY.read(spark, medium_dir)


@pytest.fixture(scope="module")
def trades(archive):
    return sort_trades(archive)


@pytest.fixture(scope="module")
def sides(archive):
    return infer_sides(archive)


@pytest.fixture(scope="module")
def forecasts(archive):
    return hourly_forecasts(archive)


def test_inferred_sides_outperform_tick_rule(sides, trades):
    labels = trades["flags"].map({"1": "SELL", "9": "SELL", "2": "BUY", "10": "BUY"})
    test_labels = labels[trades.hour % 5 == 0].dropna()
    unlabelled_ids = trades.index[trades["flags"].isin(["4", "12"])]
    result_pdf = to_pandas(sides).set_index("row_id")
    assert sorted(result_pdf.index) == sorted([*test_labels.index, *unlabelled_ids])
    assert result_pdf.known_side.dropna().sort_index().equals(test_labels.sort_index())
    assert result_pdf.buy_probability.between(0, 1).all()

    is_downtick = trades.groupby(list(INSTRUMENT_COLUMNS)).price.diff() < 0
    tick_accuracy = (is_downtick[test_labels.index] == (test_labels == "SELL")).mean()
    assert (
        result_pdf.predicted_side[test_labels.index] == test_labels
    ).mean() > tick_accuracy


def test_held_out_labels_do_not_leak_into_side_model(archive, sides):
    is_held_out_buy = "ts div 3600 % 5 = 0 AND flags = '2'"
    relabelled_df = archive.withColumn(
        "flags", expr(f"if({is_held_out_buy}, '1', flags)")
    )
    assert_rows_equal(
        infer_sides(relabelled_df).drop("known_side"),
        sides.drop("known_side").collect(),
    )


def test_forecasts_outperform_naive_baseline(forecasts, trades):
    hourly_qty = trades.groupby([*PAIR_COLUMNS, "hour"]).qty.sum()
    test_hours = sorted(trades.hour.unique())[-12:]
    training = hourly_qty[
        hourly_qty.index.get_level_values("hour") < test_hours[0]
    ].groupby(list(PAIR_COLUMNS))
    mean_qty = training.mean()[training.size() >= 24]
    rows = forecasts.collect()
    assert len(rows) == 12 * len(mean_qty) >= 100

    model_error = naive_error = 0
    for fsym, tsym, hour_start, actual, forecast in rows:
        hour = np.datetime64(hour_start, "h").astype(int)
        assert actual == pytest.approx(hourly_qty.get((fsym, tsym, hour), 0))
        assert 0 <= forecast < np.inf
        model_error += abs(forecast - actual) / mean_qty[fsym, tsym]
        naive_error += (
            abs(hourly_qty.get((fsym, tsym, hour - 1), 0) - actual)
            / mean_qty[fsym, tsym]
        )
    assert model_error < naive_error


def test_target_hour_does_not_leak_into_forecast(archive, forecasts, trades):
    in_last_hour = col("ts") >= int(trades.hour.max()) * 3600
    inflated_df = archive.withColumn(
        "qty", col("qty") * when(in_last_hour, 9).otherwise(1)
    )
    expected = forecasts.drop("actual_qty").collect()
    assert_rows_equal(hourly_forecasts(inflated_df).drop("actual_qty"), expected)


def test_forecast_matches_constant_volume_and_skips_short_history(spark):
    constant_trades = [{"ts": T0 + 3600 * hour, "qty": 2.0} for hour in range(40)]
    forecast_df = hourly_forecasts(history(spark, constant_trades)).select(
        "actual_qty", "forecast_qty"
    )
    assert_rows_equal(forecast_df, 12 * [(2.0, 2.0)])
    assert hourly_forecasts(history(spark, constant_trades[:35])).isEmpty()


def test_hourly_series_zero_fills_idle_hours_of_inactive_pair(spark):
    rows = [("AAA", "USD", hour, 4.0) for hour in range(25)]
    hourly_df = create_df(
        spark, "fsym string, tsym string, hour bigint, qty double", rows
    )
    series_df = hourly_series(hourly_df, test_hours=[200], min_hours=24).select(
        "hour", "level", "usual"
    )
    assert_rows_equal(
        series_df, [(hour, float(hour < 25), 25 / 200) for hour in range(201)]
    )


def test_instrument_profiles(spark):
    excluded_rows = [
        {"ts": None},
        {"rts": 0},
        {"market": None},
        {"msg_type": "2"},
        {"fsym": "RARE"},
    ]
    valid_rows = [{}] * 5 + [{"ts": T0 - 3}] * 3 + [{"flags": "12"}, {"flags": None}]
    clustered_df = cluster_profiles(
        instrument_profiles(history(spark, valid_rows + excluded_rows))
    )
    assert_rows_equal(
        clustered_df, [("Alpha", "BTC", "USD", float(np.log(10)), 5.0, 0.3, 0.1, 0)]
    )


def test_clusters_are_compact(archive):
    result_pdf = to_pandas(cluster_profiles(instrument_profiles(archive)))
    features = result_pdf[FEATURES]
    points = ((features - features.mean()) / features.std()).to_numpy()
    assert set(result_pdf.cluster_no) == set(range(5))
    centroids = np.array(
        [
            points[result_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(5)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == result_pdf.cluster_no) >= 0.95
    assert (
        squared_distances[result_pdf.index, result_pdf.cluster_no].sum()
        <= 0.65 * (points**2).sum()
    )


def test_injected_anomalies_score_highest(spark):
    rng = Random(5)
    outage = 20
    burst = 40
    high_lag = 60
    price_spike = 80
    rows = []
    for period in range(100):
        for _ in range({outage: 0, burst: 200}.get(period, rng.randint(25, 35))):
            rts = T0 + 300 * period + rng.randrange(300)
            lag = 120 if period == high_lag else rng.randrange(3)
            rows.append({"rts": rts, "ts": rts - lag, "price": rng.uniform(100, 100.2)})
    rows.append({"rts": T0 + 300 * price_spike, "ts": None, "price": 1000.0})
    anomalies_df = anomaly_scores(history(spark, rows)).where("anomaly_score > 4")
    injected_signals = {
        outage: "rate",
        burst: "rate",
        high_lag: "lag",
        price_spike: "move",
    }
    expected = [
        (at(300 * period), signal) for period, signal in injected_signals.items()
    ]
    assert_rows_equal(anomalies_df.select("window_start", "main_signal"), expected)


def test_every_window_is_scored_for_multi_day_outage_and_inactive_market(spark):
    def make_trades(market, periods):
        return 30 * [
            {"market": market, "rts": T0 + 300 * n, "ts": T0 + 300 * n} for n in periods
        ]

    resumed_at = 12 + 4800
    rows = make_trades(
        "Alpha", [*range(12), *range(resumed_at, resumed_at + 12)]
    ) + make_trades("Beta", range(12))
    scores_df = anomaly_scores(history(spark, rows))
    counts_df = scores_df.groupBy("market", scores_df.anomaly_score > 4).count()
    expected = [("Alpha", False, 24), ("Alpha", True, 4800)]
    assert_rows_equal(counts_df, [*expected, ("Beta", False, 12), ("Beta", True, 4812)])


def test_edge_case_rows_produce_finite_scores_and_probabilities(spark, odd_dir):
    archive = TRADE_HISTORY.read(spark, odd_dir)
    assert np.isfinite(to_pandas(anomaly_scores(archive)).anomaly_score).all()
    assert to_pandas(infer_sides(archive)).buy_probability.between(0, 1).all()
    assert np.isfinite(to_pandas(hourly_forecasts(archive)).forecast_qty).all()


def test_smoothed_prices_match_pandas_ewm(spark, odd_dir):
    trades_pdf = sort_trades(TRADE_HISTORY.read(spark, odd_dir))
    expected = []
    for instrument, prices in trades_pdf.groupby(list(INSTRUMENT_COLUMNS)).price:
        fast, slow = (
            prices.ewm(alpha=alpha, adjust=False).mean() for alpha in (0.2, 0.01)
        )
        expected += [
            (row_id, *instrument, fast[row_id], slow[row_id]) for row_id in prices.index
        ]
    assert_rows_equal(smoothed_price(spark, odd_dir), expected)
