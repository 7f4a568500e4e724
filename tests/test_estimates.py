"""Check estimate error bounds on edge-case rows plus enough data to saturate the sketches."""

import numpy as np
import pytest
from pyspark.sql.functions import unix_date

from tests.rows import T0
from tickpane.functions.trades import INSTRUMENT_COLUMNS, TRADE_KEY_COLUMNS
from tickpane.plans.archive.lag import lag_percentiles
from tickpane.plans.archive.traffic import (
    daily_heavy_hitters,
    estimate_distinct_trades,
    build_identity_sketches,
)
from tickpane.plans.market.activity import volume_quantiles
from tickpane.sources.tables import TRADE_HISTORY


@pytest.fixture(scope="module")
def archive(spark, odd_dir):
    """Edge-case archive plus skewed synthetic trades: a hot pair, progressively rarer pairs and a long tail."""
    synthetic_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id + 10000 AS row_id",
        "'0' AS msg_type",
        "if(id % 3 = 0, 'Beta', 'Alpha') AS market",
        """CASE id % 3 WHEN 0 THEN 'BTC' WHEN 1 THEN 'TAIL' || id
           ELSE 'RUNG' || floor(150 * pow(rand(1), 2)) END AS fsym""",
        "'USD' AS tsym",
        "string(id div 7) AS trade_id",
        f"{T0} + id % 2000 AS ts",
        "exp(3 * randn(2)) AS qty",
        "1D AS price",
        f"{T0} + id % 2000 + floor(exp(randn(3))) AS rts",
        "floor(rand(4) * 1e9) AS rtsns",
    )
    return TRADE_HISTORY.read(spark, odd_dir).unionByName(
        synthetic_df, allowMissingColumns=True
    )


@pytest.fixture(scope="module")
def trades(archive):
    return archive.where("msg_type = '0' AND market IS NOT NULL").toArrow().to_pandas()


@pytest.fixture(scope="module")
def received(trades):
    valid_pdf = trades[trades.rts.between(1, 4e9)].dropna(
        subset=list(INSTRUMENT_COLUMNS)
    )
    return valid_pdf.assign(day=valid_pdf.rts // 86400)


def assert_quantile(values, estimate, quantile, error):
    assert estimate in values
    assert np.mean(values < estimate) <= quantile + error
    assert np.mean(values <= estimate) >= quantile - error


def test_lag_percentiles(archive, trades):
    def to_micros(seconds, nanos):
        return seconds * 10**6 + nanos.where(nanos.between(0, 10**9 - 1), 0) // 1000

    valid_pdf = trades[trades.ts.between(1, 4e9) & trades.rts.between(1, 4e9)]
    lags = to_micros(valid_pdf.rts, valid_pdf.rtsns) - to_micros(
        valid_pdf.ts, valid_pdf.tsns
    )
    rows = lag_percentiles(archive).collect()
    assert sorted(row.market for row in rows) == sorted(valid_pdf.market.unique())
    for row in rows:
        market_lags = lags[valid_pdf.market == row.market].to_numpy()
        assert row.trades == len(market_lags)
        for estimate, quantile in [
            (row.p50_us, 0.5),
            (row.p90_us, 0.9),
            (row.p99_us, 0.99),
        ]:
            assert_quantile(market_lags, estimate, quantile, error=0.002)


def test_volume_quantiles(archive, trades):
    has_valid_amounts = trades.qty.between(1e-15, 1e15) & trades.price.between(
        1e-15, 1e15
    )
    btc_pdf = trades[
        has_valid_amounts & trades.ts.between(1, 4e9) & (trades.fsym == "BTC")
    ].dropna(subset="tsym")
    volume = (btc_pdf.qty * btc_pdf.price).to_numpy()
    ts = btc_pdf.ts.to_numpy()
    tsym = btc_pdf.tsym.to_numpy()
    rows = volume_quantiles(archive.where("fsym = 'BTC'")).collect()
    assert sum(row.trades for row in rows) == 4 * len(btc_pdf)
    for row in rows:
        window_end = np.datetime64(row.window_end, "s").astype(int)
        window_volumes = volume[
            (tsym == row.tsym) & (ts >= window_end - 3600) & (ts < window_end)
        ]
        assert row.trades == len(window_volumes)
        assert_quantile(window_volumes, row.p50_volume, 0.5, error=0.01)
        assert_quantile(window_volumes, row.p95_volume, 0.95, error=0.01)


def test_distinct_trade_estimates_at_every_grouping_level(archive, received):
    valid_pdf = received.dropna(subset="trade_id")
    estimates_df = estimate_distinct_trades(build_identity_sketches(archive))
    rows = estimates_df.withColumn("day", unix_date("received_date")).collect()
    market_day_count = len(valid_pdf[["market", "day"]].drop_duplicates())
    assert (
        len(rows)
        == market_day_count + valid_pdf.market.nunique() + valid_pdf.day.nunique() + 1
    )
    for row in rows:
        group_pdf = (
            valid_pdf
            if row.market is None
            else valid_pdf[valid_pdf.market == row.market]
        )
        group_pdf = (
            group_pdf if row.day is None else group_pdf[group_pdf.day == row.day]
        )
        assert row.messages == len(group_pdf)
        exact_count = len(group_pdf.drop_duplicates(list(TRADE_KEY_COLUMNS)))
        assert row.distinct_trades == pytest.approx(exact_count, rel=0.05, abs=2)


def test_daily_heavy_hitters(archive, received):
    counts = received.groupby(["day", *INSTRUMENT_COLUMNS]).size()
    day_trades = received.groupby("day").size()
    shares = counts / day_trades
    heavy_hitters_df = daily_heavy_hitters(archive).withColumn(
        "day", unix_date("received_date")
    )
    rows_by_key = {
        (row.day, row.market, row.fsym, row.tsym): row
        for row in heavy_hitters_df.collect()
    }
    assert (
        set(shares[shares >= 0.005].index)
        <= set(rows_by_key)
        <= set(shares[shares >= 0.004].index)
    )
    for key, row in rows_by_key.items():
        assert row.day_trades == day_trades[row.day]
        assert abs(row.estimated_trades - counts[key]) <= 0.001 * row.day_trades
