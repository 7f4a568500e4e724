"""Check market reports against small, hand-computed examples. Markets and assets are synthetic."""

from itertools import pairwise

from pyspark.sql.functions import bit_or, col

from tests.comparison import assert_rows_equal
from tests.rows import T0, at, history
from tickpane.operators.windows import Measure, SlidingWindow
from tickpane.plans.market.comparison import aggregate_pair_windows, compute_spreads
from tickpane.plans.market.consensus import hourly_consensus
from tickpane.plans.market.valuation import find_routes_to_usd, value_trades_in_usd


def test_pair_windows_support_custom_measures(spark):
    trades_df = history(spark, [{"flags": "1"}, {"flags": "10", "ts": T0 + 5}])
    bits_seen = Measure("bits_seen", bit_or(col("flags").cast("int")), bit_or)
    windows_df = aggregate_pair_windows(
        trades_df, bits_seen, windows=SlidingWindow(10, 5)
    )
    assert_rows_equal(
        windows_df.drop("fsym", "tsym"), [(at(5), 1), (at(10), 11), (at(15), 10)]
    )


def test_quote_is_valid_for_five_minutes(spark):
    quotes = [
        {"market": "Beta", "ts": T0 - 240, "price": 110.0},
        {"price": 90.0},
        {"tsns": 1},
    ]
    expected_spread = (at(60), 2, "Alpha", 100.0, "Beta", 110.0, 1.1)
    assert_rows_equal(
        compute_spreads(history(spark, quotes)).drop("fsym", "tsym"), [expected_spread]
    )


def test_consensus_drops_largest_outlier_and_breaks_ties_by_market_name(spark):
    prices = {
        "AGREED": {"A": 100.0, "B": 100.5, "C": 101.0},
        "OPPOSITE": {"A": 120.0, "B": 100.0, "C": 80.0},
        "TWINS": {"A": 100.0, "B": 100.0, "C": 100.0, "D": 200.0, "E": 200.0},
        "TWO": {"A": 1.0, "B": 3.0},
    }
    trades = [
        {"fsym": asset, "market": market, "price": price}
        for asset, market_prices in prices.items()
        for market, price in market_prices.items()
    ]
    assert_rows_equal(
        hourly_consensus(history(spark, trades)).drop("tsym", "hour_start"),
        [
            ("AGREED", 100.5, 3, 0, None),
            ("OPPOSITE", 90.0, 2, 1, "A"),
            ("TWINS", 100.0, 3, 2, "D"),
            ("TWO", 2.0, 2, 0, None),
        ],
    )


def test_usd_rate_is_valid_for_exactly_one_hour(spark):
    btc_quoted = [
        {"fsym": "AAA", "tsym": "BTC", "ts": T0 + age} for age in (-1, 0, 3600, 3601)
    ]
    values_df = value_trades_in_usd(
        history(spark, [{"price": 7.0}, *btc_quoted])
    ).select("row_id", "usd_value")
    assert_rows_equal(
        values_df, [(0, 7.0), (1, None), (2, 700.0), (3, 700.0), (4, None)]
    )


def test_routes_follow_chains_of_any_length_in_either_direction(spark):
    chain = ["USD", *(f"LINK{i}" for i in range(1, 13))]
    edges = [
        {"fsym": parent, "tsym": asset, "price": 0.5}
        for parent, asset in pairwise(chain)
    ]
    routes_df = find_routes_to_usd(
        history(spark, [*edges, {"fsym": "XXX", "tsym": "YYY"}])
    )
    reachable = [
        (asset, hops, parent, 2.0**hops)
        for hops, (parent, asset) in enumerate(pairwise(chain), 1)
    ]
    unreachable = [("XXX", None, None, None), ("YYY", None, None, None)]
    assert_rows_equal(routes_df, [("USD", 0, None, 1.0), *reachable, *unreachable])
