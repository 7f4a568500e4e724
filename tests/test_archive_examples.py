"""Test archive metrics, audits and reports against hand-computed results for synthetic trades."""

import math

from tests.comparison import assert_rows_equal
from tests.rows import T0, at, make_history_rows
from tickpane.sources.tables import METRIC_SPECS, TRADE_HISTORY

PAIR = ("BTC", "USD")
INSTRUMENT = ("Alpha", "BTC", "USD")
SWAPPED_PAIR = {"fsym": "USD", "tsym": "BTC"}
REVERSED_BUY = SWAPPED_PAIR | {"flags": "10"}
ENDS = range(5, 301, 5)
MINUTE_ENDS = range(60, 301, 60)


def test_sell_rule_matches_any_direct_flag_except_nine(run_on_archive):
    included = [{"total": 10.9}, {"flags": "odd", "total": math.nan, "price": math.inf}]
    included.append(SWAPPED_PAIR | {"flags": "9", "total": 1.9, "price": 200.0})
    excluded = [
        {"flags": "9"},
        {"flags": None},
        REVERSED_BUY,
        {"msg_type": "2", "ts": T0 + 300},
    ]
    windows_df = run_on_archive("sell_rule_windows", *included, *excluded, {"ts": 0})
    empty_windows = [(at(300 + end), 0, 0, 0.0) for end in ENDS]
    assert_rows_equal(
        windows_df,
        [(at(end), 3, (10 + 0 + 1) // 3, 200.0) for end in ENDS] + empty_windows,
    )


def test_avg_trade_size_is_not_truncated_and_excludes_invalid_quantities(
    run_on_archive,
):
    included = [{"qty": 0.5}, {"qty": 1.0}, REVERSED_BUY | {"qty": 6.0}]
    excluded = [{"qty": 0.0}, {"qty": math.nan}, {"flags": "1", "rts": T0 + 5}]
    windows_df = run_on_archive("avg_trade_size_windows", *included, *excluded)
    assert_rows_equal(
        windows_df, [(at(end), 3, 2.5, 0.75) for end in ENDS] + [(at(305), 0, 0.0, 0.0)]
    )


def test_reversed_trades_count_toward_swapped_pair_without_conversion(run_on_archive):
    rows = [
        {"total": 3.9},
        REVERSED_BUY | {"total": 6.0, "price": 500.0},
        {"flags": "6"},
    ]
    expected = [(*PAIR, "BUY", at(end), 2, 4, 500.0) for end in MINUTE_ENDS]
    assert_rows_equal(run_on_archive("pair_side_metrics", *rows), expected)


def test_metric_specs_support_arbitrary_window_and_slide_durations(run_job):
    buy_spec = {"fsym": "BTC", "tsym": "USD", "direct_flag": "2", "metric_key": "k"}
    specs = [
        buy_spec | {"spec_id": 1, "stat_name": "avg", "window_s": 7},
        buy_spec
        | {"spec_id": 2, "stat_name": "max", "window_s": 2, "amount_field": "TOTAL"},
        {
            "spec_id": 3,
            "metric_key": "k",
            "stat_name": "max",
            "window_s": 9000,
            "slide_s": 1,
        },
    ]
    trades = [{"rts": T0 + 1, "total": 4.5}, {"rts": T0 + 3, "total": 9.0}]
    archive = make_history_rows([*trades, {"rts": T0 + 70, "msg_type": "999"}])
    expected = [
        (1, 2, 4.0),
        (1, 7, 6.0),
        (1, 72, 0.0),
        (1, 77, 0.0),
        (2, 2, 4.5),
        (2, 72, 0.0),
    ]
    expected += [(3, end, 0.0) for end in range(2, 9071)]
    windows_df = run_job(
        "configured_metrics", {METRIC_SPECS: specs, TRADE_HISTORY: archive}
    )
    assert_rows_equal(
        windows_df, [(spec_id, "k", at(end), value) for spec_id, end, value in expected]
    )


def test_window_summaries_roll_up_to_coarser_grains(run_on_archive):
    rows = [
        {"total": 3.9},
        {"flags": "1"},
        {"ts": T0 + 59, "total": 8.0, "price": 120.0},
    ]
    summaries_df = run_on_archive("window_summary_rollup", *rows)
    expected_fine = [(5, at(0), 2, 1, 3, 3, 100.0), (5, at(55), 1, 1, 8, 8, 120.0)]
    expected_coarse = [
        (grain, at(0), 3, 2, 11, 5, 120.0) for grain in (60, 300, 3600, 86400)
    ]
    result_df = summaries_df.withColumn(
        "volume_sum", summaries_df.volume_sum.cast("long")
    )
    assert_rows_equal(result_df, expected_fine + expected_coarse)


def test_time_bases_differ_in_first_and_last_windows_of_delayed_buy(run_on_archive):
    expected = [(at(5), 1, 100, 0, 0), (at(305), 0, 0, 1, 100)]
    assert_rows_equal(
        run_on_archive("time_basis_comparison", {"rts": T0 + 5}), expected
    )


def test_volume_distortion_compares_published_plain_and_converted_averages(
    run_on_archive,
):
    rows = [{"total": 2.5}, {"total": None}, REVERSED_BUY | {"qty": 40.0, "total": 2.0}]
    assert_rows_equal(
        run_on_archive("avg_volume_distortion", *rows), [(at(0), 3, 1, 1, 1, 1.5, 80.0)]
    )


def test_total_audit_tolerates_relative_error_of_one_ppm(run_on_archive):
    totals = [100.00009, 100.0002, -3.0, None, math.inf]
    rows = [{"total": total} for total in totals] + [{"market": None}]
    report_df = run_on_archive("total_invariant_audit", *rows)
    assert_rows_equal(
        report_df, [(*INSTRUMENT, 5, 2, 2, 103.0), (None, *PAIR, 1, 0, 0, None)]
    )


def test_sequence_audit_detects_duplicate_conflicting_and_out_of_order_trades(
    run_on_archive,
):
    rows = [
        *2 * [{"ccseq": 1, "ts": T0 + 9, "qty": math.nan}],
        {"ccseq": 2, "ts": 0},
        {"ccseq": 70_000, "ts": T0 + 20},
        {"ccseq": 70_000, "ts": T0 + 2, "trade_id": "other"},
        {"ccseq": 70_001, "ts": T0 + 2},
        {"ccseq": -1},
    ]
    assert_rows_equal(
        run_on_archive("sequence_order_audit", *rows), [(*INSTRUMENT, 6, 4, 2, 1, 1, 7)]
    )


def test_duplicate_report_identifies_resends_collisions_and_timestamp_based_ids(
    run_on_archive,
):
    resends = [
        {"trade_id": "7", "rts": rts, "price": math.nan} for rts in (None, T0, T0 + 3)
    ]
    id_collisions = [
        {"trade_id": f"{T0}042", "rts": None, "qty": qty} for qty in (1.0, 2.0)
    ]
    non_duplicates = [{"trade_id": "07"}, {}, {}]
    report_df = run_on_archive(
        "duplicate_trade_report", *resends, *id_collisions, *non_duplicates
    )
    expected = [("7", 3, 1, T0, T0 + 3, False), (f"{T0}042", 2, 2, None, None, True)]
    assert_rows_equal(report_df, [(*INSTRUMENT, *row) for row in expected])


def test_feed_lag_is_truncated_to_microseconds_and_can_be_negative(run_on_archive):
    rows = [
        {"tsns": 1999},
        {"rts": T0 + 10, "rtsns": -1},
        {"rts": T0 + 10, "rtsns": 2000},
    ]
    expected = [("Alpha", at(0), 3, -1, 10_000_002, 20_000_001 / 3, 1, 1)]
    assert_rows_equal(run_on_archive("feed_lag_profile", *rows), expected)


def test_flags_are_decoded_as_bitmasks_but_counted_by_string_match(run_on_archive):
    expected_by_flags = {
        "2": (2, "BUY", False, True),
        "02": (2, "BUY", False, False),
        "25": (25, "SELL", True, False),
        "6": (6, "INVALID", False, False),
        " 2": (None, "INVALID", None, False),
    }
    report_df = run_on_archive(
        "trade_flag_decode", *({"flags": flags} for flags in expected_by_flags)
    )
    assert_rows_equal(
        report_df,
        [(row_id, *row) for row_id, row in enumerate(expected_by_flags.values())],
    )


def test_reversed_trade_is_restored_to_original_pair(run_on_archive):
    rows = [
        SWAPPED_PAIR | {"flags": "9", "qty": 50.0, "price": 0.01},
        {"flags": None, "total": 1.0},
    ]
    restored = [("SELL", True, 100.0, 0.5, 50.0), ("UNKNOWN", False, 100.0, 1.0, 100.0)]
    expected = [(row_id, *INSTRUMENT, *row) for row_id, row in enumerate(restored)]
    assert_rows_equal(run_on_archive("restore_reversed_trades", *rows), expected)


def test_bars_open_and_close_in_trade_order(run_on_archive):
    rows = [
        {"tsns": 5, "price": 3.0},
        {"price": 2.0, "qty": 2.0},
        {"price": 9.0},
        {"price": 1.0},
    ]
    expected = [(*INSTRUMENT, at(0), 2.0, 9.0, 1.0, 3.0, 4, 5.0, 17.0)]
    assert_rows_equal(run_on_archive("price_bars", *rows, {"price": 0.0}), expected)


def test_cumulative_buy_share_resets_at_midnight(run_on_archive):
    rows = [{"ts": T0 - 1, "flags": None}, {"qty": 3.0}, {"ts": T0 + 300, "flags": "9"}]
    periods = [
        (at(-300), 0.0, 0.0, 1.0, None, None),
        (at(0), 3.0, 0.0, 0.0, 1.0, 1.0),
        (at(300), 0.0, 1.0, 0.0, 0.0, 0.75),
    ]
    assert_rows_equal(
        run_on_archive("buy_sell_flow", *rows), [(*PAIR, *row) for row in periods]
    )


def test_markets_with_equal_trade_counts_have_same_rank(run_on_archive):
    rows = [
        {},
        {},
        {"market": "Beta"},
        {"market": "Beta"},
        {"market": "Gamma", "qty": 4.0},
    ]
    shares = [
        ("Alpha", 2, 2.0, 0.25, 1),
        ("Beta", 2, 2.0, 0.25, 1),
        ("Gamma", 1, 4.0, 0.5, 3),
    ]
    expected = [(at(0).date(), *PAIR, *row) for row in shares]
    assert_rows_equal(run_on_archive("market_share_daily", *rows), expected)


def test_top_five_pairs_are_ranked_with_share_computed_over_all_pairs(run_on_archive):
    ranked = [(1, "F", "USD", 3, 3 / 8)]
    ranked += [(rank, symbol, "USD", 1, 1 / 8) for rank, symbol in enumerate("ABCD", 2)]
    report_df = run_on_archive(
        "top_pairs_sliding", *({"fsym": symbol} for symbol in "EDCBAFFF")
    )
    assert_rows_equal(
        report_df, [(at(end), *row) for end in MINUTE_ENDS for row in ranked]
    )


def test_ten_largest_trades_break_ties_by_row_id(run_on_archive):
    ranked = [
        (1, 11, "Alpha", 900.0, 0.45),
        *((n + 2, n, "Alpha", 100.0, 0.05) for n in range(9)),
    ]
    report_df = run_on_archive("largest_trades", *11 * [{}], {"qty": 9.0})
    assert_rows_equal(report_df, [(at(0).date(), *PAIR, *row) for row in ranked])


def test_vwap_weights_price_by_quantity(run_on_archive):
    expected = [(*PAIR, at(end), 2, 4.0, 175.0, 100.0, 200.0) for end in MINUTE_ENDS]
    assert_rows_equal(
        run_on_archive("sliding_vwap", {}, {"qty": 3.0, "price": 200.0}), expected
    )


def test_volatility_skips_empty_periods_and_drawdown_is_measured_from_peak(
    run_on_archive,
):
    closes = [(0, 999.0), (1, 100.0), (300, 200.0), (3000, 50.0)]
    report_df = run_on_archive(
        "realized_volatility", *({"ts": T0 + s, "price": p} for s, p in closes)
    )
    volatility = math.hypot(math.log(2), math.log(4))
    assert_rows_equal(report_df, [(*INSTRUMENT, at(0).date(), 3, volatility, 0.75)])


def test_price_impact_fit_is_exact_when_returns_are_linear_in_imbalance(run_on_archive):
    rows = []
    for period, (flags, imbalance) in enumerate(5 * [("2", 1), ("1", -1)]):
        opening_trade = {"ts": T0 + 300 * period, "flags": flags}
        rows += [
            opening_trade,
            opening_trade | {"price": 100 * math.exp(0.1 + 0.25 * imbalance)},
        ]
    assert_rows_equal(
        run_on_archive("price_impact_fit", *rows), [(*INSTRUMENT, 10, 0.25, 0.1, 1.0)]
    )
