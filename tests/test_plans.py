"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from tickpane.catalog import jobs, has_parameter

JOBS = jobs()


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name):
        # Skip rebalancing: a large table already has enough files for full cluster parallelism.
        settings = (
            {"rebalance": False} if has_parameter(JOBS[name], "rebalance") else {}
        )
        JOBS[name](spark, odd_dir, **settings).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan):
    """Return the plan's operator names in order, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("trade_flag_decode", 0),
        ("restore_reversed_trades", 0),
        ("price_bars", 1),
        ("heavy_instruments", 1),
        ("feed_lag_percentiles", 1),
        ("sell_rule_windows", 2),
        ("sliding_vwap", 2),
        ("time_basis_comparison", 2),
        ("consensus_price", 2),
        ("amount_coercion_audit", 2),
    ],
)
def test_input_is_scanned_once_and_aggregated_before_shuffle(plan_of, name, shuffles):
    operators = get_operator_names(plan_of(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not shuffles or operators[operators.index("Exchange") - 1].endswith(
        "Aggregate"
    )
    assert not any("Python" in operator for operator in operators)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("time_basis_comparison")
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "EqualNullSafe(fsym,BTC)" in pushed_filters
        and "GreaterThanOrEqual(rts,1)" in pushed_filters
    )
    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "msg_type",
        "fsym",
        "tsym",
        "flags",
        "ts",
        "total",
        "rts",
    ]


def test_panes_are_aggregated_before_exploding_into_windows(plan_of):
    operators = get_operator_names(plan_of("sell_rule_windows"))
    assert operators.index("Exchange") < operators.index("Generate")


def test_rank_limit_is_applied_before_shuffle(plan_of):
    operators = get_operator_names(plan_of("largest_trades"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
