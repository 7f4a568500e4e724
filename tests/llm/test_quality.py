"""Test quality metrics against a Python reference, and the risk bound of calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
    words,
)
from tickpane.llm.quality import (
    RULES,
    RiskLimit,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    compute_quality_metrics,
)


def expected_quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def exact_cdf(successes: int, trials: int, probability: Fraction) -> float:
    hit = probability.numerator
    miss = probability.denominator - probability.numerator
    numerator = sum(
        math.comb(trials, k) * hit**k * miss ** (trials - k)
        for k in range(successes + 1)
    )
    return numerator / probability.denominator**trials


def labelled_corpus(spark, groups):
    """Return quality metrics and labels for documents that differ only in symbol percentage."""
    doc_specs = [
        (stratum, label, pct)
        for stratum, label, symbol_pcts in groups
        for pct in symbol_pcts
    ]
    rows = [
        (n, f"{n:06}".ljust(100 - pct, "x") + "#" * pct, stratum, label)
        for n, (stratum, label, pct) in enumerate(doc_specs)
    ]
    int_type, string_type = pa.int64(), pa.string()
    docs_df = create_df(
        spark,
        rows,
        doc_id=int_type,
        text=string_type,
        lang=string_type,
        quality=int_type,
    )
    return compute_quality_metrics(docs_df, col("lang")), docs_df.select(
        "doc_id", "quality"
    )


def test_metrics_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", "<a>", " ", " ", " ", "\n", "\r\n", "\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + edge_case_documents()
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(create_df(spark, rows)), lit("all")
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert sorted_tuples(metrics_df.select(*columns)) == sorted_tuples(
        [(n, *expected_quality_metrics(text)) for n, text in rows]
    )
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 15), (0, 300), (3, 300), (21, 1000), (130, 6000), (150, 6000)]
    counts_df = create_df(spark, cases, k=pa.int64(), n=pa.int64())
    actual = sorted_tuples(
        counts_df.select("k", "n", binomial_cdf(counts_df.k, counts_df.n, 0.025))
    )
    expected = sorted_tuples(
        [(k, n, exact_cdf(k, n, Fraction(1, 40))) for k, n in cases]
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_calibration_selects_best_cutoff_within_risk_limit_per_stratum(spark):
    groups = [
        ("apart", 1, [0, 5] * 200),
        ("apart", 0, [40, 60] * 10),
        (None, 1, [n % 80 for n in range(2400)]),
        (None, 0, [n % 20 + 70 for n in range(1000)]),
        ("scarce", 1, [0] * 50),
        ("scarce", 0, [90] * 50),
    ]
    metrics_df, labels_df = labelled_corpus(spark, groups)
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labels_df, RiskLimit(false_rejection=0.2)
    )
    alpha = 0.05 / (3 * len(RULES))
    valid_cutoffs = [
        n
        for n in range(70, 80)
        if exact_cdf(30 * (79 - n), 2400, Fraction(1, 20)) <= alpha
    ]
    expected = [("apart", "symbols", 0.39), (None, "symbols", min(valid_cutoffs) / 100)]
    assert sorted_tuples(cutoffs_df.select("stratum", "rule", "cutoff")) == expected
    rejected_df = apply_cutoffs(metrics_df, cutoffs_df).filter("size(failed_rules) > 0")
    counts = sorted_tuples(
        rejected_df.join(labels_df, "doc_id").groupBy("stratum", "quality").count()
    )
    true_rejections = 50 * (89 - min(valid_cutoffs))
    false_rejections = 30 * (79 - min(valid_cutoffs))
    assert counts == [
        ("apart", 0, 20),
        (None, 0, true_rejections),
        (None, 1, false_rejections),
    ]


def test_calibration_ignores_duplicates_and_invalid_labels(spark):
    rows = [(n, random_text(30, seed=0)) for n in range(500)] + [
        (500, "###"),
        (None, "###"),
    ]
    label_rows = [(n, 1) for n in range(500)] * 2 + [
        (500, 0),
        (0, 0),
        (None, 1),
        (1, None),
    ]
    metrics_df = compute_quality_metrics(create_df(spark, rows), lit("all"))
    cutoffs_df = calibrate_cutoffs(
        metrics_df, create_df(spark, label_rows, doc_id=pa.int64(), quality=pa.int64())
    )
    actual = apply_cutoffs(metrics_df, cutoffs_df).collect()
    assert len(actual) == len(rows) and not any(row.failed_rules for row in actual)


def test_empty_input_returns_no_rows(spark):
    metrics_df, labels_df = labelled_corpus(spark, [])
    assert (
        apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels_df)).collect()
        == []
    )
