"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction

import pytest

from tests.llm.brute_force import jaccard_components
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
    replace_random_words,
)
from tickpane.llm import jaccard
from tickpane.llm.jaccard import Similarity, drop_near_duplicates, jaccard_join


def near_duplicate_documents() -> list[tuple[int, str]]:
    """Generate a large near-duplicate cluster, a chain, shared boilerplate and very short texts."""
    base_text = random_text(100, seed=10)
    chain_words = random_text(400, seed=11).split()
    boilerplate = random_text(50, seed=12)
    texts = [replace_random_words(base_text, seed % 5, seed) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    texts += [f"{boilerplate} {random_text(seed % 14, seed)}" for seed in range(20, 60)]
    texts += [
        random_text(8, seed, letters="a").replace("aaa", "") for seed in range(60)
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(4, Fraction(85, 100)),
        Similarity(2, Fraction(1, 2), tile_entries=1024),
    ],
)
def test_components_and_neighbor_counts_match_brute_force(spark, similarity):
    rows = near_duplicate_documents()
    expected = jaccard_components(rows, similarity.shingle_words, similarity.threshold)
    assert sorted_tuples(
        jaccard_join(create_df(spark, rows), similarity)
    ) == sorted_tuples(expected)


def test_highly_similar_documents_are_linked_without_tile_comparisons(
    spark, monkeypatch
):
    route_counts = []
    original_multiply = jaccard._multiply

    def count_routes(rows, routes, similarity):
        route_counts.append(routes.count())
        return original_multiply(rows, routes, similarity)

    monkeypatch.setattr(jaccard, "_multiply", count_routes)
    texts = [
        replace_random_words(random_text(400, seed=0), 1, seed % 150)
        for seed in range(200)
    ]
    components_df = jaccard_join(
        create_df(spark, list(enumerate(texts))), Similarity(tile_entries=4000)
    )
    assert sorted_tuples(components_df) == sorted_tuples(
        [(doc_id, 396, 0, 199) for doc_id in range(200)]
    )
    assert sum(route_counts) < 3 * 150


def test_handles_edge_case_documents_and_similarity_at_threshold(spark):
    tokens = random_text(24, seed=20).split()
    boundary_rows = [
        (20, " ".join(tokens)),
        (21, " ".join(tokens[4:])),
        (22, " ".join(tokens[:-5])),
    ]
    rows = edge_case_documents() + boundary_rows
    actual = sorted_tuples(
        jaccard_join(with_conflicting_columns(create_df(spark, rows)))
    )
    assert actual == sorted_tuples(jaccard_components(rows, 5, Fraction(4, 5)))
    assert {(21, 16, 20, 1), (22, 15, 22, 0), (6, 1, 5, 1), (2, 0, 2, 0)} <= set(actual)


def test_keeps_one_unchanged_row_per_cluster_across_tiles(spark):
    rows = [
        (doc_id + 100, text) for doc_id, text in near_duplicate_documents()
    ] + edge_case_documents()
    components = jaccard_components(rows, 5, Fraction(4, 5))
    expected = {
        row
        for row, (doc_id, _, component, _) in zip(rows, components)
        if doc_id == component
    }
    docs = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs, Similarity(tile_entries=1024))
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted_tuples(
        list(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_df(spark, [])).collect() == []


def test_float_threshold_is_treated_as_exact_decimal():
    assert Similarity(threshold=0.8).least_overlap(20) == 16


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=Fraction(0))
