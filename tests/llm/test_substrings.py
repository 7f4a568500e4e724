"""The removal of repeated passages against a dictionary of all windows."""

import random

import pytest

from tests.llm.brute_force import remove_repeated_words
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
    replace_random_words,
    words,
)
from tickpane.llm.substrings import drop_repeats, trim_repeats


def assert_matches_brute_force(docs_df, rows, window, **options):
    actual = [
        (*row[:3], words(row[3]))
        for row in trim_repeats(docs_df, window, **options).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(remove_repeated_words(rows, window))


@pytest.mark.parametrize("window", [2, 12])
def test_two_word_vocabulary_matches_brute_force_across_shards(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(40)]
    assert_matches_brute_force(create_df(spark, rows), rows, window, shard_words=500)


def test_near_duplicates_and_common_passage_match_brute_force(spark):
    base = random_text(700, seed=0)
    passage = random_text(60, seed=1)
    texts = [replace_random_words(base, seed % 9, seed % 13) for seed in range(30)]
    texts += [
        f"{random_text(n % 40, n % 7)} {passage} {random_text(n % 30, n % 5)}"
        for n in range(90)
    ]
    rows = [(index * 37 % 211, text) for index, text in enumerate(texts)]
    assert_matches_brute_force(create_df(spark, rows), rows, 50, shard_words=2000)


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *edge_case_documents(),
        (13, replace_random_words(random_text(40_000, seed=4), 300, seed=0)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(create_df(spark, rows)), rows, 50
    )


def test_preserves_whitespace_and_columns_and_drops_fully_duplicated_rows(spark):
    rows = [
        (1, "a b c  a b c\n"),
        (2, " x\n\na  b\tc y z "),
        (3, "a b c"),
        (4, None),
        (5, "A b c"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_repeats(docs_df, window=3)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, " x\n\ny z "),
        rows[3],
        rows[4],
    ]


def test_empty_input_returns_no_rows(spark):
    assert trim_repeats(create_df(spark, [])).collect() == []
