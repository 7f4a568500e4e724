"""Tests for the n-gram model against the reference Kneser-Ney implementation."""

import random

import pytest

from tests.llm.brute_force import KneserNey
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    sorted_tuples,
    with_conflicting_columns,
    words,
)
from tickpane.llm.language_model import load_model, train_model
from tickpane.llm.perplexity import score_documents


def markov_text(seed: int) -> str:
    """Generate text from a first-order Markov chain over words."""
    rng, state, tokens = random.Random(seed), 0, []
    for _ in range(rng.randrange(80)):
        state = (3 * state + int(rng.paretovariate(1))) % 300
        tokens.append(f"w{state}")
    return " ".join(tokens)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_sharded_model_scores_match_reference(spark, order):
    rows = [(doc_id, markov_text(doc_id)) for doc_id in range(150)] + [
        (150, "W1 unseen w4")
    ]
    model = train_model(create_df(spark, rows[:100]), order, bucket_grams=300)
    reference_model = KneserNey([text for _, text in rows[:100]], order)
    assert model.shard_bits > 2
    assert model.discounts(order).tolist() == pytest.approx(
        reference_model.discounts[order]
    )
    scores = {
        row.doc_id: row.score
        for row in score_documents(create_df(spark, rows), model).collect()
    }
    assert scores == pytest.approx(
        {doc_id: reference_model.score(text) for doc_id, text in rows}
    )


def test_oversized_model_uses_cogroup_and_returns_same_scores(spark):
    rows = [(doc_id, markov_text(doc_id)) for doc_id in range(100)]
    model = train_model(create_df(spark, rows[:60]), bucket_grams=300)
    docs = create_df(spark, rows + edge_case_documents())
    scores_df = score_documents(docs, model, max_mapped_bytes=1000, block_words=1000)
    assert "CoGroups" in scores_df._jdf.queryExecution().executedPlan().toString()
    assert sorted_tuples(scores_df) == [
        pytest.approx(row) for row in sorted_tuples(score_documents(docs, model))
    ]


def test_reference_probabilities_sum_to_one_for_any_context():
    model = KneserNey([markov_text(seed) for seed in range(100)], 3)
    vocabulary = [word for (word,) in model.counts[1]] + ["unseen"]
    for context in [
        (model.BEGIN, model.BEGIN),
        ("w1", "w4"),
        ("unseen", "w4"),
        ("w4", "unseen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_saved_model_scores_held_out_text_above_reordered_text(spark, tmp_path):
    docs = create_df(spark, [(i, markov_text(i)) for i in range(300)])
    model_dir = str(tmp_path / "a model")
    train_model(docs, folder=model_dir)
    with pytest.raises(FileExistsError):
        train_model(docs, folder=model_dir)
    text = markov_text(1000)
    eval_df = create_df(spark, [(1, text), (2, " ".join(sorted(text.split())))])
    original, reordered = sorted(
        score_documents(eval_df, load_model(spark, model_dir)).collect()
    )
    assert original.unigram_score == pytest.approx(reordered.unigram_score)
    assert 10 * original.perplexity < reordered.perplexity


def test_handles_edge_case_documents(spark):
    rows = edge_case_documents()
    docs = with_conflicting_columns(create_df(spark, rows))
    reference_model = KneserNey([text for _, text in rows], 3)
    actual = sorted_tuples(
        score_documents(docs, train_model(docs)).select("doc_id", "n_known", "score")
    )
    expected = sorted_tuples(
        [
            (doc_id, len(words(text)) + 1, reference_model.score(text))
            for doc_id, text in rows
        ]
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_empty_model_assigns_probability_one_to_every_token(spark):
    model = train_model(create_df(spark, []))
    assert score_documents(create_df(spark, []), model).collect() == []
    assert sorted_tuples(score_documents(create_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
