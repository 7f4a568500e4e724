"""Tests for language identification, using two synthetic languages with disjoint alphabets."""

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tickpane.llm.language import fit_identifier, identify_languages, filter_by_language

LETTERS = {"front": "abcdefghé", "back": "rstuvwxyö"}


def labelled(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def training_rows():
    rows = [
        (i, random_text(40, i, LETTERS[lang]), lang)
        for lang in LETTERS
        for i in range(60)
    ]
    return (
        rows
        + [rows[0]] * 100
        + [(None, "abc", None), (1, None, "none"), (2, "1 2", "digits")]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_identifier(
        with_conflicting_columns(labelled(spark, training_rows())), steps=100
    )


def test_prediction_uses_full_text_not_just_prefix(spark, identifier):
    mixed_text = f"{random_text(3000, 1, LETTERS['front'])} {random_text(9000, 2, LETTERS['back'])}"
    rows = [(1, random_text(4, 99, LETTERS["front"]).upper()), (2, mixed_text)]
    short_prediction, mixed_prediction = sorted_tuples(
        identify_languages(create_df(spark, rows), identifier)
    )
    assert short_prediction == (1, "front", pytest.approx(1, abs=0.05))
    assert mixed_prediction == (2, "back", pytest.approx(0.75, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = edge_case_documents()
    predictions = identify_languages(
        with_conflicting_columns(create_df(spark, rows)), identifier
    ).collect()
    assert identifier.languages == ("back", "front") and len(predictions) == len(rows)
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert sorted_tuples(undetermined) == [(1, 0), (2, 0), (3, 0), (4, 0), (None, 0)]
    assert all(0.5 <= row.score <= 1 for row in predictions if row.lang_pred != "und")


def test_filter_preserves_rows_mostly_in_allowed_language(spark, identifier):
    front_text, back_text = (
        random_text(200, 1, letters) for letters in LETTERS.values()
    )
    rows = [
        (1, front_text),
        (2, back_text),
        (3, f"{front_text} {front_text} {back_text}"),
        (4, "42"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    assert (
        sorted_tuples(filter_by_language(docs, identifier)) == sorted_tuples(docs)[:3]
    )
    assert (
        sorted_tuples(filter_by_language(docs, identifier, ("front",), min_score=0.9))
        == sorted_tuples(docs)[:1]
    )


def test_sampled_training_is_independent_of_ids_and_row_order(spark):
    rows = training_rows()
    reordered_rows = [(7, text, lang) for _, text, lang in reversed(rows)]
    model, reordered_model = (
        fit_identifier(labelled(spark, data), 40, steps=5)
        for data in (rows, reordered_rows)
    )
    assert (model.network.filters == reordered_model.network.filters).all()


def test_model_without_labels_predicts_undetermined(spark):
    untrained_model = fit_identifier(labelled(spark, []))
    docs = create_df(spark, [(1, "some text")])
    assert sorted_tuples(identify_languages(docs, untrained_model)) == [(1, "und", 0)]
    assert filter_by_language(docs, untrained_model).collect() == []
    assert identify_languages(create_df(spark, []), untrained_model).collect() == []
