"""Test token attribution against hand-computed examples and a reference tokenizer's offsets."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, col, expr, lit, struct, transform, when
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    sorted_tuples,
    with_conflicting_columns,
)
from tickpane.llm.support.vocabularies import vocabulary_path
from tickpane.llm.token_counts import (
    CrossingPolicy,
    count_tokens,
    split_sections,
    concat_fields,
)


def sections(*lengths):
    lengths = lit(list(lengths)).cast("array<int>")
    return transform(
        lengths, lambda n: struct(lit("part").alias("name"), n.alias("n_chars"))
    )


@pytest.mark.parametrize(
    ("crossing", "expected"),
    [
        (CrossingPolicy.FIRST, [2, 0, 0, 0]),
        (CrossingPolicy.LAST, [1, 0, 0, 1]),
        (CrossingPolicy.MAJORITY, [1, 0, 1, 0]),
        (CrossingPolicy.PROPORTIONAL, [1 + 1 / 6, 0, 3 / 6, 2 / 6]),
    ],
)
def test_crossing_policy_attributes_token_spanning_three_sections(
    spark, byte_vocabulary, crossing, expected
):
    # The tokens are "hello" and " world".
    docs_df = create_df(spark, [(1, "hello world")])
    row = count_tokens(
        docs_df, byte_vocabulary, docs_df.text, sections(6, 0, 3, 2), crossing
    ).first()
    assert (row.n_tokens, row.n_crossing, row.unattributed) == (2, 1, 0)
    assert [section.tokens for section in row.sections] == pytest.approx(expected)


def test_fields_are_concatenated_before_encoding(spark, byte_vocabulary):
    fields = {"title": lit("hello"), "note": lit(None), "body": col("text")}
    docs_df = create_df(spark, [(1, "big world")])
    row = count_tokens(docs_df, byte_vocabulary, *concat_fields(fields)).first()
    assert sorted_tuples(row.sections) == [
        ("body", 7, 16, 2),
        ("note", 6, 7, 1),
        ("title", 0, 6, 2),
    ]


def test_invalid_sections_leave_remaining_tokens_unattributed(spark, byte_vocabulary):
    docs_df = create_df(
        spark, [(1, "one two three"), (2, "one two three"), (3, "one two three")]
    )
    sections_col = when(docs_df.doc_id == 1, sections(None, -4, 7)).when(
        docs_df.doc_id == 2, sections(99, 5)
    )
    counts_df = count_tokens(docs_df, byte_vocabulary, docs_df.text, sections_col)
    actual = sorted_tuples(
        counts_df.select("doc_id", "sections.end", "sections.tokens", "unattributed")
    )
    assert actual == [
        (1, [0, 0, 7], [0, 0, 2], 1),
        (2, [13, 13], [3, 0], 0),
        (3, [], [], 3),
    ]


def test_edge_case_documents_match_reference_tokenizer_offsets(spark, byte_vocabulary):
    rows, width = edge_case_documents(), 7
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        spans = reference_tokenizer.encode(text or "").offsets
        tokens_per_section = Counter(
            Counter(pos // width for pos in range(*span)).most_common(1)[0][0]
            for span in spans
        )
        section_indices = range(len(text or "") // width + 1)
        expected.append(
            (
                doc_id,
                len(spans),
                [float(tokens_per_section[i]) for i in section_indices],
            )
        )
    section_count = expr(f"int(length(coalesce(text, '')) div {width}) + 1")
    docs_df = with_conflicting_columns(create_df(spark, rows))
    fixed_width_sections = array_repeat(sections(width)[0], section_count)
    counts_df = count_tokens(
        docs_df, byte_vocabulary, docs_df.text, fixed_width_sections
    )
    assert sorted_tuples(
        counts_df.select("doc_id", "n_tokens", "sections.tokens")
    ) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark, byte_vocabulary):
    docs_df = create_df(spark, [])
    lines = split_sections(docs_df.text, r"(?<=\n)", "line")
    assert count_tokens(docs_df, byte_vocabulary, docs_df.text, lines).collect() == []
