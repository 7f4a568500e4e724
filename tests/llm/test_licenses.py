"""Tests for the license scanner. Misspellings in the notices are intentional."""

import random

import pyarrow as pa
import pytest

from tests.llm.brute_force import substring_distance
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tickpane.llm.licenses import NOTICES, LicenseNotice, NoticeScanner, scan_licenses


def matches(*texts, notices=NOTICES):
    return NoticeScanner(notices)(pa.array(texts)).field("matches").to_pylist()


def test_match_offsets_refer_to_original_text():
    text = "Déjà vu 🙂 -- UNDER the  M.I.T licence; under the\nMIT Lisence. (CC-BY-NC)"
    actual = [
        (
            match["label"],
            text[match["start"] : match["end"]],
            match["word"],
            match["edits"],
        )
        for match in matches(text)[0]
    ]
    assert actual == [
        ("mit", "under the\nMIT Lisence", 9, 2),
        ("cc-by-nc", "CC-BY-NC", 13, 0),
    ]


def test_exact_matches_respect_word_and_document_boundaries():
    texts = (
        "cc by nc cc by nc",
        "acc by nc",
        "cc by",
        "nc",
        "thunder the mit license",
        "cc by ncé",
    )
    assert [[m["edits"] for m in doc_matches] for doc_matches in matches(*texts)] == [
        [0, 0],
        [],
        [],
        [],
        [1],
        [],
    ]


def test_seed_search_finds_all_matches_within_edit_limit():
    phrase = "released into the public domain"
    rng = random.Random(0)
    texts = []
    for _ in range(300):
        chars = list(phrase)
        for position in rng.sample(range(len(phrase)), rng.randint(0, 3)):
            chars[position] = rng.choice(["", "q", "q" + chars[position]])
        texts.append(f"xx {''.join(chars)} xx")
    for text, doc_matches in zip(texts, matches(*texts)):
        assert len(doc_matches) == 1, text
        assert doc_matches[0]["edits"] == substring_distance(
            f" {phrase} ", " ".join(text.split())
        )


def test_each_notice_matches_only_its_own_license():
    for notice, doc_matches in zip(
        NOTICES, matches(*(notice.phrase for notice in NOTICES))
    ):
        assert {match["label"] for match in doc_matches} == {notice.label}


def test_rejects_notice_that_would_match_any_text():
    with pytest.raises(ValueError, match="any text"):
        NoticeScanner([LicenseNotice("short", "ab", 2)])


def test_handles_edge_cases_and_notice_at_end_of_long_document(spark):
    rows = [
        *edge_case_documents(),
        (20, f"{random_text(60_000, seed=0)} All rights reserved"),
    ]
    scanned_df = scan_licenses(with_conflicting_columns(create_df(spark, rows)))
    actual = sorted_tuples(scanned_df.select("doc_id", "n_words", "matches.word"))
    assert (
        len(actual) == len(rows)
        and actual.count((8, 80, [])) == 2
        and (None, 0, []) in actual
    )
    assert [row for row in actual if row[2]] == [(20, 60_003, [60_000])]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [])).collect() == []
