"""Test the queries and pipeline on the sample corpus against SQL, Python or held-out data."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpora import ascii_lower, random_text, words
from tests.rows import write_table
from tickpane.llm import queries, statements
from tickpane.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS


@pytest.fixture(scope="module")
def documents(medium_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(DOCUMENTS.path(medium_dir)).to_pylist()
    }


def is_held_out(doc_id: int, folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == 1


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
        (queries.repeated_passage_removal, statements.REPEATED_PASSAGE_REMOVAL),
        (queries.license_report, statements.UNEDITED_LICENSE_NOTICES),
    ],
    ids=["near duplicates", "repeated passages", "licences"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(DOCUMENTS.path(medium_dir)).create_view("documents")
        expected = conn.sql(statement)
        assert_rows_equal(
            query(spark, medium_dir).select(*expected.columns), expected.fetchall()
        )


def test_detects_all_verbatim_leaks_with_few_extra_matches(
    spark, medium_dir, documents
):
    items = pq.read_table(BENCHMARK.path(medium_dir)).to_pylist()
    verbatim_leaks = {
        (doc_id, item["item_id"])
        for doc_id, doc in documents.items()
        for item in items
        if item["text"] in doc["text"]
    }
    detected_leaks = {
        row[:2] for row in queries.benchmark_leaks(spark, medium_dir).collect()
    }
    assert verbatim_leaks <= detected_leaks and len(detected_leaks) < 1.2 * len(
        verbatim_leaks
    )


def test_language_detection_accuracy_on_held_out_documents(
    spark, medium_dir, documents
):
    rows = queries.document_languages(spark, medium_dir).collect()
    assert {row[:2] for row in rows} == {
        (doc_id, is_held_out(doc_id, 3)) for doc_id in documents
    }
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_packed_piece_checksums_match_token_ids(spark, small_dir, word_vocabulary):
    encode = Tokenizer.from_file(word_vocabulary).encode
    docs = pq.read_table(DOCUMENTS.path(small_dir)).to_pylist()
    token_ids_by_doc = {
        doc["doc_id"]: np.array([*encode(doc["text"]).ids, 2], "<u4") for doc in docs
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (
            piece.doc_tokens == len(token_ids) and piece.offset + piece.length <= 4096
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )


def test_sentences_cover_document_and_token_counts_sum_to_total(
    spark, medium_dir, documents
):
    for row in queries.sentence_token_counts(spark, medium_dir).collect():
        assert row.sections[-1].end == len(documents[row.doc_id]["text"])
        assert sum(section.tokens for section in row.sections) == row.n_tokens


def test_calibrated_cutoffs_reject_low_quality_documents_missed_by_fixed_rules(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = predictions_df.join(LABELS.read(spark, data_dir), "doc_id")
    by_label = labelled_df.selectExpr("quality", "int(kept)").groupBy("quality")
    pass_rates = dict(by_label.avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_trigram_model_outperforms_unigram_on_held_out_text(
    spark, medium_dir, documents
):
    tokens = {
        doc_id: [*words(ascii_lower(doc["text"])), " end"]
        for doc_id, doc in documents.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if not is_held_out(doc_id, 5)
        for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.document_perplexities(spark, medium_dir).collect()
    for row in rows:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            is_held_out(row.doc_id, 5),
            len(frequencies),
            np.count_nonzero(frequencies),
            total,
        )
        smoothed_probs = (
            (count + 0.5) / (total + 0.5 * (len(counts) + 1)) for count in frequencies
        )
        assert row.base_score == pytest.approx(
            sum(map(math.log10, smoothed_probs)), rel=1e-12
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_conversations_are_reconstructed_from_trees(spark, medium_dir):
    turns_df = CONVERSATIONS.read(spark, medium_dir)
    expected = {}
    for row in sorted(turns_df.collect()):
        turn_count, transcript, target_text = expected.get(row.conv_id, (0, "", ""))
        assistant_text = row.text if row.role == "assistant" else ""
        expected[row.conv_id] = (
            turn_count + 1,
            f"{transcript}{row.role}\n{row.text}\n",
            target_text + assistant_text,
        )

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert_rows_equal(
        queries.chat_digests(turns_df).drop("formatted_chars", "n_tokens"),
        [
            (conv_id, n, digest(text), len(target), digest(target))
            for conv_id, (n, text, target) in expected.items()
        ],
    )


def test_pipeline_applies_every_stage(spark, tmp_path, word_vocabulary):
    original = random_text(300, seed=1)
    unique_text = random_text(200, seed=2)
    leak = random_text(30, seed=3)
    passage = " ".join(original.split()[100:160])
    texts = [
        original,
        "1 2 3",
        None,
        f"{original} more",
        f"{unique_text} {passage}",
        f"It says {leak}.",
    ]
    rows = [
        (doc_id, text, "xx", "made-up", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    write_table(DOCUMENTS, [*rows, rows[0]], tmp_path / "documents.parquet")
    write_table(BENCHMARK, [(0, leak)], tmp_path / "benchmark.parquet")
    encode = Tokenizer.from_file(word_vocabulary).encode
    expected_docs = [(0, original), (4, unique_text)]
    expected = [
        (doc_id, np.array([*encode(text).ids, 2], "<u4").tobytes())
        for doc_id, text in expected_docs
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        write_table(table, [], tmp_path / f"{table.name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
