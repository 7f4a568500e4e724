"""Round-trip tests for sequence packing: reconstruct each document's tokens from the sequences."""

from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tickpane.llm.packing import assemble_sequences, pack_pieces

END, PADDING = 2, 70_000


def assert_round_trip(docs_df, rows, vocabulary, length):
    pieces_df = pack_pieces(docs_df, vocabulary, END, length)
    sequences = sorted(assemble_sequences(pieces_df, PADDING, length).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(sequence.length == length for sequence in sequences[:-1])
    restored = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            if piece.start == 0:
                restored.append([piece.doc_id])
            assert (piece.offset, piece.start) == (offset, len(restored[-1]) - 1)
            offset += piece.length
            restored[-1] += token_ids[piece.offset : offset]
        assert token_ids[offset:] == [PADDING] * (length - offset)
    encode = Tokenizer.from_file(vocabulary).encode
    expected = [
        (doc_id, *encode(text or "", add_special_tokens=False).ids, END)
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, restored)) == Counter(expected)


@pytest.mark.parametrize("length", [1, 64])
def test_each_token_is_packed_exactly_once_across_batches(
    spark, many_tasks, word_vocabulary, length
):
    rows = [(doc_id, random_text(doc_id % 9, doc_id)) for doc_id in range(100)]
    assert_round_trip(create_df(spark, rows), rows, word_vocabulary, length)


def test_edge_case_documents_round_trip(spark, word_vocabulary):
    rows = edge_case_documents()
    assert_round_trip(
        with_conflicting_columns(create_df(spark, rows)), rows, word_vocabulary, 4096
    )


def test_offsets_are_correct_after_task_retries(spark, many_tasks, word_vocabulary):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of the executor")

    rows = [(doc_id, random_text(20, doc_id)) for doc_id in range(100)]
    docs_df = create_df(spark, rows)
    assert_round_trip(
        docs_df.mapInArrow(fail_once, docs_df.schema), rows, word_vocabulary, 256
    )


def test_empty_input_returns_no_sequences(spark, word_vocabulary):
    assert_round_trip(create_df(spark, []), [], word_vocabulary, 4096)
