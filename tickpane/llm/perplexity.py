"""Score documents with a persisted n-gram model.

If the model fits on one machine, every task memory-maps it and no shuffle is needed. Larger models
use a distributed lookup: each block of documents sends its distinct n-grams to the shards that hold
them, each task maps only the shard it serves, and the results are shuffled back to the blocks. Both
strategies produce the same scores.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from tickpane.llm.language_model import GRAM_VALUES, SCORE_SCHEMA, NgramModel
from tickpane.llm.support.batches import map_chunks
from tickpane.llm.support.exchange import (
    PARCEL_SCHEMA,
    Columns,
    Exchange,
    delivered,
    reduce_buckets,
    unpack,
)
from tickpane.llm.support.words import estimate_word_count

_CHUNK_BYTES = 2 * 2**20


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    max_mapped_bytes: int = 64 * 2**30,
    block_words: int = 2**19,
) -> DataFrame:
    """Compute the log10 probability (``score``) and ``perplexity`` of each row's full text.

    The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``unigram_score``, a unigram baseline with add-0.5 smoothing. ``max_mapped_bytes`` is the
    largest model size, excluding the vocabulary, that one machine can memory-map.

    Null or empty text is scored as just the end-of-text token, and text length is not limited. All
    out-of-vocabulary words map to one unknown token. Rows are scored independently of each other
    and of their ids. Empty input returns no rows, and other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    if model.gram_bytes <= max_mapped_bytes:
        scores_df = map_chunks(docs, model.score_batch, SCORE_SCHEMA, _CHUNK_BYTES)
    else:
        scores_df = _score_by_distributed_lookup(
            docs, model, Exchange.sized(estimate_word_count(docs), block_words)
        )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def _score_by_distributed_lookup(
    docs: DataFrame, model: NgramModel, block_exchange: Exchange
) -> DataFrame:
    shard_exchange = Exchange(model.shard_bits)

    def build_requests(block: pa.Table) -> pa.Table:
        lengths, hashes = model.needed_grams(block["text"].combine_chunks())
        block_ids = np.full(len(hashes), block["bucket"][0].as_py())
        return pa.table(shard_exchange.send(hashes, [block_ids, lengths, hashes]))

    def serve_requests(_: int, requests: Columns) -> pa.RecordBatch:
        block_ids, lengths, hashes = (column.astype(np.uint64) for column in requests)
        values = np.zeros((GRAM_VALUES, len(hashes)), np.int64)
        for length in np.unique(lengths):
            gram_values = model.lookup(length, hashes[lengths == length])
            values[: len(gram_values), lengths == length] = gram_values
        is_known = values.any(axis=0)
        answers = [lengths[is_known], hashes[is_known], *values[:, is_known]]
        return block_exchange.send(
            block_ids[is_known] << (64 - block_exchange.bits), answers
        )

    def score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        empty_answers = np.zeros((2 + GRAM_VALUES, 0), np.int64)
        lookup = partial(
            _look_up, unpack(answers["parcel"]) if len(answers) else empty_answers
        )
        return pa.table(
            model.score_batch(block.combine_chunks().to_batches()[0], lookup)
        )

    block_id = pmod(xxhash64("doc_id", "text"), 2**block_exchange.bits)
    docs_by_block = docs.withColumn("bucket", block_id).groupBy("bucket")
    answers_df = reduce_buckets(
        shard_exchange,
        docs_by_block.applyInArrow(build_requests, PARCEL_SCHEMA),
        serve_requests,
        PARCEL_SCHEMA,
    )
    answers_by_block = delivered(block_exchange, answers_df).groupBy("bucket")
    return docs_by_block.cogroup(answers_by_block).applyInArrow(
        score_block, SCORE_SCHEMA
    )


def _look_up(answers: Columns, length: int, hashes: np.ndarray) -> np.ndarray:
    """Look up n-grams like :meth:`NgramModel.lookup`, using the results returned to a block."""
    known_hashes, *values = (column[answers[0] == length] for column in answers[1:])
    indices = pc.index_in(hashes, pa.array(known_hashes.astype(np.uint64))).fill_null(
        len(known_hashes)
    )
    return np.pad(np.stack(values, dtype=np.int64), [(0, 0), (0, 1)])[
        :, indices.to_numpy()
    ]
