"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

Tokens are ASCII-lowercased words plus one end-of-text token per document. No pruning is applied.

Spark counts the highest-order n-grams in one shuffle, then derives each lower order from the one
above with one more shuffle. Counts are pre-aggregated per batch and partitioned by the hash of the
full n-gram, so no word or context becomes a hot key. Each bucket is stored as sorted hash arrays
that ``perplexity`` tasks memory-map, so workers on the same machine share one copy.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickpane.llm.support.arrays import (
    hash_rows,
    downcast_unsigned,
    concat_ranges,
    run_bounds,
)
from tickpane.llm.support.batches import map_chunks
from tickpane.llm.support.exchange import (
    PARCEL_SCHEMA,
    SHUFFLE_TEXT_BYTES,
    Columns,
    Exchange,
    reduce_buckets,
)
from tickpane.llm.support.hash_arrays import HashArrays
from tickpane.llm.support.staging import Staging
from tickpane.llm.support.words import Words, estimate_word_count
from tickpane.storage import Folder, scratch_folder

_END_HASH = 0
# Reserved ids for out-of-vocabulary words and start-of-text padding; vocabulary ids follow.
_UNSEEN, _BEGIN, _FIRST_WORD = range(3)
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BYTES_PER_GRAM = 7
# Shuffle staged parcels in multiple passes to avoid keeping two full copies on disk.
_WAVES = 2
_METADATA_FILE = "model.json"

# Values per n-gram: its count (for lower orders, the number of distinct preceding words), then its
# context statistics: the sum of its successors' counts and how many of those are 1, 2 and 3+.
GRAM_VALUES = 5
# Tally per bucket: the sum of counts, the number of nonzero counts, and counts-of-counts for 1-4.
_TALLY_SIZE = 6
_TALLY_SCHEMA = f"{PARCEL_SCHEMA}, tally array<long>"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

Lookup = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A persisted n-gram model. ``tallies`` holds the vocabulary tally, then one per order."""

    folder: str
    shard_bits: int
    tallies: list[list[int]]

    @property
    def order(self) -> int:
        """Maximum n-gram length."""
        return len(self.tallies) - 1

    @property
    def train_tokens(self) -> int:
        """Number of tokens in the training data."""
        return self.tallies[0][0]

    @property
    def gram_bytes(self) -> int:
        """Estimated size in bytes of the n-grams of order 2 and higher."""
        return _BYTES_PER_GRAM * sum(tally[1] for tally in self.tallies[2:])

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+ at the given n-gram length."""
        n1, n2, n3, n4 = self.tallies[length][2:]
        if n1 and n2 and n3:
            ratios = np.array([2 * n2 / n1, 3 * n3 / n2, 4 * n4 / n3])
            estimates = [1, 2, 3] - n1 / (n1 + 2 * n2) * ratios
            if (estimates > 0).all():
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])

    @cached_property
    def _tables(self) -> list[HashArrays]:
        return _tables(self.folder, self.shard_bits, self.order)

    def lookup(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Look up n-gram hashes in their shards and return one column of values per n-gram."""
        return self._tables[length].lookup(hashes)

    def needed_grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the lengths and hashes of the texts' distinct n-grams of order 2 and higher."""
        token_ids, _ = _word_ids(self._tables[0], texts, self.order)
        lengths = range(2, self.order + 1)
        hashes = [
            pc.unique(_gram_hashes(token_ids, length)).to_numpy() for length in lengths
        ]
        return np.repeat(lengths, [len(group) for group in hashes]), np.concatenate(
            hashes
        )

    def score_batch(
        self, docs: pa.RecordBatch, lookup: Lookup | None = None
    ) -> pa.RecordBatch:
        """Score a batch of documents. A custom ``lookup`` must cover :meth:`needed_grams`."""
        hashes, bounds = _hash_tokens(docs["text"])
        (counts, ids), word_indices = _look_up_words(self._tables[0], hashes)
        total_tokens, vocab_size = self.tallies[0][:2]
        unigram_log_probs = np.log10(
            (counts + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
        )
        per_token = {
            "n_known": np.int64(counts > 0)[word_indices],
            "unigram_score": unigram_log_probs[word_indices],
            "score": np.log10(
                self._probabilities(ids, word_indices, bounds, lookup or self.lookup)
            ),
        }
        sums = {
            name: np.add.reduceat(values, bounds[:-1])
            for name, values in per_token.items()
        }
        return pa.record_batch(
            {"doc_id": docs["doc_id"], "n_tokens": np.diff(bounds), **sums}
        )

    def _probabilities(
        self,
        ids: np.ndarray,
        word_indices: np.ndarray,
        bounds: np.ndarray,
        lookup: Lookup,
    ) -> np.ndarray:
        """Return probabilities for ``ids[word_indices]``, interpolating up from a uniform base."""
        ids = np.append(ids, _BEGIN)
        word_indices, positions = _pad_tokens(
            word_indices, bounds, self.order, len(ids) - 1
        )
        token_ids = ids[word_indices]
        probability = np.full(len(positions), 1 / (self.tallies[0][1] + 1))
        total, n_types, n1, n2 = self.tallies[1][:4]
        context_stats = np.array([total, n1, n2, n_types - n1 - n2])
        for length in range(1, self.order + 1):
            if length == 1:
                values = self.lookup(1, hash_rows([ids])).take(word_indices, axis=1)
            else:
                values = lookup(length, _gram_hashes(token_ids, length))
            discounts = self.discounts(length)
            counts = values[0, positions]
            mass = counts - discounts.take(counts, mode="clip")
            mass += discounts[1:] @ context_stats[1:] * probability
            np.divide(
                mass, context_stats[0], out=probability, where=context_stats[0] > 0
            )
            context_stats = values[1:].take(positions - 1, axis=1)
        return probability


def train_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    bucket_grams: int = 2**19,
) -> NgramModel:
    """Count all n-grams in ``docs`` and write the model to a new folder shared by the executors.

    Null text is treated as empty, and rows are not deduplicated. A model trained on empty input
    assigns probability 1 to every token. If ``folder`` is omitted, the model is written to scratch
    storage that lasts until the process exits.
    """
    spark = docs.sparkSession
    docs = docs.select("text")
    model_folder = Folder(spark, folder or scratch_folder(spark))
    if model_folder.names("*"):
        raise FileExistsError(f"{model_folder.path} is not empty")
    exchange = Exchange.sized(estimate_word_count(docs), bucket_grams)
    vocabulary, *tables = _tables(model_folder.uri(), exchange.bits, order)

    with Staging(spark) as staging:
        parcels = map_chunks(
            docs, partial(_send_words, exchange), PARCEL_SCHEMA, SHUFFLE_TEXT_BYTES
        )
        reducer = partial(_store_words, vocabulary)
        staged_dfs = [
            staging.table(reduce_buckets(exchange, parcels, reducer, _TALLY_SCHEMA))
        ]
        tallies = [_sum_tallies(staged_dfs[0])]
        mapper = partial(_send_grams, exchange, vocabulary, order)
        waves = [map_chunks(docs, mapper, PARCEL_SCHEMA, SHUFFLE_TEXT_BYTES)]
        for length in range(order, 0, -1):
            reducer, previous_dfs = (
                partial(_store_grams, exchange, tables[length - 1], length),
                staged_dfs,
            )
            staged_dfs = [
                staging.table(reduce_buckets(exchange, wave, reducer, _TALLY_SCHEMA))
                for wave in waves
            ]
            staging.discard(*previous_dfs)
            combined_df = reduce(DataFrame.union, staged_dfs)
            tallies.insert(1, _sum_tallies(combined_df))
            waves = [
                combined_df.filter(col("bucket") % _WAVES == wave)
                for wave in range(_WAVES)
            ]
    metadata = {"shard_bits": exchange.bits, "tallies": tallies}
    model_folder.publish_text(_METADATA_FILE, json.dumps(metadata))
    return NgramModel(model_folder.uri(), **metadata)


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by :func:`train_model`."""
    model_folder = Folder(spark, folder)
    return NgramModel(
        model_folder.uri(), **json.loads(model_folder.read_text(_METADATA_FILE))
    )


def _tables(folder: str, shard_bits: int, order: int) -> list[HashArrays]:
    """Return the vocabulary table (word counts and ids), then one n-gram table per order."""
    gram_tables = [
        HashArrays(
            f"{folder}/{length}-grams", shard_bits, GRAM_VALUES if length < order else 1
        )
        for length in range(1, order + 1)
    ]
    return [
        HashArrays(f"{folder}/words", shard_bits, 2, whole_hashes=True),
        *gram_tables,
    ]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the boundary offsets of the texts."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    return hashes, words.bounds + np.arange(len(words.bounds))


def _look_up_words(
    vocabulary: HashArrays, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary values of the distinct words and each token's index into them."""
    encoded = pa.array(hashes).dictionary_encode()
    return vocabulary.lookup(encoded.dictionary.to_numpy()), encoded.indices.to_numpy()


def _pad_tokens(
    tokens: np.ndarray, bounds: np.ndarray, order: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text by ``order - 1``; return the result and the non-padding positions."""
    starts = bounds[:-1] + (order - 1) * np.arange(1, len(bounds))
    padded = np.insert(tokens, bounds[:-1].repeat(order - 1), pad_value)
    return padded, concat_ranges(starts, np.diff(bounds))


def _word_ids(
    vocabulary: HashArrays, texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = _hash_tokens(texts)
    (_, ids), word_indices = _look_up_words(vocabulary, hashes)
    return _pad_tokens(downcast_unsigned(ids)[word_indices], bounds, order, _BEGIN)


def _gram_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram ending at each position."""
    return hash_rows(np.roll(ids, lag) for lag in reversed(range(length)))


def _summed(words: Columns, values: Columns) -> tuple[np.ndarray, Columns, Columns]:
    """Group by n-gram and return the hashes, words and summed values, sorted by hash."""
    hashes = hash_rows(words)
    sort_indices = np.argsort(hashes)
    starts = run_bounds(hashes[sort_indices])[:-1]
    sums = [
        downcast_unsigned(np.add.reduceat(column[sort_indices], starts, dtype=np.int64))
        for column in values
    ]
    first_indices = sort_indices[starts]
    return hashes[first_indices], [column[first_indices] for column in words], sums


def _send_sums(exchange: Exchange, words: Columns, values: Columns) -> pa.RecordBatch:
    """Pre-aggregate n-grams for the shuffle, sorting them into runs that compress well."""
    hashes, words, sums = _summed(words, values)
    sort_indices = np.argsort(np.int64(sums[0] > 0) << 62 | np.int64(words[0]))
    return exchange.send(
        hashes[sort_indices], [column[sort_indices] for column in (*words, *sums)]
    )


def _send_words(exchange: Exchange, docs: pa.RecordBatch) -> pa.RecordBatch:
    hashes, counts = np.unique(_hash_tokens(docs["text"])[0], return_counts=True)
    return exchange.send(hashes, [hashes, counts])


def _store_words(
    vocabulary: HashArrays, bucket: int, columns: Columns
) -> pa.RecordBatch:
    hashes, word_indices = np.unique(columns[0].astype(np.uint64), return_inverse=True)
    counts = np.bincount(word_indices, columns[1]).astype(np.int64)
    # Assign small ids to frequent words so that the n-gram shuffles compress well.
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    ids = _FIRST_WORD + (ranks << vocabulary.shard_bits) + bucket
    vocabulary.write_shard(bucket, hashes, [counts, ids])
    return _with_tally(counts)


def _send_grams(
    exchange: Exchange, vocabulary: HashArrays, order: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, positions = _word_ids(vocabulary, docs["text"], order)
    words = [token_ids[positions - lag] for lag in reversed(range(order))]
    return _send_sums(exchange, words, [np.ones(len(positions), np.uint8)])


def _store_grams(
    exchange: Exchange, table: HashArrays, length: int, bucket: int, columns: Columns
) -> pa.RecordBatch:
    """Write a bucket of n-grams and emit their contributions to suffix and context counts."""
    hashes, words, values = _summed(columns[:length], columns[length:])
    table.write_shard(bucket, hashes, values)
    counts = values[0]
    if length == 1:
        return _with_tally(counts)
    zeros = np.zeros(len(counts), bool)
    suffix_values = [~zeros, zeros, zeros, zeros, zeros]
    context_values = [zeros, counts, counts == 1, counts == 2, counts > 2]
    # N-grams that end in padding are only contexts, and have no count of their own.
    is_observed = np.tile(counts > 0, 2)

    def concat_observed(suffixes: Columns, contexts: Columns) -> Columns:
        return [np.concatenate(pair)[is_observed] for pair in zip(suffixes, contexts)]

    parcels = _send_sums(
        exchange,
        concat_observed(words[1:], words[:-1]),
        concat_observed(suffix_values, context_values),
    )
    return _with_tally(counts, parcels)


def _with_tally(
    counts: np.ndarray, parcels: pa.RecordBatch | None = None
) -> pa.RecordBatch:
    """Build a ``_TALLY_SCHEMA`` batch from any parcels plus one tally row for ``counts``."""
    tally = [
        counts.sum(),
        np.count_nonzero(counts),
        *((counts == n).sum() for n in range(1, 5)),
    ]
    rows = [
        *(parcels.to_pylist() if parcels else []),
        {"tally": [int(value) for value in tally]},
    ]
    schema = {
        "bucket": pa.int64(),
        "parcel": pa.binary(),
        "tally": pa.list_(pa.int64()),
    }
    return pa.RecordBatch.from_pylist(rows, pa.schema(schema))


def _sum_tallies(tally_df: DataFrame) -> list[int]:
    sums = tally_df.agg(
        *(F.sum(col("tally")[index]) for index in range(_TALLY_SIZE))
    ).first()
    return [value or 0 for value in sums]
