"""Build word shingle sets and count the shingles that are exclusive to each document.

Only ASCII letters are lowercased. A text shorter than the shingle width yields a single shingle
of all its words, and a text with no words yields none. Shingles are represented as 64-bit hashes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickpane.llm.support.arrays import (
    sizes_to_bounds,
    hash_rows,
    segment_ids,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from tickpane.llm.support.batches import MAX_CHUNK_ROWS, map_chunks
from tickpane.llm.support.exchange import (
    PARCEL_SCHEMA,
    SHUFFLE_TEXT_BYTES,
    Columns,
    Exchange,
    reduce_buckets,
)
from tickpane.llm.support.staging import Staging, hint_shuffle_hash, variant
from tickpane.llm.support.words import Words, estimate_word_count

_BUCKET_SHINGLES = 2**21
_ROW_BITS = (MAX_CHUNK_ROWS - 1).bit_length()
_SHINGLE_SET_SCHEMA = (
    "doc_id long, variant int, size long, digest binary, shingles array<long>"
)


def build_shingle_sets(
    docs: DataFrame, width: int, least_shared: Callable[[int], int], staging: Staging
) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``size``, ``digest`` and ``shingles`` for each row.

    ``digest`` and ``shingles`` are null if the set is empty or is known to share fewer than
    ``least_shared(size)`` shingles with other documents. This prunes most of a corpus.
    """
    docs = docs.select(col("doc_id").cast("long"), variant(), "text")
    # Exclusive counts are aggregated by doc_id, so they are only valid for rows with a unique id.
    id_counts = docs.groupBy(coalesce("doc_id", lit(0)).alias("doc_id")).count()
    exclusive_counts = _count_exclusive_shingles(docs, width).join(
        id_counts.filter("count = 1"), "doc_id", "left_semi"
    )
    docs_with_counts = docs.join(
        hint_shuffle_hash(staging.table(exclusive_counts)), "doc_id", "left"
    )
    return staging.table(
        map_chunks(
            docs_with_counts,
            partial(_build_sets_batch, width, least_shared),
            _SHINGLE_SET_SCHEMA,
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, including duplicates, and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    starts = sizes_to_bounds(words.counts + padding)[:-1]
    return window_hashes(hashes, width)[concat_ranges(starts, counts)], counts


def _count_exclusive_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Count shingles exclusive to each id as ``n_own``. Hash collisions can only undercount."""
    exchange = Exchange.sized(estimate_word_count(docs), _BUCKET_SHINGLES)

    def emit_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Deduplicate before the shuffle so that each shingle is emitted once per batch.
        shingles, counts = _hash_shingles(batch["text"], width)
        entries = np.sort(
            shingles >> _ROW_BITS << _ROW_BITS | segment_ids(counts).view(np.uint64)
        )
        runs = run_bounds(entries >> _ROW_BITS)
        first = entries[runs[:-1]]
        last = entries[runs[1:] - 1]
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()[first % MAX_CHUNK_ROWS]
        hashes = first >> _ROW_BITS << _ROW_BITS
        fingerprints = (first >> _ROW_BITS).astype(np.uint32)
        return exchange.send(hashes, [fingerprints, doc_ids, first == last])

    def emit_partial_counts(_: int, columns: Columns) -> pa.RecordBatch:
        fingerprints, doc_ids, exclusive_in_batch = columns
        entries = np.sort(
            np.uint64(fingerprints) << 32 | np.arange(len(doc_ids), dtype=np.uint64)
        )
        runs = run_bounds(entries >> 32)
        singletons = entries[runs[:-1][np.diff(runs) == 1]].astype(np.uint32)
        unique_ids, counts = np.unique(
            doc_ids[singletons[exclusive_in_batch[singletons] > 0]], return_counts=True
        )
        return exchange.send(hash_rows([unique_ids]), [unique_ids, counts])

    def sum_counts(_: int, columns: Columns) -> pa.RecordBatch:
        doc_ids, counts = columns
        unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return pa.record_batch({"doc_id": unique_ids.astype(np.int64), "n_own": totals})

    shingles = map_chunks(
        docs.select("doc_id", "text"), emit_shingles, PARCEL_SCHEMA, SHUFFLE_TEXT_BYTES
    )
    counts = reduce_buckets(exchange, shingles, emit_partial_counts, PARCEL_SCHEMA)
    return reduce_buckets(exchange, counts, sum_counts, "doc_id long, n_own long")


def _build_sets_batch(
    width: int, least_shared: Callable[[int], int], docs: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, counts = _hash_shingles(docs["text"], width)
    shingles_by_doc = np.split(shingles.view(np.int64), np.cumsum(counts))
    sizes, sets = [], []
    for hashes, n_exclusive in zip(
        shingles_by_doc, docs["n_own"].fill_null(0).to_pylist()
    ):
        hashes.sort()
        distinct = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        sizes.append(len(distinct))
        is_candidate = len(distinct) - n_exclusive >= max(
            least_shared(len(distinct)), 1
        )
        sets.append(distinct if is_candidate else None)
    digests = [
        None if shingle_set is None else xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in sets
    ]
    columns = {
        "doc_id": docs["doc_id"],
        "variant": docs["variant"],
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "shingles": pa.array(sets, pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)
