"""Exact substring deduplication across documents, using one FM-index per shard.

A *window* is a fixed number of consecutive words. It is repeated if it also occurs in a document
with a smaller id. Querying every shard with every document would take quadratic time, so each
window is routed only to the shard where it can match. Its *seed* is its minimizer (the minimum
n-gram hash), which is the same for all copies. The earliest document with that seed is the
*owner*, and the owner's shard indexes the surrounding passage. Matching statistics against that
index identify the repeated windows.

A window that does not occur in its owner may still occur in another earlier document. These
windows lie at the edges of shared passages and get a second pass seeded on the whole window.

Text that shares no seed with another document is never indexed. To handle skew, queries against a
heavily duplicated passage are spread over as many shards as needed, and the owner's passage is
replicated to each of them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tickpane.llm.kernels.fm_index import UNKNOWN, FmIndex
from tickpane.llm.support.arrays import (
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    window_hashes,
    window_minima,
)
from tickpane.llm.support.batches import map_chunks, make_text_udf
from tickpane.llm.support.staging import (
    Staging,
    hint_shuffle_hash,
    persist_to_scratch,
    document_join_condition,
    variant,
)
from tickpane.llm.support.words import Words

# A passage is a section of a document that starts at word offset ``origin``.
_PASSAGE_KEY = ["doc_id", "variant", "origin"]
_PASSAGE_KEY_SCHEMA = "doc_id long, variant int, origin long"
# Split passages at this multiple of the window size, so each shard gets many similar-sized pieces.
_WINDOWS_PER_PIECE = 5
_TRIM_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
)


def find_repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = 750_000
) -> DataFrame:
    """Return the spans of repeated windows as ``doc_id``, ``variant``, ``start`` and ``end``.

    Word offsets are zero-based and ``end`` is exclusive. Spans within a document may overlap.
    """
    passages = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        variant(),
        lit(0).cast("long").alias("origin"),
        "text",
    )
    with Staging(docs.sparkSession) as staging:
        coarse = _search(passages, window, max(window // 3, 1), shard_words, staging)
        unmatched = coarse.filter(~col("repeated")).select(*_PASSAGE_KEY, "text")
        fine = _search(unmatched, window, window, shard_words, staging)
        spans = coarse.union(fine).filter("repeated")
        return persist_to_scratch(
            spans.select("doc_id", "variant", col("origin").alias("start"), "end")
        )


def trim_repeats(
    docs: DataFrame, window: int = 50, shard_words: int = 750_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``kept_text`` per row.

    Every word in a repeated window is removed along with its trailing whitespace. Windows are
    matched against the original input, so the first copy of a passage is kept, as are repeats
    within a single document. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching. A null text has zero words and stays null.
    Texts may be any length, empty input produces no rows, and other columns are ignored.
    """
    trimmed = _trim_documents(docs.select("doc_id", "text"), window, shard_words)
    return trimmed.select("doc.doc_id", "n_words", "n_removed", "kept_text")


def drop_repeats(
    docs: DataFrame, window: int = 50, shard_words: int = 750_000
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`trim_repeats` and drop fully duplicated rows."""
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    trimmed_doc = col("doc").withField("text", col("kept_text")).alias("doc")
    return (
        _trim_documents(docs, window, shard_words)
        .filter(should_keep)
        .select(trimmed_doc)
        .select("doc.*")
    )


def _trim_documents(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    spans = find_repeated_spans(docs, window, shard_words).groupBy("doc_id", "variant")
    spans = persist_to_scratch(
        spans.agg(collect_set(struct("start", "end")).alias("spans"))
    )
    trimmed = make_text_udf(_remove_spans, _TRIM_RESULT_TYPE)(
        docs["text"], spans["spans"]
    )
    joined = docs.join(
        hint_shuffle_hash(spans), document_join_condition(docs, spans), "left"
    )
    trimmed_docs = joined.select(
        struct(docs["*"]).alias("doc"), trimmed.alias("trimmed")
    )
    kept_text = coalesce("trimmed.kept_text", "doc.text").alias("kept_text")
    return trimmed_docs.select("doc", "trimmed.n_words", "trimmed.n_removed", kept_text)


def _search(
    passages: DataFrame,
    window: int,
    seed_words: int,
    shard_words: int,
    output_staging: Staging,
) -> DataFrame:
    """Find runs of windows that share a seed with an earlier document, with a ``repeated`` flag."""
    with Staging(passages.sparkSession) as staging:
        schema = f"{_PASSAGE_KEY_SCHEMA}, seed long, first int, last int"
        seeds = staging.table(
            map_chunks(passages, partial(_seeds, window, seed_words), schema)
        )
        owners = seeds.groupBy("seed").agg(
            F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")
        )
        owners = staging.table(owners.filter("owner < latest").drop("latest"))
        runs = sort_array(collect_set(struct("first", "last", "owner"))).alias("runs")
        shared_runs = staging.table(
            seeds.join(owners, "seed").groupBy(*_PASSAGE_KEY).agg(runs)
        )
        schema = f"{_PASSAGE_KEY_SCHEMA}, owner long, n_words long, text string"
        candidates = passages.join(hint_shuffle_hash(shared_runs), _PASSAGE_KEY)
        pieces = map_chunks(candidates, partial(_build_pieces, window), schema)
        shards = _assign_shards(staging.table(pieces), shard_words, staging).groupBy(
            "shard"
        )

        def process_shard(shard: pa.Table) -> pa.Table:
            return _match_shard(shard, window)

        schema = f"{_PASSAGE_KEY_SCHEMA}, end long, repeated boolean, text string"
        return output_staging.table(shards.applyInArrow(process_shard, schema))


def _assign_shards(pieces: DataFrame, shard_words: int, staging: Staging) -> DataFrame:
    """Assign each piece a ``shard`` that co-locates it with all of its owner's indexed pieces."""
    queries = pieces.filter("doc_id != owner")
    loads = queries.groupBy("owner").agg(F.sum("n_words").alias("load"))
    # Each salted group is a fraction of a shard, so hash partitioning keeps the shards balanced.
    loads = staging.table(
        loads.select("owner", ceil(8 * col("load") / shard_words).alias("n"))
    )
    n_shards = (pieces.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1
    salt = pmod(xxhash64(*_PASSAGE_KEY), col("n"))
    all_salts = explode(sequence(lit(0), col("n") - 1))
    salted_queries = queries.join(loads, "owner").withColumn("part", salt)
    indexed = (
        pieces.filter("doc_id = owner")
        .join(loads, "owner")
        .withColumn("part", all_salts)
    )
    shard = pmod(xxhash64("owner", "part"), n_shards).alias("shard")
    return salted_queries.union(indexed).select(shard, *_PASSAGE_KEY, "owner", "text")


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word index of every window."""
    counts = np.maximum(words.counts - window + 1, 0)
    return segment_ids(counts), concat_ranges(words.bounds[:-1], counts)


def _keys(
    passages: pa.RecordBatch | pa.Table, rows: np.ndarray, offsets: np.ndarray | int
) -> dict:
    """Return the key columns of the selected rows, advancing ``origin`` by ``offsets`` words."""
    keys = {name: passages[name].to_numpy()[rows] for name in _PASSAGE_KEY}
    return keys | {"origin": keys["origin"] + offsets}


def _seeds(window: int, seed_words: int, passages: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per run of windows with the same seed, from offset ``first`` to ``last``."""
    words = Words.of(passages["text"])
    row, start = _windows(words, window)
    seed = window_minima(
        window_hashes(words.hashes(), seed_words), window - seed_words + 1
    )[start]
    runs = run_bounds(row, seed)
    row = row[runs[:-1]]
    columns = {
        "seed": seed[runs[:-1]].view(np.int64),
        "first": np.int32(start[runs[:-1]] - words.bounds[row]),
        "last": np.int32(start[runs[1:] - 1] - words.bounds[row]),
    }
    return pa.record_batch(_keys(passages, row, 0) | columns)


def _build_pieces(window: int, passages: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent ``runs`` with the same owner and split their text into bounded-size pieces."""
    words = Words.of(passages["text"])
    row = passages["runs"].value_parent_indices().to_numpy()
    first, last, owner = (
        field.to_numpy() for field in passages["runs"].flatten().flatten()
    )
    merged_bounds = run_bounds(row, owner, np.cumsum(first != np.roll(last, 1) + 1))
    first_run = merged_bounds[:-1]
    last_run = merged_bounds[1:] - 1
    stride = _WINDOWS_PER_PIECE * window
    counts = (last[last_run] - first[first_run]) // stride + 1
    first_run = np.repeat(first_run, counts)
    last_run = np.repeat(last_run, counts)
    start = first[first_run] + stride * concat_ranges(0, counts)
    end = np.minimum(start + stride - 1, last[last_run]) + window
    base_offsets = words.bounds[row[first_run]]
    text = words.passages(base_offsets + start, base_offsets + end - 1)
    columns = {"owner": owner[first_run], "n_words": end - start, "text": text}
    return pa.record_batch(_keys(passages, row[first_run], start) | columns)


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index the owners' pieces and split the rest into runs of repeated or unmatched windows."""
    is_owner = pc.equal(shard["doc_id"], shard["owner"])
    indexed = shard.filter(is_owner)
    queries = shard.filter(pc.invert(is_owner))
    words = Words.of(indexed["text"].combine_chunks())
    encoded = words.strings().dictionary_encode()
    index = FmIndex(encoded.indices.to_numpy(), words.bounds)
    groups = index.prefix_groups(window)
    min_doc_ids = np.minimum.reduceat(
        indexed["doc_id"].to_numpy()[index.sequence_of], groups[:-1]
    )
    min_doc_ids = np.repeat(min_doc_ids, np.diff(groups))

    words = Words.of(queries["text"].combine_chunks())
    symbols = (
        pc.index_in(words.strings(), encoded.dictionary).fill_null(UNKNOWN).to_numpy()
    )
    lengths, matches = index.matching_statistics(symbols, words.bounds)
    row, start = _windows(words, window)
    is_later = queries["doc_id"].to_numpy()[row] > min_doc_ids[matches[start]]
    repeated = (lengths[start] >= window) & is_later

    runs = run_bounds(row, repeated)
    row = row[runs[:-1]]
    repeated = repeated[runs[:-1]]
    start, end = start[runs[:-1]], start[runs[1:] - 1] + window
    keys = _keys(queries, row, start - words.bounds[row])
    text = pc.if_else(repeated, None, words.passages(start, end - 1))
    columns = {"end": keys["origin"] + end - start, "repeated": repeated, "text": text}
    return pa.table(keys | columns)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove the spans and return word counts and the remaining text (null if unchanged)."""
    words = Words.of(texts)
    base_offsets = words.bounds[spans.value_parent_indices().to_numpy()]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    for endpoints, delta in zip(spans.flatten().flatten(), (1, -1)):
        np.add.at(coverage_deltas, base_offsets + endpoints.to_numpy(), delta)
    removed = np.flatnonzero(np.cumsum(coverage_deltas))
    row = np.searchsorted(words.bounds, removed, side="right") - 1
    # Also remove each word's trailing whitespace, up to the next word or the end of the text.
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    sizes = (
        np.minimum(next_starts, words.byte_bounds[row + 1] - 1) - words.starts[removed]
    )
    dropped_bytes = np.append(
        concat_ranges(words.starts[removed], sizes), words.byte_bounds[1:] - 1
    )
    kept_sizes = (
        np.diff(words.byte_bounds)
        - 1
        - np.bincount(row, sizes, len(texts)).astype(np.int64)
    )
    buffers = pa.py_buffer(sizes_to_bounds(kept_sizes)), pa.py_buffer(
        np.delete(words.data, dropped_bytes)
    )
    kept_texts = pa.LargeStringArray.from_buffers(len(texts), *buffers)
    n_removed = np.bincount(row, minlength=len(texts))
    columns = [words.counts, n_removed, pc.if_else(n_removed > 0, kept_texts, None)]
    return pa.StructArray.from_arrays(columns, _TRIM_RESULT_TYPE.names)
