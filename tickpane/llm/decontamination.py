"""Detect benchmark contamination in documents, including edited copies of benchmark items.

Case, punctuation and whitespace differences are ignored. An item has leaked if its edit distance to a
passage is within a fraction of its length. Document windows are hashed with the CGK embedding
(``kernels.cgk``), and each collision is verified exactly, so there are no false positives. Hashing
is repeated until a simulation on the benchmark itself reaches the target recall.

The corpus is scanned without a shuffle. Tasks hold one size-limited benchmark block at a time.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length, pmod, xxhash64

from tickpane.llm.kernels.cgk import Repetition, encode_symbols, window_starts
from tickpane.llm.kernels.edit_distance import find_best_match
from tickpane.llm.support.arrays import run_bounds
from tickpane.llm.support.batches import map_chunks, make_text_udf
from tickpane.llm.support.plain_text import NormalizedTextBatch, Reduction
from tickpane.llm.support.staging import Staging, persist_to_scratch

_CHUNK_BYTES = 2**17
_WINDOWS_PER_BATCH = 2**15
_TRIALS_PER_SIZE = 400
_TRIAL_CHARS_PER_SIZE = 400_000
_LEAK_SCHEMA = "doc_id long, item_id long, edits long, start long, end long"


@dataclass(frozen=True)
class LeakSearchSettings:
    """Match threshold and search parameters for leak detection.

    ``target_recall`` applies to passages with the maximum allowed edits at random positions; recall
    is higher with fewer edits, and exact matches are always found. If ``max_repetitions`` is too low
    to reach it, as for items of one short word, a warning reports the achieved recall. Fewer
    ``sampled_steps`` per hash key require fewer repetitions but cause more false collisions.
    ``block_bytes`` is the approximate limit on benchmark text searched for in one corpus scan.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.95
    sampled_steps: int = 24
    max_repetitions: int = 32
    block_bytes: int = 2**21
    seed: int = 0


class ItemIndex:
    """Hash index over a block of benchmark items, with repetitions added to reach the target recall."""

    def __init__(self, texts: pa.Array, settings: LeakSearchSettings):
        self._reduce = Reduction.unicode()
        self._items = self._reduce(texts)
        self._patterns = self._items.texts()
        self._lengths = np.array([len(pattern) for pattern in self._patterns], np.int64)
        self._allowed = (self._lengths * settings.max_edit_share + 1e-9).astype(
            np.int64
        )
        self.repetitions: list[Repetition] = []
        self.recall = self._repeat(settings)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return the best match of each item in each text as (text, item, edits, start, end) rows."""
        normalized = self._reduce(texts)
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item_idx, low, high in self._candidates(
            normalized, self.repetitions
        ).tolist():
            passage = normalized.string[low:high]
            if match := find_best_match(
                self._patterns[item_idx], passage, self._allowed[item_idx]
            ):
                edits, start, end = match
                hit = edits, *normalized.source_span(low + start, low + end)
                best_matches[text_idx, item_idx] = min(
                    hit, best_matches.get((text_idx, item_idx), hit)
                )
        return np.array(
            [pair + hit for pair, hit in best_matches.items()], np.int64
        ).reshape(-1, 5)

    def are_clean(self, texts: pa.Array) -> pa.Array:
        """Return a boolean mask that is true for texts with no benchmark match."""
        return pa.array(
            np.bincount(self.matches(texts)[:, 0], minlength=len(texts)) == 0
        )

    def _candidates(
        self, normalized: NormalizedTextBatch, repetitions: list[Repetition]
    ) -> np.ndarray:
        """Return merged item-sized windows around hash collisions as (text, item, start, end) rows."""
        symbols = encode_symbols(normalized)
        starts = window_starts(normalized)
        batches = np.array_split(starts, len(starts) // _WINDOWS_PER_BATCH + 1)
        text_pos, item_pos = np.hstack(
            [
                repetition.collisions(symbols, batch)
                for batch in batches
                for repetition in repetitions
            ]
        )
        text_idx = normalized.text_at(text_pos)
        item_idx = self._items.text_at(item_pos)
        aligned_start = text_pos - (item_pos - self._items.bounds[item_idx])
        order = np.lexsort((aligned_start, item_idx, text_idx))
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        aligned_start = aligned_start[order]
        low = np.maximum(
            aligned_start - self._allowed[item_idx], normalized.bounds[text_idx]
        )
        high = np.minimum(
            aligned_start + (self._lengths + self._allowed)[item_idx],
            normalized.bounds[text_idx + 1] - 1,
        )
        runs = run_bounds(text_idx, item_idx, np.cumsum(low > np.roll(high, 1)))
        first, last = runs[:-1], runs[1:] - 1
        return np.stack(
            [text_idx[first], item_idx[first], low[first], high[last]], axis=1
        )

    def _repeat(self, settings: LeakSearchSettings) -> float:
        """Add repetitions, up to the limit, until every length bucket reaches the target recall."""
        rng = np.random.default_rng(settings.seed)
        buckets = list(self._trial_items(rng))
        sampled_items = np.concatenate([np.zeros(0, np.int64), *buckets])
        edited_texts = [
            _apply_random_edits(self._patterns[i], self._allowed[i], rng)
            for i in sampled_items
        ]
        trials = self._reduce(pa.array(edited_texts, pa.string()))
        detected = np.zeros(len(sampled_items), bool)
        detected_by_bucket = np.split(
            detected, np.cumsum([len(bucket) for bucket in buckets])
        )[:-1]
        while len(self.repetitions) < settings.max_repetitions:
            self.repetitions.append(
                Repetition(self._items, settings.sampled_steps, rng)
            )
            trial_idx, item_idx, _, _ = self._candidates(
                trials, self.repetitions[-1:]
            ).T
            detected[trial_idx[item_idx == sampled_items[trial_idx]]] = True
            recall = min(
                map(_success_rate_lower_bound, detected_by_bucket), default=1.0
            )
            if recall >= settings.target_recall:
                return recall
        warnings.warn(
            f"edited items of some size reach only a recall of {recall:.2f}: {settings}"
        )
        return recall

    def _trial_items(self, rng: np.random.Generator) -> Iterator[np.ndarray]:
        """Yield a random sample of item indices from each power-of-two length bucket."""
        buckets = np.frexp(self._lengths)[1]
        for bucket in np.unique(buckets[self._lengths > 0]).tolist():
            n_trials = min(_TRIALS_PER_SIZE, (_TRIAL_CHARS_PER_SIZE >> bucket) + 1)
            yield rng.choice(np.flatnonzero(buckets == bucket), n_trials)


def _success_rate_lower_bound(successes: np.ndarray) -> float:
    """Return the success rate minus two standard errors."""
    return successes.mean() - 2 * successes.std() / len(successes) ** 0.5


def _apply_random_edits(pattern: str, n_edits: int, rng: np.random.Generator) -> str:
    """Apply random deletions, substitutions and insertions, drawing characters from the pattern."""
    characters = list(pattern)
    positions = rng.permutation(len(pattern))[:n_edits]
    source_positions, edit_types = rng.integers(
        [[len(pattern)], [3]], size=(2, n_edits)
    )
    for pos, source_pos, edit_type in zip(positions, source_positions, edit_types):
        characters[pos] = ("", pattern[source_pos], pattern[source_pos] + pattern[pos])[
            edit_type
        ]
    return "".join(characters)


def find_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    Columns are ``doc_id``, ``item_id``, ``edits``, and the best passage's ``start`` and ``end`` as
    zero-based character offsets; ties resolve to the earliest passage. Texts of any length are
    searched in full. Null texts and texts without words never match, in either input. Duplicate rows
    produce duplicate results, null ids are preserved, empty inputs produce no rows, and other columns
    are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    leak_dfs = (
        persist_to_scratch(
            map_chunks(
                docs, partial(_find_leaks_in_batch, *block), _LEAK_SCHEMA, _CHUNK_BYTES
            )
        )
        for block in _build_block_indexes(benchmark_df, settings)
    )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a match, leaving the rest unchanged."""
    staging = Staging(docs.sparkSession)
    clean_df = None
    for index, _ in _build_block_indexes(benchmark_df, settings):
        if clean_df is not None:
            # Materialize between blocks so that no task holds more than one block's index.
            previous_df, docs = docs, staging.table(clean_df)
            staging.discard(previous_df)
        clean_df = docs.filter(
            make_text_udf(index.are_clean, pa.bool_(), _CHUNK_BYTES)("text")
        )
    return clean_df


def _build_block_indexes(
    benchmark_df: DataFrame, settings: LeakSearchSettings
) -> Iterator[tuple[ItemIndex, pa.Array]]:
    """Yield the index and item ids for each benchmark block. Always yields at least one block."""
    items_df = benchmark_df.select(col("item_id").cast("long"), "text").filter(
        length("text") > 0
    )
    n_blocks = (
        items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // settings.block_bytes + 1
    for block_id in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        )
        item_ids, texts = block_df.toArrow().sort_by("text").columns
        yield ItemIndex(texts.combine_chunks(), settings), item_ids.combine_chunks()


def _find_leaks_in_batch(
    index: ItemIndex, item_ids: pa.Array, docs: pa.RecordBatch
) -> pa.RecordBatch:
    doc_idx, item_idx, edits, start, end = index.matches(docs["text"]).T
    id_columns = {
        "doc_id": docs["doc_id"].take(doc_idx),
        "item_id": item_ids.take(item_idx),
    }
    return pa.record_batch(id_columns | {"edits": edits, "start": start, "end": end})
