"""Count document tokens and attribute them to fields or sections.

Encoding sections separately gives counts that do not sum to the document total, because tokens
can span section boundaries. Instead, each document is encoded once, token character spans are
joined with section spans, and a configurable policy allocates tokens that cross a boundary.
"""

from enum import StrEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    split,
    struct,
    transform,
)

from tickpane.llm.support.arrays import sizes_to_bounds, segment_ids, concat_ranges
from tickpane.llm.support.batches import make_text_udf
from tickpane.llm.support.vocabularies import BytePairTokenizer
from tickpane.llm.support.words import to_utf8_buffers


class CrossingPolicy(StrEnum):
    """How to attribute a token that spans multiple sections."""

    FIRST = "first"  # the section containing its first character
    LAST = "last"  # the section containing its last character
    MAJORITY = "majority"  # the section with the largest character overlap; ties go to the first
    PROPORTIONAL = (
        "proportional"  # split across sections in proportion to character overlap
    )


_SECTION_TYPE = pa.struct(
    {
        "name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "tokens": pa.float64(),
    }
)
_COUNTS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "unattributed": pa.float64(),
        "sections": pa.list_(_SECTION_TYPE),
    }
)


def split_sections(text: Column, pattern: str, name: str) -> Column:
    """Split text into sections on a zero-width pattern, such as ``(?<=\\n)`` for lines."""
    return transform(split(text, pattern), lambda part: _section_struct(name, part))


def concat_fields(
    fields: dict[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate named fields into (text, sections). Separators belong to the preceding field."""
    *leading, last = (coalesce(field, lit("")) for field in fields.values())
    parts = [*(concat(field, lit(separator)) for field in leading), last]
    return concat(*parts), array(*map(_section_struct, fields, parts))


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    text: Column,
    sections: Column,
    crossing: CrossingPolicy = CrossingPolicy.MAJORITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_crossing``, ``unattributed`` and ``sections`` per row.

    ``sections`` is an array of (``name``, ``n_chars``) structs, contiguous from the start of the
    text. Each output section has ``start`` and ``end`` character offsets and a ``tokens`` count.
    Tokens after the last section are ``unattributed``, so the counts sum to ``n_tokens``.

    Null texts and null arrays are treated as empty, null or negative lengths are treated as 0, and
    sections are clipped to the end of the text. Texts are never truncated. Rows are processed
    independently of each other and of their ids, empty input gives empty output, and other columns
    are ignored.
    """
    count_udf = make_text_udf(
        partial(_count_section_tokens, BytePairTokenizer(ranks_path), crossing.value),
        _COUNTS_TYPE,
    )
    return docs.select("doc_id", count_udf(text, sections).alias("counts")).select(
        "doc_id", "counts.*"
    )


def _section_struct(name: str, part: Column) -> Column:
    return struct(lit(name).alias("name"), length(part).alias("n_chars"))


def _count_section_tokens(
    tokenizer: BytePairTokenizer, crossing: str, texts: pa.Array, sections: pa.ListArray
) -> pa.StructArray:
    """Count tokens per section, working in character offsets into the concatenated texts."""
    ids = [tokenizer.encode(text or "") for text in texts.to_pylist()]
    n_tokens = np.array([len(text_ids) for text_ids in ids])
    data, byte_bounds = to_utf8_buffers(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    # A token that covers part of a multi-byte character spans that whole character.
    token_bounds = sizes_to_bounds(tokenizer.byte_lengths[np.concatenate(ids)])
    starts = to_char_offsets(token_bounds[:-1] + 1) - 1
    ends = to_char_offsets(token_bounds[1:])

    text_bounds = to_char_offsets(byte_bounds)
    list_offsets = sizes_to_bounds(sections.value_lengths().fill_null(0).to_numpy())
    text_idx = segment_ids(np.diff(list_offsets))
    names, n_chars = sections.flatten().flatten()
    cum_chars = sizes_to_bounds(n_chars.fill_null(0).to_numpy().clip(min=0))
    section_ends = (
        text_bounds[text_idx] + cum_chars[1:] - cum_chars[list_offsets[text_idx]]
    )
    section_ends = np.minimum(section_ends, text_bounds[text_idx + 1])
    # Add a tail interval after each text's last section so that the intervals are contiguous.
    edges = np.append(0, np.insert(section_ends, list_offsets[1:], text_bounds[1:]))
    section_idx = np.arange(len(text_idx)) + text_idx
    tail_idx = list_offsets[1:] + np.arange(len(texts))

    token_counts, crossing_idx = _allocate_tokens(starts, ends, edges, crossing)
    spans = (
        edges[section_idx] - text_bounds[text_idx],
        edges[section_idx + 1] - text_bounds[text_idx],
    )
    section_counts = pa.StructArray.from_arrays(
        [names, *spans, token_counts[section_idx]], _SECTION_TYPE.names
    )
    n_crossing = np.diff(np.searchsorted(crossing_idx, sizes_to_bounds(n_tokens)))
    columns = [
        n_tokens,
        n_crossing,
        token_counts[tail_idx],
        pa.ListArray.from_arrays(list_offsets, section_counts),
    ]
    return pa.StructArray.from_arrays(columns, _COUNTS_TYPE.names)


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, crossing: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per interval and the indices of tokens that cross an edge."""
    first_interval = np.searchsorted(edges, starts, side="right") - 1
    is_contained = ends <= edges[first_interval + 1]
    token_counts = np.bincount(
        first_interval[is_contained], minlength=len(edges) - 1
    ).astype(float)

    crossing_idx = np.flatnonzero(~is_contained)
    n_spanned = (
        np.searchsorted(edges, ends[crossing_idx]) - first_interval[crossing_idx]
    )
    token_idx = np.repeat(crossing_idx, n_spanned)
    interval_idx = concat_ranges(first_interval[crossing_idx], n_spanned)
    low = edges[interval_idx]
    high = edges[interval_idx + 1]
    overlap = np.minimum(ends[token_idx], high) - np.maximum(starts[token_idx], low)
    if crossing == CrossingPolicy.PROPORTIONAL:
        np.add.at(
            token_counts, interval_idx, overlap / (ends[token_idx] - starts[token_idx])
        )
    else:
        sort_keys = {
            CrossingPolicy.FIRST: interval_idx,
            CrossingPolicy.LAST: -interval_idx,
            CrossingPolicy.MAJORITY: -overlap,
        }
        selected_idx = np.lexsort((sort_keys[crossing], token_idx))[
            sizes_to_bounds(n_spanned)[:-1]
        ]
        np.add.at(token_counts, interval_idx[selected_idx], 1)
    return token_counts, crossing_idx
