"""The product of two blocks of a sparse binary matrix, which counts the columns that rows share."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickpane.llm.support.arrays import sizes_to_bounds, split_by_weight, concat_ranges

_STRIP_ROWS = 512
_DENSE_COLUMNS = 1024
_PAIRS_PER_BATCH = 2**20
# Approximate cost of one entry pair in the sparse product, measured in cells of a dense product.
_DENSE_SPEEDUP = 256


def iter_overlap_strips(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``left @ right.T`` in strips of rows. Each input row lists its nonzero columns."""
    encoded = right.flatten().dictionary_encode()
    columns = encoded.dictionary
    postings = right.value_parent_indices().to_numpy()[
        np.argsort(encoded.indices.to_numpy())
    ]
    posting_counts = np.bincount(encoded.indices.to_numpy())
    posting_starts = sizes_to_bounds(posting_counts)
    left_columns = pc.index_in(left.flatten(), columns).fill_null(-1).to_numpy()
    left_rows = left.value_parent_indices().to_numpy()

    for row_start in range(0, len(left), _STRIP_ROWS):
        strip = slice(row_start, min(row_start + _STRIP_ROWS, len(left)))
        in_strip = (
            (left_columns >= 0) & (left_rows >= strip.start) & (left_rows < strip.stop)
        )
        row = left_rows[in_strip] - row_start
        column = left_columns[in_strip]
        overlaps = np.zeros((strip.stop - row_start, len(right)), np.int64)
        pair_counts = np.bincount(column, minlength=len(columns)) * posting_counts
        is_dense = pair_counts * _DENSE_SPEEDUP > overlaps.size

        sparse_entries = np.flatnonzero(~is_dense[column])
        for batch in split_by_weight(
            posting_counts[column[sparse_entries]], _PAIRS_PER_BATCH
        ):
            entries = sparse_entries[batch]
            counts = posting_counts[column[entries]]
            cells = np.repeat(row[entries] * len(right), counts)
            cells += postings[concat_ranges(posting_starts[column[entries]], counts)]
            overlaps += np.bincount(cells, minlength=overlaps.size).reshape(
                overlaps.shape
            )

        dense_columns = np.flatnonzero(is_dense)
        for batch_start in range(0, len(dense_columns), _DENSE_COLUMNS):
            batch_columns = dense_columns[batch_start : batch_start + _DENSE_COLUMNS]
            entries = (
                is_dense[column]
                & (column >= batch_columns[0])
                & (column <= batch_columns[-1])
            )
            left_dense = np.zeros((len(overlaps), len(batch_columns)), np.float32)
            left_dense[
                row[entries], np.searchsorted(batch_columns, column[entries])
            ] = 1
            right_dense = np.zeros((len(batch_columns), len(right)), np.float32)
            indices = np.repeat(
                np.arange(len(batch_columns)), posting_counts[batch_columns]
            )
            right_dense[
                indices,
                postings[
                    concat_ranges(
                        posting_starts[batch_columns], posting_counts[batch_columns]
                    )
                ],
            ] = 1
            overlaps += (left_dense @ right_dense).astype(np.int64)
        yield strip, overlaps


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into union-find ``roots``, which maps nodes to their set's minimum."""
    while len(src):
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
