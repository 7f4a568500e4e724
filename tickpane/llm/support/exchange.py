"""Shuffle large numbers of small integer records, such as one per word of a corpus.

Stored as a Spark row, such a record takes several times its own size. Each task therefore packs
a bucket's records into one compressed blob, a *parcel*, and Spark shuffles and groups the parcels.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tickpane.llm.support.arrays import downcast_unsigned, run_bounds
from tickpane.storage import materialize

PARCEL_SCHEMA = "bucket long, parcel binary"
# Text chunk size that yields enough records to fill the parcels of one shuffle round.
SHUFFLE_TEXT_BYTES = 4 * 2**20

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """A shuffle into ``2 ** bits`` buckets by the leading bits of a 64-bit hash.

    Fan-out per task is capped at ``2 ** bits_per_hop`` so that parcels stay large regardless of
    the bucket count. More buckets require additional shuffle rounds, as in a radix sort.
    """

    bits: int
    bits_per_hop: int = 9

    @classmethod
    def sized(cls, n_records: int, records_per_bucket: int) -> "Exchange":
        """Create the smallest exchange whose mean bucket size is at most ``records_per_bucket``."""
        return cls((max(n_records - 1, 0) // records_per_bucket).bit_length())

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each hash. The mapping preserves sort order."""
        return (hashes >> (64 - self.bits)).view(np.int64)

    def send(self, hashes: np.ndarray, columns: Columns) -> pa.RecordBatch:
        """Pack records into rows matching ``PARCEL_SCHEMA``."""
        return _pack_by_bucket(
            self.bucket_of(hashes), columns, max(self.bits - self.bits_per_hop, 0)
        )


def reduce_buckets(
    exchange: Exchange,
    parcels: DataFrame,
    reducer: Callable[[int, Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``reducer`` with the id and all records of each non-empty bucket."""

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(reducer(group["bucket"][0].as_py(), unpack(group["parcel"])))

    return (
        delivered(exchange, parcels)
        .groupBy("bucket")
        .applyInArrow(reduce_group, schema)
    )


def delivered(exchange: Exchange, parcels: DataFrame) -> DataFrame:
    """Reshuffle the records until every parcel is keyed by its final bucket."""
    bits_per_hop = exchange.bits_per_hop
    for pending_bits in range(exchange.bits - bits_per_hop, 0, -bits_per_hop):
        parcels = _reshuffle(parcels, pending_bits, max(pending_bits - bits_per_hop, 0))
    return parcels


def unpack(parcels: pa.ChunkedArray) -> Columns:
    """Decode parcels from :func:`delivered` into columns, keeping their downcast dtypes."""
    return _decode_parcels(parcels)[1:]


def _reshuffle(
    parcels: DataFrame, pending_bits: int, next_pending_bits: int
) -> DataFrame:
    """Merge parcels in bucket-sized groups and repartition them by the next hash bits."""

    def repack_group(group: pa.Table) -> pa.Table:
        low_bits, *columns = _decode_parcels(group["parcel"])
        buckets = low_bits.astype(np.int64) | (
            group["bucket"][0].as_py() << pending_bits
        )
        return pa.table(_pack_by_bucket(buckets, columns, next_pending_bits))

    # Materialize before salting, because a retried task may pack its records differently.
    salted = materialize(parcels).withColumn(
        "lane", pmod(xxhash64("parcel"), 2**pending_bits)
    )
    return salted.groupBy("bucket", "lane").applyInArrow(repack_group, PARCEL_SCHEMA)


def _pack_by_bucket(
    buckets: np.ndarray, columns: Columns, pending_bits: int
) -> pa.RecordBatch:
    """Pack one parcel per bucket id prefix, storing the low ``pending_bits`` in the payload."""
    prefixes = downcast_unsigned(buckets >> pending_bits)
    columns = [
        downcast_unsigned(column)
        for column in (buckets & (2**pending_bits - 1), *columns)
    ]
    if (prefixes[1:] < prefixes[:-1]).any():
        order = np.argsort(prefixes, kind="stable")
        prefixes, columns = prefixes[order], [column[order] for column in columns]
    header = " ".join(column.dtype.str for column in columns).encode() + b"\n"
    planes = [plane for column in columns for plane in _byte_planes(column)]
    compressor = zstandard.ZstdCompressor(level=1)
    bounds = run_bounds(prefixes)
    parcels = []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        stream = compressor.compressobj(len(planes) * (end - start))
        # Flush a block per byte plane so that each plane is entropy-coded separately.
        blocks = [
            stream.compress(plane[start:end])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        parcels.append(b"".join([header, *blocks, stream.flush()]))
    prefixes = prefixes[bounds[:-1]].astype(np.int64)
    return pa.record_batch(
        {"bucket": prefixes, "parcel": pa.array(parcels, pa.binary())}
    )


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Transpose a column into byte planes, where plane ``i`` holds byte ``i`` of every value."""
    return (
        np.ascontiguousarray(column)
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T.copy()
    )


def _decode_parcels(parcels: pa.ChunkedArray) -> Columns:
    """Decode and concatenate parcels, returning the pending bits and then the data columns."""
    decompressor = zstandard.ZstdDecompressor()
    decoded = []
    for parcel in parcels:
        header, _, body = parcel.as_py().partition(b"\n")
        dtypes = [np.dtype(name) for name in header.decode().split()]
        offsets = np.cumsum([dtype.itemsize for dtype in dtypes])
        planes = np.frombuffer(decompressor.decompress(body), np.uint8).reshape(
            offsets[-1], -1
        )
        parts = zip(np.split(planes, offsets[:-1]), dtypes)
        decoded.append(
            [np.stack(part, axis=1).view(dtype).ravel() for part, dtype in parts]
        )
    return [_concat_arrays(parts) for parts in zip(*decoded)]


def _concat_arrays(arrays: Columns) -> np.ndarray:
    # NumPy would otherwise promote a mix of int64 and uint64 to float64.
    has_signed = any(array.dtype.kind == "i" for array in arrays)
    return np.concatenate(arrays, dtype=np.int64 if has_signed else None)
