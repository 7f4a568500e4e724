"""Read-only integer lookup tables keyed by 64-bit hash, stored as memory-mapped sorted arrays.

A table has one shard file per hash range, written by the task that reduced that range. Each file
holds four NumPy arrays: a slot directory indexed by the next hash bits, the sorted keys, a
dictionary code for each key, and the dictionary of distinct value rows.
"""

import io
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles

from tickpane.llm.support.arrays import (
    sizes_to_bounds,
    hash_rows,
    downcast_unsigned,
    run_bounds,
)

_KEYS_PER_SLOT = 16
_ALIGNMENT = 64


@dataclass(frozen=True)
class HashArrays:
    """A lookup table sharded over ``2 ** shard_bits`` files, with ``width`` values per hash.

    Unless ``whole_hashes`` is set, a key stores only the 32 bits after the shard and slot bits,
    which gives a false positive rate of about one in 300 million.
    """

    folder: str
    shard_bits: int
    width: int
    whole_hashes: bool = False
    _mapped: dict = field(default_factory=dict, init=False, compare=False, repr=False)

    def write_shard(
        self, shard: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write one shard from its sorted hashes and their values. The write is idempotent."""
        slot_bits = (len(hashes) // _KEYS_PER_SLOT).bit_length()
        slots, keys = self._address(hashes, slot_bits)
        codes = pa.array(hash_rows(values)).dictionary_encode().indices.to_numpy()
        row_by_code = np.zeros(codes.max() + 1, np.int64)
        row_by_code[codes] = np.arange(len(codes))
        rows = np.stack([column[row_by_code] for column in values], dtype=np.int64)
        directory = sizes_to_bounds(np.bincount(slots, minlength=2**slot_bits))
        content = io.BytesIO()
        for array in (
            downcast_unsigned(directory),
            keys,
            downcast_unsigned(codes),
            downcast_unsigned(rows),
        ):
            np.save(content, array)
            content.write(bytes(-content.tell() % _ALIGNMENT))
        filesystem, path = _resolve(self._path(shard))
        filesystem.create_dir(os.path.dirname(path))
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content.getbuffer())
        filesystem.move(temp_path, path)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a ``(width, len(hashes))`` array of values, with zeros for missing hashes."""
        shards = downcast_unsigned(hashes >> (64 - self.shard_bits))
        order = np.argsort(shards, kind="stable")
        bounds = run_bounds(shards[order]).tolist()
        results = [np.zeros((self.width, 1), np.int64)]
        offset = 1
        result_indices = np.zeros(len(hashes), np.int64)
        for start, end in zip(bounds, bounds[1:]):
            query_indices = order[start:end]
            if arrays := self._shard(int(shards[query_indices[0]])):
                directory, keys, codes, values = arrays
                found, positions = self._search(directory, keys, hashes[query_indices])
                result_indices[query_indices[found]] = np.arange(
                    offset, offset + len(positions)
                )
                results.append(values.take(codes.take(positions), axis=1))
                offset += len(positions)
        return np.hstack(results, dtype=np.int64).take(result_indices, axis=1)

    def _address(
        self, hashes: np.ndarray, slot_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the directory slot and key of each hash. The pairs sort in hash order."""
        suffixes = hashes << self.shard_bits
        keys = (
            hashes
            if self.whole_hashes
            else (suffixes << slot_bits >> 32).astype(np.uint32)
        )
        return (suffixes >> (64 - slot_bits)).view(np.int64), keys

    def _search(
        self, directory: np.ndarray, keys: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each hash within its slot and return a match mask and match positions."""
        slots, query_keys = self._address(hashes, (len(directory) - 1).bit_length() - 1)
        position = directory.take(slots).astype(np.int64)
        end = directory.take(slots + 1)
        span = end - position
        for _ in range(int(span.max()).bit_length()):
            half = span >> 1
            position += half * (keys.take(position + half, mode="clip") <= query_keys)
            span -= half
        found = (position < end) & (keys.take(position, mode="clip") == query_keys)
        return found, position[found]

    def _path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.arrays"

    def _shard(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            path = _resolve_local_path(self._path(shard))
            self._mapped[shard] = _mmap_arrays(path) if path else []
        return self._mapped[shard]


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _resolve_local_path(uri: str) -> str | None:
    """Return a local path to memory-map (None if missing), caching remote files on the executor."""
    filesystem, path = _resolve(uri)
    info = filesystem.get_file_info(path)
    if not info.is_file:
        return None
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_key = xxhash.xxh3_128_hexdigest(f"{uri} {info.mtime_ns}".encode())
    cache_path = os.path.join(SparkFiles.getRootDirectory(), cache_key)
    if not os.path.exists(cache_path):
        temp_path = os.path.abspath(f"{cache_path}.{uuid.uuid4().hex}")
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, cache_path)
    return cache_path


def _mmap_arrays(path: str) -> list[np.ndarray]:
    arrays = []
    with pa.memory_map(path) as file:
        while file.tell() < file.size():
            np.lib.format.read_magic(file)
            shape, _, dtype = np.lib.format.read_array_header_1_0(file)
            content = file.read_buffer(int(np.prod(shape)) * dtype.itemsize)
            arrays.append(np.frombuffer(content, dtype).reshape(shape))
            file.seek(-file.tell() % _ALIGNMENT, io.SEEK_CUR)
    return arrays
