"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenizes each partition and assigns zero-based token offsets within it. Prefix sums
of the partition totals convert these to global offsets, and the second pass splits the token stream
at multiples of the sequence length. Tokens are not shuffled until sequences are assembled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from tickpane.llm.support.batches import text_chunk_slices
from tickpane.llm.support.staging import persist_to_scratch
from tickpane.llm.support.vocabularies import BatchEncoder

_ID_BYTES = 4
_CHUNK_BYTES = 6 * 2**20
_TOKENIZED_SCHEMA = (
    "doc_id long, part long, offset_in_part long, doc_tokens long, ids binary"
)


def pack_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and return one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``. Output columns: ``doc_id``,
    ``start`` (token offset in the document), ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (token offset in the sequence). Only the last
    sequence can be shorter than ``sequence_length``.

    Null or empty text is encoded as just ``eos_id``, and long texts span multiple sequences. Every
    row is packed, including duplicates and rows with a null id. Empty input returns no rows, and
    other columns are ignored. Document order within input partitions is preserved.
    """
    tokenized_df = persist_to_scratch(
        _tokenize(docs, BatchEncoder(tokenizer_path), eos_id)
    )
    # One row per partition, so this is small enough for an unpartitioned window and a broadcast.
    totals_df = tokenized_df.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    with_offsets_df = tokenized_df.join(
        broadcast(totals_df.select("part", partition_offset.alias("earlier"))), "part"
    )

    doc_start = col("earlier") + col("offset_in_part")
    doc_end = doc_start + col("doc_tokens")
    sequence_starts = sequence(
        doc_start - doc_start % sequence_length, doc_end - 1, lit(sequence_length)
    )
    piece_start = greatest(doc_start, col("edge"))
    length = least(doc_end, col("edge") + sequence_length) - piece_start
    return with_offsets_df.withColumn("edge", explode(sequence_starts)).select(
        "doc_id",
        (piece_start - doc_start).alias("start"),
        length.alias("length"),
        substring(
            "ids", _ID_BYTES * (piece_start - doc_start) + 1, _ID_BYTES * length
        ).alias("ids"),
        "doc_tokens",
        expr(f"edge div {sequence_length}").alias("sequence_id"),
        (piece_start - col("edge")).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, unpadded ``length`` and ``pieces``."""
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        rpad(ids, _ID_BYTES * sequence_length, padding).alias("ids"),
        "length",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize(docs: DataFrame, encode: BatchEncoder, eos_id: int) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, bounds = encode(batch["text"][chunk_slice])
                ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
                bounds = bounds + np.arange(len(bounds))
                buffers = [
                    None,
                    pa.py_buffer(np.int32(_ID_BYTES * bounds)),
                    pa.py_buffer(ids),
                ]
                columns = {
                    "doc_id": batch["doc_id"][chunk_slice],
                    "part": np.full(len(bounds) - 1, partition_id),
                    "offset_in_part": token_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
                }
                yield pa.record_batch(columns)
                token_offset += len(ids)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _TOKENIZED_SCHEMA
    )
