"""Apply vectorized functions to a text column in chunks of a fixed target size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tickpane.llm.support.arrays import split_by_weight

CHUNK_BYTES = 2**20
MAX_CHUNK_ROWS = 2**14


def text_chunk_slices(texts: pa.Array, portion_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``portion_bytes`` bytes and at most ``MAX_CHUNK_ROWS`` rows."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return split_by_weight(
        sizes.clip(portion_bytes // MAX_CHUNK_ROWS + 1), portion_bytes
    )


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Chunk rows by ``text`` size and apply ``transform``, which may return any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], portion_bytes):
                yield transform(batch[chunk])

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    portion_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first argument must be the text."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for chunk in text_chunk_slices(arguments[0], portion_bytes):
                yield func(*(argument[chunk] for argument in arguments)).cast(
                    return_type
                )

    # Mark as nondeterministic to stop the optimizer evaluating it in both filter and projection.
    return arrow_udf(process_batches, from_arrow_type(return_type)).asNondeterministic()
