"""Stream the rows of a partition through Python in small batches, preserving order."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_ROWS_PER_BATCH = 64


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield each row as an Arrow scalar, without converting it to Python values."""
    for batch in batches:
        yield from batch.to_struct_array()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, kept small because individual rows may be large."""
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch_rows), schema)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``transform`` to the row iterator of each partition."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            transform(row.as_py() for row in iter_rows(batches)), schema
        )

    return df.mapInArrow(process_batches, from_arrow_schema(schema))
