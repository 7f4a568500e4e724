"""Build small test inputs. All markets, amounts and assets except BTC and USD are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickpane.sources.tables import TOPIC_RECORDS, TRADE_HISTORY, SourceTable

# 2024-03-10 00:00 UTC, the day daylight saving time starts in New York (02:00 skips to 03:00).
T0 = 1_710_028_800
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULT_MESSAGE = {"TYPE": "0", "M": "Alpha", "FSYM": "BTC", "TSYM": "USD", "F": "2"}
_DEFAULT_ARCHIVE_ROW = {
    "msg_type": "0",
    "market": "Alpha",
    "fsym": "BTC",
    "tsym": "USD",
    "flags": "2",
    "ts": T0,
    "qty": 1.0,
    "price": 100.0,
    "total": 100.0,
    "rts": T0,
}


def at(seconds: float) -> datetime:
    """Return the UTC datetime ``seconds`` after ``T0``."""
    return datetime(1970, 1, 1) + timedelta(seconds=T0) + timedelta(seconds=seconds)


def buy(**fields: object) -> str:
    """Return a BTC-USD buy as JSON. ``fields`` adds or overrides keys; ``ABSENT`` omits a key."""
    message = {
        key: value
        for key, value in (_DEFAULT_MESSAGE | fields).items()
        if value is not ABSENT
    }
    return json.dumps(message, separators=(",", ":"))


def _to_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_table(
    table: SourceTable, rows: Iterable[dict | Sequence], path: Path
) -> None:
    """Write rows of a source table to one Parquet file."""
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def make_history_rows(rows: Iterable[dict]) -> list[dict]:
    """Build archived BTC-USD buys from per-row column overrides, with row IDs starting at 0."""
    return [
        _DEFAULT_ARCHIVE_ROW | {"row_id": row_id} | row
        for row_id, row in enumerate(rows)
    ]


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a trade history DataFrame using :func:`make_history_rows`."""
    return create_df(spark, TRADE_HISTORY.schema, make_history_rows(rows))


def make_record_rows(
    arrivals: Iterable[tuple[float, str | None]], first_id: int = 0
) -> list[tuple]:
    """Build partition 0 records from ``(seconds after T0, payload)``, using IDs as offsets."""
    indexed_arrivals = enumerate(arrivals, first_id)
    return [
        (record_id, 0, record_id, at(seconds), payload)
        for record_id, (seconds, payload) in indexed_arrivals
    ]


def records(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of topic records that all arrive at ``T0``, with IDs starting at 0."""
    return create_df(
        spark,
        TOPIC_RECORDS.schema,
        make_record_rows((0, payload) for payload in payloads),
    )


class LandingFolder:
    """Landing directory for a source table, streamed as one micro-batch per file."""

    def __init__(
        self, spark: SparkSession, path: Path, table: SourceTable = TOPIC_RECORDS
    ):
        path.mkdir(parents=True)
        self.path = path
        self._spark = spark
        self._table = table
        self._files = 0
        self._rows = 0

    def land(self, rows: Sequence[dict | Sequence]) -> None:
        """Write rows to a new file with a later modification time than all previous files."""
        file = self.path / f"{self._files}.parquet"
        write_table(self._table, rows, file)
        os.utime(file, (T0 + self._files, T0 + self._files))
        self._files += 1
        self._rows += len(rows)

    def arrive(self, *arrivals: tuple[float, str | None]) -> None:
        """Write a file of topic records from ``(seconds after T0, payload)`` pairs."""
        self.land(make_record_rows(arrivals, self._rows))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all files in the directory."""
        return self._table.stream(self._spark, str(self.path), files_per_batch=1)
