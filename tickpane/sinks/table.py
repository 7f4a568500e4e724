"""Mutable Parquet tables with atomic, idempotent writes.

Overwriting a Parquet folder deletes the old rows before the new ones are fully written. Instead,
each write goes to a new folder and is then committed by a version file listing the active folders::

    <table>/_versions/000000000007.json
    <table>/000000000007-<unique>/[part=<value>/]*.parquet

An interrupted write leaves the table unchanged. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickpane.operators.ranking import max_row_per_key
from tickpane.sinks.log import conform_to_schema
from tickpane.storage import Folder, write_parquet


class TableVersion(NamedTuple):
    """A table snapshot: its data folders and the job metadata committed with them."""

    number: int
    folders: list[str]
    notes: dict[str, Any]

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return {folder.partition("=")[2] for folder in self.folders}

    def folders_of(self, partitions: Iterable | None) -> list[str]:
        """Return the folders of the given partitions, or all folders if ``None``."""
        selected = (
            self.partitions() if partitions is None else set(map(str, partitions))
        )
        return [
            folder for folder in self.folders if folder.partition("=")[2] in selected
        ]


class VersionedTable:
    """A table where each write, full or per partition, commits a new numbered version.

    Streaming jobs pass their batch id as the version, which makes a replayed batch a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str = ""
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partition = {"part": col(partition_by)} if partition_by else {}
        self._data = Folder(spark, path)
        self._log = Folder(spark, f"{path}/_versions")
        self._own: set[str] = set()

    def version(self, before: int | None = None) -> TableVersion:
        """Return the latest version, earlier than ``before`` if given, or version -1 if none."""
        numbers = (
            int(name.removesuffix(".json")) for name in self._log.names("*.json")
        )
        number = max((n for n in numbers if before is None or n < before), default=-1)
        if number < 0:
            return TableVersion(number, [], {})
        return TableVersion(*json.loads(self._log.read_text(f"{number:012d}.json")))

    def read(
        self, before: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as of the version preceding ``before``."""
        return self._scan(self.version(before).folders_of(partitions))

    def append(
        self, df: DataFrame | None, version: int | None = None, **notes: Any
    ) -> None:
        """Append rows, update the metadata in ``notes``, or both."""
        self.replace(df, version, partitions=(), **notes)

    def replace(
        self,
        df: DataFrame | None,
        version: int | None = None,
        partitions: Iterable | None = None,
        check: Callable[[DataFrame], None] | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default.

        ``check`` validates the written rows and can abort the commit by raising an exception.
        """
        previous = self.version()
        number = previous.number + 1 if version is None else version
        if number <= previous.number:
            return
        new_folders = (
            [] if df is None else self._write(df, f"{number:012d}-{uuid.uuid4().hex}")
        )
        if check:
            check(self._scan(new_folders))
        retained_folders = sorted(
            set(previous.folders) - set(previous.folders_of(partitions))
        )
        current = TableVersion(
            number, retained_folders + new_folders, previous.notes | notes
        )
        self._log.publish_text(f"{number:012d}.json", json.dumps(current))
        self._own |= _referenced_paths(current) - _referenced_paths(previous)
        # Retain the previous version for in-flight readers and replayed batches.
        for stale_path in (
            self._own - _referenced_paths(current) - _referenced_paths(previous)
        ):
            self._data.remove(stale_path)
            self._own.remove(stale_path)

    def _write(self, df: DataFrame, name: str) -> list[str]:
        path = f"{self._data.path}/{name}"
        conformed = conform_to_schema(df, self._schema).withColumns(self._partition)
        write_parquet(conformed, path, *self._partition)
        if not self._partition:
            return [name]
        return [f"{name}/{part}" for part in Folder(self._spark, path).names("part=*")]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self._spark.range(0).select(*nulls).filter("false")
        paths = (f"{self._data.path}/{folder}" for folder in folders)
        return self._spark.read.schema(self._schema).parquet(*paths)


def _referenced_paths(version: TableVersion) -> set[str]:
    """Return the files and folders referenced by a version."""
    write_folders = (folder.partition("/")[0] for folder in version.folders)
    return {f"_versions/{version.number:012d}.json", *write_folders, *version.folders}


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``rank`` for each key.

    Upserts are idempotent and order-independent, so late and replayed batches are safe. An upsert
    appends only its own rows, without a shuffle, and readers deduplicate by key. The table is
    compacted every ``compact_after`` upserts to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        rank: Sequence[str],
        compact_after: int = 16,
    ):
        self._table = VersionedTable(spark, path, schema)
        self._key = key
        self._rank = rank
        self._compact_after = compact_after

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys, and update existing keys for which ``df`` has a higher rank."""
        upsert_count = self._upserts() + 1
        self._table.append(df, upserts=upsert_count)
        if upsert_count >= self._compact_after:
            self._table.replace(self.read(), upserts=0)

    def read(self) -> DataFrame:
        """Return the highest-ranked row for each key."""
        stored = self._table.read()
        return (
            max_row_per_key(stored, self._key, self._rank)
            if self._upserts()
            else stored
        )

    def _upserts(self) -> int:
        return self._table.version().notes.get("upserts", 0)
