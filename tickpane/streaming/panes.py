"""Persisted per-pane partial aggregates, used to compute a stream's sliding windows.

A watermark would drop records that arrive after their windows have closed. Instead, late records
are always merged into their panes and the affected windows are recomputed. Panes are partitioned
into time blocks, and each batch reads and rewrites only the affected blocks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import from_seconds
from tickpane.operators.windows import Measure, SlidingWindow, window_ends
from tickpane.sinks.table import VersionedTable

NEVER, FOREVER = -(2**60), 2**60

_WINDOW_LENGTHS_PER_BLOCK = 16


class PaneStore:
    """Stores measures per key and pane, shared by multiple named window specs.

    ``schema`` defines the key and measure columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        windows: Mapping[str, SlidingWindow],
        measures: Sequence[Measure],
        keys: Sequence[str] = (),
    ):
        self.table = VersionedTable(
            spark, path, f"block bigint, pane bigint, {schema}", "block"
        )
        self._windows = windows
        self._measures = measures
        self._keys = keys
        self._pane_s = math.gcd(*(spec.pane for spec in windows.values()))
        self._longest_s = max(spec.size for spec in windows.values())
        self._block_s = _WINDOW_LENGTHS_PER_BLOCK * self._longest_s

    def coverage(self) -> Column:
        """Return an aggregate of a batch's blocks and min and max ``second``, for :meth:`add`."""
        timestamp_s = col("second")
        blocks = collect_set(floor_to(timestamp_s, self._block_s))
        return struct(blocks, F.min(timestamp_s), F.max(timestamp_s))

    def add(
        self, rows: DataFrame, coverage: Sequence, close_until: int, batch_id: int
    ) -> None:
        """Aggregate rows with a non-null ``second`` and close windows ending by ``close_until``."""
        blocks, min_second, max_second = coverage
        if not blocks:
            return self.close(close_until, batch_id)
        prev_cutoff, last_end = self._progress(batch_id)
        partials = self._by_pane(rows).agg(
            *(measure.partial() for measure in self._measures)
        )
        merged = (
            partials.unionByName(self.table.read(batch_id, blocks))
            .groupBy("block", "pane", *self._keys)
            .agg(*(measure.merged() for measure in self._measures))
        )
        self.table.replace(
            merged,
            batch_id,
            blocks,
            closed_until=max(prev_cutoff, close_until - close_until % self._pane_s),
            last_end=max(
                last_end,
                *(spec.last_end(max_second) for spec in self._windows.values()),
            ),
            late_blocks=[
                block for block in blocks if max(block, min_second) < prev_cutoff
            ],
        )

    def close(self, close_until: int, batch_id: int) -> None:
        """Close windows ending by ``close_until`` (epoch seconds), for a batch with no rows."""
        prev_cutoff, last_end = self._progress(batch_id)
        close_until -= close_until % self._pane_s
        if prev_cutoff < min(close_until, last_end):
            self.table.append(None, batch_id, closed_until=close_until, late_blocks=[])

    def all_closed(self) -> bool:
        """Return whether all non-empty windows are closed."""
        cutoff, last_end = self._progress()
        return cutoff >= last_end

    def due_windows(
        self, batch_id: int, rows: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the windows closed by a batch or updated by its late ``rows``, if any.

        Each row has the keys, ``window_end``, a ``restated`` flag, and one struct per window spec
        with the measures and ``is_due``. The struct is null if that spec has no matching window.
        """
        version = self.table.version()
        if version.number != batch_id:
            return None
        prev_cutoff = self._progress(batch_id)[0]
        cutoff = version.notes["closed_until"]
        lookback_s = self._block_s + self._longest_s
        stored = map(int, version.partitions())
        blocks = {
            block
            for block in stored
            if prev_cutoff < cutoff and prev_cutoff - lookback_s < block < cutoff
        }
        late_blocks = version.notes["late_blocks"]
        blocks |= {
            block + offset * self._block_s
            for block in late_blocks
            for offset in (-1, 0, 1)
        }
        if not blocks:
            return None
        panes = self.table.read(partitions=blocks).withColumn("is_late", lit(False))
        if late_blocks:
            updated_panes = self._by_pane(rows).agg(lit(True).alias("is_late"))
            panes = panes.unionByName(updated_panes, allowMissingColumns=True)
        else:
            panes = panes.filter(col("pane") > prev_cutoff - self._longest_s)
        return self._windows_of(panes, prev_cutoff, cutoff)

    def _progress(self, before: int | None = None) -> tuple[int, int]:
        """Return the closed-window cutoff and the last non-empty window's end, in epoch seconds."""
        metadata = self.table.version(before).notes
        return metadata.get("closed_until", NEVER), metadata.get("last_end", NEVER)

    def _by_pane(self, rows: DataFrame) -> GroupedData:
        timestamp_s = col("second")
        block = floor_to(timestamp_s, self._block_s)
        pane = floor_to(timestamp_s, self._pane_s)
        timestamped = rows.filter(timestamp_s.isNotNull())
        return timestamped.groupBy(
            block.alias("block"), pane.alias("pane"), *self._keys
        )

    def _windows_of(self, panes: DataFrame, prev_cutoff: int, cutoff: int) -> DataFrame:
        window_specs = [
            struct(*map(lit, (name, spec.size, spec.slide)))
            for name, spec in self._windows.items()
        ]
        window_end = col("end")
        is_due = col("is_late") | (window_end > prev_cutoff)

        def aggregate_window(name: str) -> Column:
            matches_spec = col("kind") == name
            merged = [
                measure.merge(when(matches_spec, col(measure.name))).alias(measure.name)
                for measure in self._measures
            ]
            window = struct(*merged, bool_or(matches_spec & is_due).alias("is_due"))
            return when(bool_or(matches_spec), window).alias(name)

        return (
            panes.select(
                "*", inline(array(*window_specs)).alias("kind", "size", "slide")
            )
            .withColumn(
                "end", explode(window_ends(col("pane"), col("size"), col("slide")))
            )
            .filter(window_end <= cutoff)
            .groupBy("end", *self._keys)
            .agg(bool_or(is_due).alias("is_due"), *map(aggregate_window, self._windows))
            .filter("is_due")
            .select(
                *self._keys,
                from_seconds(window_end).alias("window_end"),
                (window_end <= prev_cutoff).alias("restated"),
                *self._windows,
            )
        )
