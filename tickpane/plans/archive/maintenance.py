"""Deduplication of the trade archive and upserts from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, min_by, struct, when

from tickpane.functions.times import is_valid_epoch, utc_date
from tickpane.functions.trades import TRADE_KEY_COLUMNS, all_not_null, is_trade
from tickpane.operators.decode import decode
from tickpane.operators.ranking import aggregate_ranked, max_row_per_key
from tickpane.sinks.table import VersionedTable
from tickpane.sources.tables import TOPIC_RECORDS, TRADE_HISTORY
from tickpane.storage import materialize, scratch_folder

_TRADE_COLUMNS = (*TRADE_KEY_COLUMNS, "flags", "ts", "qty", "price", "total", "rts")
_TRADE_SCHEMA = (
    "market string, fsym string, tsym string, trade_id string, flags string, ts bigint, "
    "qty double, price double, total double, rts bigint, origin string, source_id bigint, "
    "day string"
)
_UNIDENTIFIED_PREFIX = "unidentified-"


class TradeTable:
    """A deduplicated table holding the most recently received version of each trade.

    For versions received in the same second, origin ``topic`` takes precedence over ``history``,
    then the highest source id wins. Trades with an incomplete key cannot be matched and are
    stored separately; see :meth:`unidentified`. Merges are atomic and idempotent.

    The table is partitioned by date received. A merge rewrites only the partitions that gain a
    trade or hold an existing version of one, and reads only the key columns of the rest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _TRADE_SCHEMA, "day")

    def merge_history(self, history: DataFrame) -> None:
        """Upsert the trades from archive rows."""
        self._merge(_to_trade_versions(history, "history", "row_id"))

    def merge_records(self, records: DataFrame) -> None:
        """Decode topic records and upsert their trades."""
        self._merge(
            _to_trade_versions(decode(records, *_TRADE_COLUMNS), "topic", "record_id")
        )

    def read(self) -> DataFrame:
        """Return the current trades with their origin."""
        return self._read(unidentified=False).drop("source_id")

    def unidentified(self) -> DataFrame:
        """Return the trades with an incomplete key, including their source record or row id."""
        return self._read(unidentified=True)

    def _read(self, unidentified: bool) -> DataFrame:
        days = self._table.version().partitions()
        selected_days = [
            day for day in days if day.startswith(_UNIDENTIFIED_PREFIX) == unidentified
        ]
        return self._table.read(partitions=selected_days).drop("day")

    def _merge(self, versions: DataFrame) -> None:
        merged, days = _latest(versions), []
        if self._table.version().folders:
            updates = materialize(merged)
            matched = self._table.read().join(
                updates, [*TRADE_KEY_COLUMNS], "left_semi"
            )
            affected_partitions = (
                updates.select("day").union(matched.select("day")).distinct()
            )
            days = [row.day for row in affected_partitions.collect()]
            merged = _latest(updates.unionByName(self._table.read(partitions=days)))
        self._table.replace(merged.hint("rebalance", "day"), partitions=days)


def _to_trade_versions(messages: DataFrame, origin: str, id_column: str) -> DataFrame:
    rts = col("rts")
    day = when(is_valid_epoch(rts), utc_date(rts).cast("string")).otherwise("undated")
    partition_prefix = when(all_not_null(*TRADE_KEY_COLUMNS), "").otherwise(
        _UNIDENTIFIED_PREFIX
    )
    return messages.filter(is_trade()).select(
        *_TRADE_COLUMNS,
        lit(origin).alias("origin"),
        col(id_column).alias("source_id"),
        concat(partition_prefix, day).alias("day"),
    )


def _latest(versions: DataFrame) -> DataFrame:
    fallback_key = when(
        ~all_not_null(*TRADE_KEY_COLUMNS), concat("origin", "source_id")
    )
    keyed = versions.withColumn("_source", fallback_key)
    order_by = ["rts", "origin", "source_id"]
    return max_row_per_key(keyed, [*TRADE_KEY_COLUMNS, "_source"], order_by).drop(
        "_source"
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Return the earliest received row for each trade, with its occurrence count in ``copies``.

    Rows with an incomplete trade key are never treated as duplicates and are always kept.
    """
    fallback_key = when(~all_not_null(*TRADE_KEY_COLUMNS), col("row_id"))
    trades = history.filter(is_trade()).drop("copies")
    values = struct(*(name for name in trades.columns if name not in TRADE_KEY_COLUMNS))
    receipt_order = struct(col("rts").isNull(), "rts", "row_id")
    deduped = aggregate_ranked(
        trades.withColumn("_single", fallback_key),
        [*TRADE_KEY_COLUMNS, "_single"],
        min_by(values, receipt_order).alias("_first"),
        count("*").alias("copies"),
    )
    return deduped.select(*TRADE_KEY_COLUMNS, "_first.*", "copies").select(
        *trades.columns, "copies"
    )


def write_deduplicated(history: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with :func:`deduplicate_history` output and return it."""
    table = VersionedTable(
        history.sparkSession, path, f"{TRADE_HISTORY.schema}, copies bigint"
    )
    table.replace(deduplicate_history(history))
    return table.read()


def trade_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Build a trade table from the archive, then upsert the trades from the topic."""
    table = TradeTable(spark, output_dir or scratch_folder(spark))
    table.merge_history(TRADE_HISTORY.read(spark, data_dir))
    table.merge_records(TOPIC_RECORDS.read(spark, data_dir, rebalance))
    return table.read()


def dedup_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated archive, keeping the earliest received row for each trade."""
    deduped = write_deduplicated(
        TRADE_HISTORY.read(spark, data_dir), output_dir or scratch_folder(spark)
    )
    return deduped.select("row_id", *TRADE_KEY_COLUMNS, "ts", "qty", "price", "copies")
