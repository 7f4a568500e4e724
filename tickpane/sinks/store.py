"""Key/value stores that serve the latest value of each metric to dashboards.

An unconditional overwrite would let a late or replayed write revert a key to a stale value. Both
stores therefore track each value's window end and ignore writes older than the stored value.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, zeroifnull

from tickpane.functions.times import to_micros
from tickpane.operators.ranking import max_row_per_key
from tickpane.session import pickle_module_by_value
from tickpane.sinks.table import KeyedTable

pickle_module_by_value(__name__)

_VALUE_COLUMNS = ("metric_key", "metric_value", "window_end")
_TIE_BREAKERS = {"written_at": "timestamp_ntz", "write_id": "bigint"}
_RANK_COLUMNS = ("window_end", *_TIE_BREAKERS)


class MetricStore(Protocol):
    """Interface for a store that holds one string value per metric key."""

    def upsert(self, metrics: DataFrame) -> None:
        """Upsert rows of ``metric_key``, ``metric_value`` and ``window_end``.

        The optional columns ``written_at`` and ``write_id`` break ties within the same window.
        """


def _latest_per_key(metrics: DataFrame) -> DataFrame:
    tie_breakers = [
        col(name) if name in metrics.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in _TIE_BREAKERS.items()
    ]
    return max_row_per_key(
        metrics.select(*_VALUE_COLUMNS, *tie_breakers), ["metric_key"], _RANK_COLUMNS
    )


class TableStore:
    """Metric store backed by a table on the shared file system."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "metric_key string, metric_value string, window_end timestamp_ntz, "
            "written_at timestamp_ntz, write_id bigint"
        )
        self._table = KeyedTable(
            spark, path, schema, key=["metric_key"], rank=_RANK_COLUMNS
        )

    def upsert(self, metrics: DataFrame) -> None:
        """Upsert the value with the latest window end per key, treating a null end as oldest."""
        self._table.upsert(_latest_per_key(metrics))

    def read(self) -> DataFrame:
        """Return the current value of each key, with its window end and write id if known."""
        return self._table.read().drop("written_at")


# Runs atomically on the server. KEYS: metric key, rank hash. ARGV: value, rank. Ranks are
# fixed-width digit strings compared lexicographically, because Lua numbers would lose precision.
_SET_UNLESS_OLDER_SCRIPT = """
local stored = redis.call('HGET', KEYS[2], KEYS[1])
if not stored or stored <= ARGV[2] then
    redis.call('SET', KEYS[1], ARGV[1])
    redis.call('HSET', KEYS[2], KEYS[1], ARGV[2])
end
"""


def _sortable_digits(number: Column) -> Column:
    """Encode a 64-bit integer as an order-preserving 20-digit string, with nulls first."""
    positive = number.cast("decimal(20,0)") + (2**63 - 1) + 2
    return lpad(zeroifnull(positive).cast("string"), 20, "0")


def _connect_to_redis(host: str, port: int) -> Any:
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "the Redis store needs the 'redis' package on the executors"
        ) from error
    return redis.Redis(host=host, port=port)


@dataclass(frozen=True)
class RedisStore:
    """Metric store backed by Redis, with each metric stored as a string under its own key."""

    host: str = "127.0.0.1"
    port: int = 6379
    ranks_key: str = "tickpane:ranks"
    connect: Callable[[str, int], Any] = _connect_to_redis

    def upsert(self, metrics: DataFrame) -> None:
        """Write the latest value per key from the executors. Task retries are idempotent."""
        timestamps = (to_micros(col(name)) for name in ("window_end", "written_at"))
        rank = concat(*map(_sortable_digits, (*timestamps, col("write_id"))))
        updates = _latest_per_key(metrics).select("metric_key", "metric_value", rank)
        updates.foreachPartition(self._send)

    def _send(self, rows: Iterator[Row]) -> None:
        with self.connect(self.host, self.port) as client:
            for key, value, rank in rows:
                client.eval(
                    _SET_UNLESS_OLDER_SCRIPT, 2, key, self.ranks_key, value, rank
                )
