"""Tests that tables and stores stay consistent after failed, repeated and out-of-order writes."""

import json
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.comparison import assert_rows_equal
from tests.rows import at, create_df
from tickpane.session import pickle_module_by_value
from tickpane.sinks.log import BatchLog
from tickpane.sinks.store import RedisStore, TableStore
from tickpane.sinks.table import KeyedTable, VersionedTable

pickle_module_by_value(__name__)

SCHEMA = "key string, n bigint"
METRIC_VALUES_SCHEMA = (
    "metric_key string, metric_value string, window_end timestamp_ntz"
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA)


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("n", "bigint")]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_version(spark, table):
    table.append(create_df(spark, SCHEMA, [("a", 1)]), version=3)
    table.append(create_df(spark, SCHEMA, [("replayed", 1)]), version=3)
    table.append(create_df(spark, SCHEMA, [("b", 2)]), version=4)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(before=4), [("a", 1)])


def test_failed_replace_preserves_existing_rows(spark, table):
    df = create_df(spark, SCHEMA, [("a", 1)])
    table.append(df)
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(df.repartition(1).withColumn("n", raise_error("disk full")))
    assert_rows_equal(table.read(), [("a", 1)])


def test_partition_replace_preserves_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="key")
    table.append(create_df(spark, SCHEMA, [("a", 1), ("b", 1), (None, 1)]), first=1)
    table.replace(create_df(spark, SCHEMA, [("b", 2)]), partitions=["b"], second=2)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), (None, 1)])
    assert_rows_equal(table.read(partitions=["a", "absent"]), [("a", 1)])
    assert table.version().notes == {"first": 1, "second": 2}


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    df = create_df(spark, SCHEMA, [("a", 1)])
    assert log.read().isEmpty()
    with pytest.raises(PySparkException, match="disk full"):
        log.append(df.repartition(1).withColumn("n", raise_error("disk full")), 9)
    for batch_id in (9, 9, 10):
        log.append(df.withColumn("n", lit(batch_id)), batch_id)
    assert_rows_equal(log.read(), [("a", 9), ("a", 10)])
    assert_rows_equal(
        BatchLog(spark, log.path, SCHEMA, key=["key"]).read(), [("a", 10)]
    )


def test_cleanup_removes_only_twice_superseded_versions_from_current_run(
    spark, tmp_path, table
):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        create_df(spark, SCHEMA, [("earlier", 0)])
    )
    for n in (1, 2, 3):
        table.replace(create_df(spark, SCHEMA, [("a", n)]))
    assert [
        int(folder.name.split("-")[0]) for folder in sorted(tmp_path.glob("0*"))
    ] == [0, 2, 3]
    assert_rows_equal(table.read(before=3), [("a", 2)])


def test_upsert_keeps_highest_rank_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, key=["key"], rank=["n"], compact_after=2
    )
    table.upsert(create_df(spark, SCHEMA, [("a", 5), ("a", 4), (None, 1)]))
    assert_rows_equal(table.read(), [("a", 5), (None, 1)])
    table.upsert(create_df(spark, SCHEMA, [("a", 3), ("b", None), (None, 2)]))
    assert_rows_equal(table.read(), [("a", 5), ("b", None), (None, 2)])
    table.upsert(create_df(spark, SCHEMA, [("b", 1)]))
    assert_rows_equal(table.read(), [("a", 5), ("b", 1), (None, 2)])


def test_late_write_does_not_overwrite_newer_value(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.upsert(create_df(spark, METRIC_VALUES_SCHEMA, [("k", "5", at(300))]))
    store.upsert(
        create_df(
            spark,
            METRIC_VALUES_SCHEMA,
            [("k", "9", at(0)), ("k", "8", None), ("K", "1", None)],
        )
    )
    assert_rows_equal(store.read(), [("k", "5", at(300), None), ("K", "1", None, None)])


class RecordingClient:
    """Fake Redis client that logs each script call to a file."""

    def __init__(self, log_path, host, port):
        self._log, self._address = log_path, [host, port]

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False

    def eval(self, script, key_count, *args):
        with open(self._log, "a") as log_file:
            log_file.write(json.dumps([*self._address, *args]) + "\n")


def test_redis_receives_only_latest_value_per_key(spark, tmp_path):
    log_path = tmp_path / "calls"
    store = RedisStore(
        "store.invalid", 1, "ends", partial(RecordingClient, str(log_path))
    )
    store.upsert(
        create_df(
            spark,
            METRIC_VALUES_SCHEMA,
            [("k", "9", at(-5)), ("k", "5", at(0)), ("old", "1", None)],
        )
    )
    calls = sorted(map(json.loads, log_path.read_text().splitlines()))
    assert [call[:-1] for call in calls] == [
        ["store.invalid", 1, "k", "ends", "5"],
        ["store.invalid", 1, "old", "ends", "1"],
    ]


def test_redis_ranks_sort_by_window_end_then_write_time_then_write_id(spark, tmp_path):
    log_path = tmp_path / "calls"
    ascending_ranks = [
        (None, at(9), 9),
        (at(0), None, 9),
        (at(0), at(1), None),
        (at(0), at(1), -(2**63)),
        (at(0), at(1), 2**63 - 2),
        (at(0), at(1), 2**63 - 1),
        (at(0), at(2), 0),
        (at(5), None, None),
    ]
    writes = [(str(index), "1", *rank) for index, rank in enumerate(ascending_ranks)]
    store = RedisStore(
        "store.invalid", 1, "ends", partial(RecordingClient, str(log_path))
    )
    store.upsert(
        create_df(
            spark,
            f"{METRIC_VALUES_SCHEMA}, written_at timestamp_ntz, write_id bigint",
            writes,
        )
    )
    sent_ranks = [
        call[-1] for call in sorted(map(json.loads, log_path.read_text().splitlines()))
    ]
    assert sent_ranks == sorted(set(sent_ranks)) and len(sent_ranks) == len(
        ascending_ranks
    )
