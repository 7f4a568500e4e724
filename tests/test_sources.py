"""Tests for topic and table sources. Broker addresses are placeholders and are never contacted."""

from datetime import UTC

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_rows_equal
from tests.rows import LandingFolder, at, create_df
from tickpane.sources import tables
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.sources.topics import FolderTopic, KafkaTopic, from_kafka_rows


def rows_per_task(stream_df, checkpoint_dir):
    """Run the stream and return the row counts of the non-empty partitions in each micro-batch."""
    batch_counts = []

    def record_partition_counts(batch_df, _):
        partition_counts = batch_df.groupBy(spark_partition_id()).count().collect()
        batch_counts.append([row["count"] for row in partition_counts])

    writer = stream_df.writeStream.foreachBatch(record_partition_counts).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=checkpoint_dir).awaitTermination()
    return batch_counts


def test_kafka_read_sets_min_partitions_and_options_override_defaults():
    topic = KafkaTopic(
        "broker.invalid:1", "trades", "desk", {"startingOffsets": "earliest"}
    )
    assert topic.read_options(tasks=64) == {
        "kafka.bootstrap.servers": "broker.invalid:1",
        "subscribe": "trades",
        "groupIdPrefix": "desk",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


def test_kafka_write_requires_acks_all():
    assert KafkaTopic("broker.invalid:1", "trades").write_options() == {
        "kafka.bootstrap.servers": "broker.invalid:1",
        "topic": "trades",
        "kafka.acks": "all",
    }


def test_kafka_rows_are_converted_to_topic_records(spark):
    arrival_time = at(9000.5).replace(tzinfo=UTC)
    rows = [(0, 7, arrival_time, "é".encode()), (1, 7, arrival_time, None)]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = from_kafka_rows(create_df(spark, schema, rows))
    assert records_df.dtypes == create_df(spark, TOPIC_RECORDS.schema, []).dtypes
    assert_rows_equal(
        records_df, [(7, 0, 7, at(9000.5), "é"), (2**48 + 7, 1, 7, at(9000.5), None)]
    )


def test_folder_topic_distributes_single_file_across_all_cores(
    spark, topic, job_folder
):
    cores = spark.sparkContext.defaultParallelism
    topic.arrive(*((second, "text") for second in range(3 * cores)))
    assert rows_per_task(FolderTopic(str(topic.path)).read(spark), job_folder) == [
        cores * [3]
    ]


@pytest.mark.parametrize(("at_once", "sizes"), [(False, [1, 1]), (True, [2])])
def test_replay_is_split_into_bounded_batches(
    spark, tmp_path, monkeypatch, at_once, sizes
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_CORE", 1)
    table = LandingFolder(spark, tmp_path / "topic_records.parquet")
    table.arrive((9, "later"))
    table.arrive((0, "earlier"))
    replay_df = TOPIC_RECORDS.replay(spark, str(tmp_path), at_once=at_once)
    assert [
        sum(counts) for counts in rows_per_task(replay_df, str(tmp_path / "job"))
    ] == sizes


def test_replay_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="topic_records.parquet"):
        TOPIC_RECORDS.replay(spark, str(tmp_path))


def test_single_file_is_repartitioned_only_when_rebalance_is_enabled(spark, small_dir):
    original_df, rebalanced_df = (
        TOPIC_RECORDS.read(spark, small_dir, rebalance) for rebalance in (False, True)
    )
    num_partitions = [
        original_df.rdd.getNumPartitions(),
        rebalanced_df.rdd.getNumPartitions(),
    ]
    assert num_partitions == [1, spark.sparkContext.defaultParallelism]
