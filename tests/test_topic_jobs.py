"""Tests for the topic relay, repair, archive and resume jobs. All messages are synthetic."""

import json
import time
import zlib
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal
from tests.crashes import delete_last_commits
from tests.rows import T0, at, buy, create_df, make_record_rows, write_table
from tickpane.operators.metrics import MetricSettings, Statistic
from tickpane.sinks import table as tables
from tickpane.sources.tables import GROUP_COMMITS, TOPIC_RECORDS
from tickpane.sources.topics import FolderTopic, KafkaTopic
from tickpane.streaming.archive import ArchiveJob, CompactionError, topic_archive_job
from tickpane.streaming.metrics import JobSettings, TimeBasis
from tickpane.streaming.repair import quarantine_replay_job
from tickpane.streaming.resume import ConsumerGroup, ResumedMetricsJob
from tickpane.streaming.text_relay import TextRelayJob, landed_lines, relay_text


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


def test_relays_lines_byte_for_byte_exactly_once(spark, landing, tmp_path, job_folder):
    topic = FolderTopic(str(tmp_path / "topic"))
    printed = []
    (landing / "first").write_bytes(b"\xef\xbb\xbfmarked\n\n[1]\r\n a\rb \n\xff\n")
    TextRelayJob(spark, job_folder, topic, printed.append).drain(
        landed_lines(spark, str(landing))
    )
    delete_last_commits(Path(job_folder))

    job = TextRelayJob(spark, job_folder, topic, printed.append)
    deadline = time.monotonic() + 120
    running_job = job.start(landed_lines(spark, str(landing)))
    (tmp_path / "draft").write_bytes(b"unfinished")
    (tmp_path / "draft").rename(landing / "second")
    running_job.wait(lambda: "unfinished" in printed or time.monotonic() > deadline)
    job.drain(landed_lines(spark, str(landing)))

    expected_lines = [
        b"\xef\xbb\xbfmarked",
        b"",
        b"[1]\r",
        b" a\rb ",
        b"\xff",
        b"unfinished",
    ]
    assert_rows_equal(
        spark.read.parquet(topic.path).select("payload"), zip(expected_lines)
    )
    assert printed == [
        "\ufeffmarked",
        "",
        "[\n    1\n]",
        " a\rb ",
        "\ufffd",
        "unfinished",
    ]
    assert_rows_equal(job.echoes.read().select("echo"), zip(printed))


def test_relay_stops_when_echo_fails(spark, landing, tmp_path, job_folder):
    def raise_broken_pipe(line):
        raise BrokenPipeError("a made-up broken pipe")

    (landing / "lines").write_text("pong\n")
    job = TextRelayJob(
        spark, job_folder, FolderTopic(str(tmp_path / "topic")), raise_broken_pipe
    )
    with pytest.raises(StreamingQueryException, match="broken pipe"):
        job.start(landed_lines(spark, str(landing))).wait()
    assert not spark.streams.active


def test_relay_and_echo_preserve_duplicate_messages(spark, landing, job_folder):
    message = '{"a":1,"é":{},"a":[2]}'
    (landing / "lines").write_text(f"{message}\n{{cut\n{message}\n", "utf-8")
    (landing / "empty").touch()
    echo = json.dumps({"a": [2], "é": {}}, indent=4)
    counts_df = relay_text(spark, str(landing), job_folder)
    assert_rows_equal(
        counts_df, [(message, 2, 2, True, echo, 6), ("{cut", 1, 1, False, "{cut", 1)]
    )


def test_replays_wrapped_and_miscased_records_exactly_once(spark, tmp_path, job_folder):
    nested_payload = '{"type":9,"\\u0069d" : 1.50,"é":{"type":"x:"},"Type":"a\\"}"}'
    repairs = {
        f" [ {buy(ID=7)} ]\n": (f" {buy(ID=7)} ", "0", "BTC", "USD", "2", "7"),
        json.dumps(buy().replace("FSYM", "fSym")): (
            buy(),
            "0",
            "BTC",
            "USD",
            "2",
            None,
        ),
        nested_payload: (
            '{"TYPE":9,"ID" : 1.50,"\\u00e9":{"type":"x:"},"TYPE":"a\\"}"}',
            *('a"}', None, None, None, "1.50"),
        ),
    }
    unrepairable = [
        None,
        "",
        "[]",
        f"[{buy()},{buy()}]",
        f"[[{buy()}]]",
        '{"type":"0"}',
        '"{"',
        "{cut",
    ]
    unrepairable += [
        json.dumps(f"[{buy()}]"),
        json.dumps([buy()]),
        f"{json.dumps(buy())},7",
    ]
    rows = make_record_rows(enumerate([*repairs, *unrepairable, buy()]))
    write_table(TOPIC_RECORDS, rows, tmp_path / "topic_records.parquet")
    expected = [("replayed", *repaired) for repaired in repairs.values()]
    expected += [("parked", payload, *5 * [None]) for payload in unrepairable]

    quarantine_replay_job(spark, str(tmp_path), job_folder)
    delete_last_commits(Path(job_folder))
    outcomes_df = quarantine_replay_job(spark, str(tmp_path), job_folder)
    assert_rows_equal(
        outcomes_df, [(record_id, *row) for record_id, row in enumerate(expected)]
    )
    replayed_df = FolderTopic(f"{job_folder}/replayed").stored(spark).drop("payload")
    assert_rows_equal(replayed_df, [row[:4] for row in rows[: len(repairs)]])


def test_manifest_accounts_for_every_record(spark, odd_dir, odd_rows):
    groups = {}
    for row in odd_rows[TOPIC_RECORDS]:
        hour = row["arrived_at"].replace(minute=0, second=0, microsecond=0)
        groups.setdefault((hour, row["partition_no"]), []).append(row)
    expected = []
    for key, rows in groups.items():
        offsets = [row["offset_no"] for row in rows]
        checksums = [
            zlib.crc32(row["payload"].encode())
            for row in rows
            if row["payload"] is not None
        ]
        counts = len(rows), len(rows) - len(checksums)
        expected.append((*key, *counts, min(offsets), max(offsets), sum(checksums), 1))
    assert_rows_equal(topic_archive_job(spark, odd_dir), expected)


def test_recompacts_only_partitions_with_new_records(spark, topic, job_folder):
    topic.arrive((0, "a"), (3600, "b"))
    topic.arrive((1, "c"), (3601, None))
    job = ArchiveJob(spark, job_folder, compact_every=2)
    job.drain(topic.stream())
    second_hour_files = job.records.read(partitions=[T0 + 3600]).inputFiles()
    delete_last_commits(Path(job_folder))

    topic.arrive((2, "late"))
    job = ArchiveJob(spark, job_folder)
    job.finish(topic.stream())
    manifest_df = job.manifest().select("hour_start", "record_count", "hour_files")
    assert_rows_equal(manifest_df, [(at(0), 3, 1), (at(3600), 2, 1)])
    assert job.records.read(partitions=[T0 + 3600]).inputFiles() == second_hour_files


def test_compacts_large_partition_into_multiple_files(spark, topic, job_folder):
    for batch_index in range(4):
        topic.arrive(*((0, buy(ID=1000 * batch_index + i)) for i in range(1000)))
    job = ArchiveJob(spark, job_folder, file_bytes=20_000)
    job.finish(FolderTopic(str(topic.path)).read(spark))
    assert job.manifest().first().hour_files == len(job.records.read().inputFiles()) > 1


def test_corrupt_compaction_output_does_not_replace_original_files(
    spark, topic, job_folder, monkeypatch
):
    topic.arrive((0, "sound"))
    job = ArchiveJob(spark, job_folder)
    original_write = tables.write_parquet
    job.drain(topic.stream())

    def write_corrupted(df, *args):
        original_write(df.withColumn("payload", lit("deliberately corrupted")), *args)

    monkeypatch.setattr(tables, "write_parquet", write_corrupted)
    with pytest.raises(CompactionError):
        job.compact()
    assert_rows_equal(job.records.read().select("payload"), [("sound",)])


def test_publishes_backlog_once_and_closes_remaining_windows_by_wall_clock(
    spark, topic, job_folder
):
    def make_record(partition, offset, arrival_s, price):
        return 10 * partition + offset, partition, offset, at(arrival_s), buy(P=price)

    consumed_records = [make_record(0, 1, 0, 50), make_record(2, 1, 0, 60)]
    topic.land([*consumed_records, make_record(0, 2, 1, 2), make_record(0, 3, 9000, 3)])
    topic.land([make_record(1, 5, 2, 7)])
    commits_df = create_df(
        spark, GROUP_COMMITS.schema, [("desk", 0, 2, at(0)), ("desk", 1, 0, at(0))]
    )
    metric_settings = MetricSettings(
        window_short=5, price_key="top", statistics=(Statistic.PRICE,)
    )
    settings = JobSettings(metric_settings, TimeBasis.ARRIVAL)
    printed = []
    job = ResumedMetricsJob(spark, job_folder, "desk", settings, printer=printed.append)
    job.group.seek(commits_df, FolderTopic(str(topic.path)).stored(spark))
    job.catch_up(topic.stream())
    job.start(topic.stream()).wait(until=job.panes.all_closed)
    assert printed == ["(top,7.0)", "(top,3.0)"]
    offsets_df = job.group.positions().select("partition_no", "next_offset")
    assert_rows_equal(offsets_df, [(0, 4), (1, 6), (2, 2)])


def test_uses_committed_offsets_as_kafka_starting_offsets(spark, job_folder):
    commit_rows = [
        ("desk", 0, 9, at(0)),
        ("desk", 0, 4, at(1)),
        ("desk", 1, None, at(0)),
    ]
    commits_df = create_df(
        spark, GROUP_COMMITS.schema, [*commit_rows, ("other", 2, 7, at(0))]
    )
    group = ConsumerGroup(spark, job_folder, "desk")
    options = group.seek_in_kafka(commits_df, KafkaTopic(name="trades")).read_options(
        tasks=1
    )
    assert json.loads(options["startingOffsets"]) == {
        "trades": {"0": 4, "1": -1, "2": -1}
    }
