"""Streaming jobs produce the same results across micro-batch splits and crash recovery."""

from functools import partial
from random import Random

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.crashes import delete_last_commits
from tests.rows import LandingFolder
from tickpane.sinks.store import TableStore
from tickpane.sources.tables import (
    FEED_FRAMES,
    GROUP_COMMITS,
    METRIC_STORE,
    STORE_WRITES,
    TOPIC_RECORDS,
)
from tickpane.sources.topics import FolderTopic
from tickpane.streaming.dedup import DedupJob
from tickpane.streaming.latency import LatencyJob, union_latency_events
from tickpane.streaming.metrics import JobSettings, MetricsJob, TimeBasis
from tickpane.streaming.pairs import PairMetricsJob
from tickpane.streaming.prices import LatestPriceJob
from tickpane.streaming.relay import RelayJob
from tickpane.streaming.resume import ResumeJob
from tickpane.streaming.sequences import SequenceJob
from tickpane.streaming.sessions import SessionHealthJob
from tickpane.streaming.silence import SilenceJob
from tickpane.streaming.store_writes import StoreUpsertJob
from tickpane.streaming.surge import SurgeJob


def split_into_thirds(rows):
    chunk_size = len(rows) // 3
    return rows[:chunk_size], rows[chunk_size : 2 * chunk_size], rows[2 * chunk_size :]


@pytest.fixture
def run_with_crash(spark, tmp_path, odd_rows):
    """Run a job on edge-case data in three batches, replaying the second after a simulated crash."""

    def run(job_factory, table=TOPIC_RECORDS, in_order=True):
        landing = LandingFolder(spark, tmp_path / "landing", table)
        folder = tmp_path / "job"
        rows = odd_rows[table]
        first, second, third = split_into_thirds(
            rows if in_order else Random(0).sample(rows, len(rows))
        )
        landing.land(first)
        landing.land(second)
        job_factory(spark, str(folder)).drain(landing.stream())
        delete_last_commits(folder)
        landing.land(third)
        restarted_job = job_factory(spark, str(folder))
        restarted_job.finish(landing.stream())
        return restarted_job

    return run


def test_pair_metrics_recover_with_out_of_order_records(run_with_crash, odd_dir):
    results_df = run_with_crash(PairMetricsJob, in_order=False).results()
    assert_matches_sql(results_df, "pair_metrics_stream", odd_dir)


def test_relay_recovers_from_crash(spark, run_with_crash, tmp_path, odd_rows):
    topic = FolderTopic(str(tmp_path / "topic"))
    run_with_crash(partial(RelayJob, topic=topic), FEED_FRAMES)
    expected = [
        (row["frame_id"], row["payload"].encode()) for row in odd_rows[FEED_FRAMES]
    ]
    assert_rows_equal(
        spark.read.parquet(topic.path).select("record_id", "payload"), expected
    )


def test_dedup_recovers_from_crash(run_with_crash, odd_dir):
    assert_matches_sql(
        run_with_crash(DedupJob).passed.read(), "dedup_trades_stream", odd_dir
    )


def test_latest_price_recovers_from_crash(run_with_crash, odd_dir):
    assert_matches_sql(
        run_with_crash(LatestPriceJob).prices.read(), "latest_price_stream", odd_dir
    )


def test_sequence_status_recovers_with_out_of_order_records(run_with_crash, odd_dir):
    status_df = run_with_crash(SequenceJob, in_order=False).status()
    assert_matches_sql(status_df, "sequence_completeness_stream", odd_dir)


def test_inactivity_alerts_recover_from_crash(run_with_crash, odd_dir):
    assert_matches_sql(
        run_with_crash(SilenceJob).alerts.read(), "market_silence_stream", odd_dir
    )


def test_surge_alerts_recover_with_out_of_order_records(run_with_crash, odd_dir):
    alerts_df = run_with_crash(SurgeJob, in_order=False).alerts()
    assert_matches_sql(alerts_df, "volume_surge_stream", odd_dir)


def test_session_health_recovers_from_crash(run_with_crash, odd_dir):
    sessions_df = run_with_crash(SessionHealthJob, FEED_FRAMES).sessions()
    assert_matches_sql(sessions_df, "feed_session_stream", odd_dir)


def test_store_upsert_recovers_from_crash(spark, run_with_crash, tmp_path, odd_dir):
    store = TableStore(spark, str(tmp_path / "store"))
    store.upsert(METRIC_STORE.read(spark, odd_dir))
    run_with_crash(partial(StoreUpsertJob, store=store), STORE_WRITES)
    assert_matches_sql(store.read(), "metric_store_upsert", odd_dir)


def test_resume_recovers_from_crash(run_with_crash, odd_dir):
    def create_resume_job(spark, folder):
        job = ResumeJob(spark, folder)
        job.group.seek(
            GROUP_COMMITS.read(spark, odd_dir), TOPIC_RECORDS.read(spark, odd_dir)
        )
        return job

    delivered_df = run_with_crash(create_resume_job).delivered.read().drop("arrived_at")
    assert_matches_sql(delivered_df, "topic_resume_stream", odd_dir)


@pytest.mark.parametrize(
    "ahead", [FEED_FRAMES, TOPIC_RECORDS], ids=lambda table: table.name
)
def test_latency_recovers_with_either_stream_ahead(
    spark, tmp_path, odd_rows, odd_dir, ahead
):
    tables = (FEED_FRAMES, TOPIC_RECORDS)
    folder = tmp_path / "job"
    landings = {
        table: LandingFolder(spark, tmp_path / table.name, table) for table in tables
    }
    events_df = union_latency_events(
        *(landing.stream() for landing in landings.values())
    )
    split_indices = {
        table: len(odd_rows[table]) * (2 if table is ahead else 1) // 3
        for table in tables
    }
    for table in tables:
        landings[table].land(odd_rows[table][: split_indices[table]])
    LatencyJob(spark, str(folder)).drain(events_df)
    delete_last_commits(folder)
    for table in tables:
        landings[table].land(odd_rows[table][split_indices[table] :])
    job = LatencyJob(spark, str(folder))
    job.finish(events_df)
    assert_matches_sql(job.outcomes.read(), "relay_latency_stream", odd_dir)


@pytest.fixture
def frames_as_landed(spark, medium_dir):
    """Split the sample frames into three batches. Some have duplicates that arrive minutes later."""
    return split_into_thirds(FEED_FRAMES.read(spark, medium_dir).toArrow().to_pylist())


def test_latency_handles_redelivered_frames(
    spark, tmp_path, medium_dir, frames_as_landed
):
    landing = LandingFolder(spark, tmp_path / "frames", FEED_FRAMES)
    for frames in (*frames_as_landed, frames_as_landed[0]):
        landing.land(frames)
    job = LatencyJob(spark, str(tmp_path / "job"))
    job.finish(
        union_latency_events(landing.stream(), TOPIC_RECORDS.replay(spark, medium_dir))
    )
    assert_matches_sql(job.outcomes.read(), "relay_latency_stream", medium_dir)


def test_incremental_metrics_on_relayed_frames_match_single_run(
    spark, tmp_path, medium_dir, frames_as_landed
):
    landing = LandingFolder(spark, tmp_path / "frames", FEED_FRAMES)
    topic = FolderTopic(f"{tmp_path}/topic")
    settings = JobSettings(time_basis=TimeBasis.ARRIVAL)
    incremental_job, single_run_job = (
        MetricsJob(spark, f"{tmp_path}/{name}", settings, printer=None) for name in "ab"
    )
    for frames in frames_as_landed:
        landing.land(frames)
        RelayJob(spark, f"{tmp_path}/relay", topic).drain(landing.stream())
        incremental_job.drain(topic.read(spark))
    for job in (incremental_job, single_run_job):
        job.finish(topic.read(spark))
    assert_rows_equal(
        incremental_job.results.read(), single_run_job.results.read().collect()
    )
    assert_rows_equal(
        incremental_job.quarantine(), single_run_job.quarantine().collect()
    )
    assert_rows_equal(
        incremental_job.store.read(), single_run_job.store.read().collect()
    )
