"""Tests for streaming monitor output between batches and state eviction, using synthetic messages."""

import time

from tests.comparison import assert_rows_equal
from tests.rows import T0, LandingFolder, at, buy, create_df, make_record_rows
from tickpane.sources.tables import FEED_FRAMES, GROUP_COMMITS, TOPIC_RECORDS
from tickpane.streaming.dedup import DedupJob
from tickpane.streaming.latency import LatencyJob, union_latency_events
from tickpane.streaming.pairs import PairMetricsJob
from tickpane.streaming.prices import LatestPriceJob
from tickpane.streaming.resume import ResumeJob
from tickpane.streaming.sequences import SequenceJob
from tickpane.streaming.sessions import SessionHealthJob
from tickpane.streaming.silence import SilenceJob
from tickpane.streaming.surge import SurgeJob


def test_duplicate_refreshes_dedup_ttl_and_idle_id_expires(spark, job_folder, topic):
    topic.arrive((0, buy(ID="a")), (0, buy(ID="b")), (300, buy(ID="a")))
    topic.arrive((300.5, buy(ID="b")), (600, buy(ID="a")), (700, buy()), (700, buy()))
    job = DedupJob(spark, job_folder)
    job.drain(topic.stream())
    assert_rows_equal(
        job.passed.read().select("record_id"), [(0,), (1,), (3,), (5,), (6,)]
    )
    assert_rows_equal(job.remembered().select("trade_id"), [("a",)])


def test_alert_opens_during_inactivity_and_closes_when_trades_resume(
    spark, job_folder, topic
):
    job = SilenceJob(spark, job_folder)
    topic.arrive((0, buy()), (130, "not even JSON"))
    job.drain(topic.stream())
    assert_rows_equal(job.alerts.read(), [("Alpha", at(0), None, 130.0)])
    topic.arrive((150, buy()))
    job.drain(topic.stream())
    assert_rows_equal(job.alerts.read(), [("Alpha", at(0), at(150), 150.0)])


def test_wall_clock_opens_alert_and_trade_within_threshold_closes_it(
    spark, job_folder, topic
):
    topic.arrive((0, buy()))
    job = SilenceJob(spark, job_folder, read_within_s=30)
    deadline = time.monotonic() + 120
    job.start(topic.stream()).wait(
        lambda: job.alerts.read().head() or time.monotonic() > deadline
    )
    assert_rows_equal(job.alerts.read().drop("silent_s"), [("Alpha", at(0), None)])
    topic.arrive((10, buy()))
    job.drain(topic.stream())
    closed_alerts_df = job.alerts.read().filter("resumed_at IS NOT NULL")
    assert_rows_equal(closed_alerts_df, [("Alpha", at(0), at(10), 10.0)])


def test_wall_clock_raises_no_alert_during_backlog(spark, job_folder, topic):
    topic.arrive((0, buy()))
    topic.arrive((10, buy()))
    job = SilenceJob(spark, job_folder, read_within_s=30)
    job.drain(topic.stream())
    assert job.alerts.read().isEmpty()


def test_pair_windows_are_closed_by_any_record_or_wall_clock(spark, job_folder, topic):
    job = PairMetricsJob(spark, job_folder)
    topic.arrive((0, buy()), (70, "not even JSON"))
    job.drain(topic.stream())
    assert_rows_equal(job.results().select("window_end"), [(at(60),)])
    job.start(topic.stream()).wait(until=job.panes.all_closed)
    assert job.results().count() == 5


def test_surge_before_outage_is_reported_then_retracted_by_late_data(
    spark, job_folder, topic
):
    job = SurgeJob(spark, job_folder)
    topic.arrive(*5 * [(100, buy(TOTAL=10))])
    job.drain(topic.stream())
    job.start(topic.stream()).wait(until=job.panes.all_closed)
    assert_rows_equal(job.alerts(), [(at(105), 50, 50, 5), (at(110), 50, 50, 5)])
    topic.arrive((0, buy(TOTAL=1000)))
    job.drain(topic.stream())
    assert job.alerts().isEmpty()


def test_batch_updates_state_only_for_affected_sequence_blocks(
    spark, job_folder, topic
):
    job = SequenceJob(spark, job_folder)
    block_size = 2**15
    topic.arrive(
        *(
            (0, buy(CCSEQ=seq_no))
            for seq_no in (block_size - 1, block_size + 1, 5 * block_size)
        )
    )
    topic.arrive((1, buy(CCSEQ=block_size)))
    running_job = job.start(topic.stream(), every_s=None)
    running_job.wait()
    batches = running_job.queries["status"].recentProgress
    assert [batch.stateOperators[0].numRowsUpdated for batch in batches] == [3, 1]
    status_df = job.status().select("complete_through", "missing", "open_gaps")
    assert_rows_equal(status_df, [(block_size + 1, 4 * block_size - 2, 1)])


def test_late_trade_fills_sequence_gap(spark, job_folder, topic):
    job = SequenceJob(spark, job_folder)
    status_columns = ["complete_through", "missing", "open_gaps", "repeats"]
    topic.arrive(*((0, buy(CCSEQ=seq_no)) for seq_no in (62, 63, 66, 70)))
    job.drain(topic.stream())
    assert_rows_equal(job.status().select(*status_columns), [(63, 5, 2, 0)])
    topic.arrive(*((1, buy(CCSEQ=seq_no)) for seq_no in (65, 64, 63)))
    job.drain(topic.stream())
    assert_rows_equal(job.status().select(*status_columns), [(66, 3, 1, 1)])


def test_late_trade_does_not_overwrite_latest_price(spark, job_folder, topic):
    topic.arrive((0, buy(P=2, TS=T0, TSNS=5)))
    topic.arrive((1, buy(P=1, TS=T0, TSNS=4)))
    job = LatestPriceJob(spark, job_folder)
    job.drain(topic.stream())
    assert_rows_equal(job.prices.read().select("last_price", "trades"), [(2.0, 2)])


def test_duplicate_frame_is_counted_once_regardless_of_lateness(
    spark, job_folder, tmp_path
):
    landing = LandingFolder(spark, tmp_path / "frames", FEED_FRAMES)
    landing.land([(1, 7, at(0), buy())])
    landing.land([(2, 7, at(10**7), ""), (1, 7, at(0), buy())])
    job = SessionHealthJob(spark, job_folder)
    job.drain(landing.stream())
    assert_rows_equal(
        job.sessions(), [(7, at(0), at(10**7), 2, len(buy()), 1, 1, at(0))]
    )


def test_events_are_buffered_only_until_matched_or_expired(
    spark, job_folder, tmp_path, topic
):
    frames = LandingFolder(spark, tmp_path / "frames", FEED_FRAMES)
    frames.land(
        [(1, 7, at(0), "sent"), (2, 7, at(1), "lost"), (3, 7, at(200), "under way")]
    )
    topic.arrive((2, "sent"), (100, "stray"), (201, "other"))
    job = LatencyJob(spark, job_folder)
    job.drain(union_latency_events(frames.stream(), topic.stream()))
    assert_rows_equal(job.outcomes.read(), [(1, 7, 0, 2_000_000), (2, 7, None, None)])
    assert_rows_equal(
        job.held.read().select("frame_id", "record_id"), [(3, None), (None, 2)]
    )


def test_resumed_consumer_group_commits_offsets_without_redelivery(
    spark, job_folder, topic
):
    records = make_record_rows([(0, "read"), (1, "unread")])
    commits = [("desk", 0, 2, at(0)), ("desk", 0, 1, at(1)), ("Desk", 0, 0, at(2))]
    topic.land(records)
    job = ResumeJob(spark, job_folder, "desk")
    commits_df = create_df(spark, GROUP_COMMITS.schema, commits)
    job.group.seek(commits_df, create_df(spark, TOPIC_RECORDS.schema, records))
    job.drain(topic.stream())
    job.drain(topic.stream())
    topic.arrive((2, "new"))
    job.drain(topic.stream())
    assert_rows_equal(job.delivered.read().select("payload"), [("unread",), ("new",)])
    assert_rows_equal(job.group.positions().drop("committed_at"), [("desk", 0, 3)])
