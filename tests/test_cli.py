"""End-to-end CLI tests, from option parsing to output tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import T0, LandingFolder, at, buy, write_table
from tickpane.cli import commands, options
from tickpane.plans.metrics.backfill import Backfill
from tickpane.sinks.store import RedisStore, TableStore
from tickpane.sources.tables import FEED_FRAMES, GROUP_COMMITS
from tickpane.sources.topics import FolderTopic, KafkaTopic
from tickpane.streaming.prices import LatestPriceJob


@pytest.fixture
def tickpane(spark, monkeypatch):
    """Return a function that runs a CLI command using the test Spark session."""
    monkeypatch.setattr(commands, "build_session", lambda name: spark)
    return lambda *args: commands.main(list(map(str, args)))


def test_metrics_command_uses_default_options(spark):
    args = commands.parse(["metrics"])
    metrics = options.build_job_settings(args).metrics
    assert (metrics.window_long, metrics.window_short, metrics.slide) == (300, 10, 5)
    assert options.topic(args) == KafkaTopic("localhost:9092", "crypto-trade", "test")
    assert options.store(spark, args) == RedisStore("127.0.0.1", 6379)


def test_frames_reach_store_through_relay_and_metrics(
    spark, tickpane, tmp_path, capsys
):
    landing = LandingFolder(spark, tmp_path / "landing", FEED_FRAMES)
    landing.land([(1, 1, at(0), buy(P=12.5, TOTAL=71.8))])
    common_args = ["--topic_folder", tmp_path / "topic", "--until", "finished"]
    tickpane("relay", landing.path, "--folder", tmp_path / "relay", *common_args)
    output_args = [
        "--folder",
        tmp_path / "metrics",
        "--store_folder",
        tmp_path / "store",
    ]
    metric_args = ["--only", "volume", "--window_long", 5, "--time_basis", "arrival"]
    tickpane("metrics", *metric_args, *output_args, *common_args)
    assert capsys.readouterr().out == "(BTC-USD-SELL,71)\n"
    store = TableStore(spark, str(tmp_path / "store"))
    assert_rows_equal(store.read().drop("write_id"), [("BTC-USD-SELL", "71", at(5))])


def test_resume_starts_from_committed_consumer_group_offset(
    tickpane, topic, tmp_path, capsys
):
    topic.arrive((0, buy(TOTAL=100)), (1, buy(TOTAL=7)))
    write_table(GROUP_COMMITS, [("desk", 0, 1, at(0))], tmp_path / "commits.parquet")
    group_args = [
        tmp_path / "commits.parquet",
        "--kafka_group_id",
        "desk",
        "--topic_folder",
        topic.path,
    ]
    output_args = ["--folder", tmp_path / "job", "--store_folder", tmp_path / "store"]
    metric_args = ["--only", "volume", "--window_long", 5]
    tickpane("resume", *group_args, *metric_args, *output_args, "--until", "finished")
    assert capsys.readouterr().out == "(BTC-USD-SELL,7)\n"


def test_landed_text_is_relayed_quarantined_and_repaired(
    spark, tickpane, tmp_path, capsys
):
    landing_dir, topic_dir, repaired_dir = (
        tmp_path / name for name in ("landing", "topic", "repaired")
    )
    landing_dir.mkdir()
    (landing_dir / "lines.txt").write_text('{"type":9}\n')
    common_args = ["--until", "drained", "--topic_folder"]
    tickpane(
        "relay",
        landing_dir,
        "--text",
        "--folder",
        tmp_path / "relay",
        *common_args,
        topic_dir
    )
    assert capsys.readouterr().out == '{\n    "type": 9\n}\n'
    job_dir = tmp_path / "job"
    tickpane(
        "metrics",
        "--folder",
        job_dir,
        "--store_folder",
        tmp_path / "store",
        *common_args,
        topic_dir
    )
    tickpane(
        "repair",
        job_dir / "quarantine",
        "--folder",
        tmp_path / "repair",
        *common_args,
        repaired_dir
    )
    assert_rows_equal(
        FolderTopic(str(repaired_dir)).stored(spark).select("payload"),
        [('{"TYPE":9}',)],
    )


def test_streaming_command_requires_persistent_folder(monkeypatch):
    monkeypatch.setattr(
        commands, "build_session", lambda name: SimpleNamespace(conf={})
    )
    with pytest.raises(SystemExit, match="lasting folder"):
        commands.main(["relay", "landing"])


def test_watch_runs_monitor_on_topic(spark, tickpane, topic, job_folder):
    topic.arrive((0, buy(P=12.5, TS=T0)))
    folder_args = ["--topic_folder", topic.path, "--folder", job_folder]
    tickpane("watch", "latest-price", *folder_args, "--until", "drained")
    assert_rows_equal(
        LatestPriceJob(spark, job_folder).prices.read().select("last_price"), [(12.5,)]
    )


def test_backfill_accepts_date_range(spark, tickpane, odd_dir, job_folder):
    tickpane("backfill", odd_dir, job_folder, "--last_date", at(-1).date())
    dates_df = (
        Backfill(spark, job_folder).results.read().select("window_date").distinct()
    )
    assert_rows_equal(dates_df, [(at(-1).date(),)])


def test_listed_job_runs_and_writes_output(
    spark, tickpane, odd_dir, job_folder, capsys
):
    tickpane("jobs")
    assert "\nprice_bars " in capsys.readouterr().out
    tickpane("run", "price_bars", odd_dir, "--output", job_folder)
    assert_matches_sql(spark.read.parquet(job_folder), "price_bars", odd_dir)
    assert Path(job_folder, "_SUCCESS").exists()


def test_run_rejects_folder_option_for_job_without_tables(
    tickpane, odd_dir, job_folder
):
    with pytest.raises(SystemExit, match="keeps no tables"):
        tickpane("run", "price_bars", odd_dir, "--folder", job_folder)
