"""Tests for the metrics job's printed output, stored values and error handling, using synthetic messages."""

import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_if

from tests.comparison import assert_rows_equal
from tests.rows import ABSENT, T0, at, buy
from tickpane.functions.trades import TradeRule
from tickpane.operators.metrics import MetricSettings, Statistic
from tickpane.operators.screening import BadRecordPolicy, screen
from tickpane.sources.tables import TOPIC_RECORDS
from tickpane.streaming.metric_replays import (
    ARRIVAL_TIME_SETTINGS,
    wall_clock_metrics_stream,
)
from tickpane.streaming.metrics import MetricsJob, TimeBasis

KEYS = VOLUME, PRICE = "BTC-USD-SELL", "BTC-USD-SELL-P"
HEARTBEAT = '{"TYPE":"999"}'


@pytest.fixture
def printed():
    return []


@pytest.fixture
def make_job(spark, job_folder, printed):
    def make(**overrides):
        return MetricsJob(
            spark,
            job_folder,
            replace(ARRIVAL_TIME_SETTINGS, **overrides),
            printer=printed.append,
        )

    return make


def stored(job):
    return job.store.read().drop("write_id")


def test_only_closed_windows_are_printed_and_stored(make_job, topic, printed):
    job = make_job(wait_s=0)
    topic.arrive(
        (1, buy(P=27406.75, TOTAL=71.8)),
        (4, buy(TOTAL=2.9)),
        (6, buy(P=2.5e7, TOTAL=8)),
    )
    job.drain(topic.stream())
    assert printed == [f"({VOLUME},36)", f"({PRICE},27406.75)"]
    assert_rows_equal(stored(job), [(VOLUME, "36", at(5)), (PRICE, "27406.75", at(5))])

    job.finish(topic.stream())
    assert len(printed) == 61 + 3
    assert_rows_equal(stored(job), [(VOLUME, "8", at(305)), (PRICE, "2.5E7", at(15))])


def test_finish_is_idempotent_and_finished_job_rejects_new_input(
    make_job, topic, printed
):
    topic.arrive((0, buy()))
    for _ in range(2):
        make_job().finish(topic.stream())
    assert len(printed) == 60 + 2
    topic.arrive((1000, buy()))
    with pytest.raises(StreamingQueryException, match="new input needs a new folder"):
        make_job().drain(topic.stream())


def test_non_trade_messages_emit_zero_and_bad_records_are_quarantined(make_job, topic):
    job = make_job(metrics=MetricSettings(statistics=(Statistic.PRICE,)))
    topic.arrive((0, HEARTBEAT), (100, "{cut off"), (200, buy(F=ABSENT)))
    job.finish(topic.stream())
    results_df = job.results.read().select("window_end", "value_text")
    assert_rows_equal(results_df, [(at(5), "0.0"), (at(10), "0.0")])
    assert_rows_equal(
        job.quarantine().select("offset_no", "reason"),
        [(1, "not_json"), (2, "no_flag")],
    )


def test_rule_volume_field_keys_and_windows_are_configurable(make_job, topic):
    rule = TradeRule("AAA", "USD", direct_flag="1", reversed_flag="9")
    overrides = {"volume_key": "size", "price_key": "top", "volume_field": "Q"}
    job = make_job(
        metrics=MetricSettings(window_long=7, window_short=2, rule=rule, **overrides)
    )
    sell_fields = {"FSYM": "AAA", "F": "1"}
    topic.arrive(
        (1, buy(**sell_fields, Q=4, P=2)),
        (3, buy(**sell_fields, Q=8, P=3)),
        (4, buy(Q=99, P=99)),
    )
    job.finish(topic.stream())
    results_df = job.results.read().select("window_end", "line")
    assert_rows_equal(
        results_df, [(at(2), "(size,4)"), (at(7), "(size,6)"), (at(2), "(top,2.0)")]
    )


def test_trade_time_quarantines_late_future_and_invalid_timestamps(make_job, topic):
    job = make_job(time_basis=TimeBasis.TRADE, wait_s=3)
    topic.arrive(
        *((10, buy(TS=ts)) for ts in (T0 + 7, T0 + 13, T0 + 6, T0 + 14, "soon"))
    )
    job.drain(topic.stream())
    quarantined_df = job.quarantine().select("offset_no", "reason")
    assert_rows_equal(quarantined_df, [(2, "late"), (3, "future"), (4, "untimed")])


def test_late_record_recomputes_only_affected_windows(make_job, topic, printed):
    job = make_job(metrics=MetricSettings(window_long=5, window_short=10))
    topic.arrive((1, buy(P=1, TOTAL=10)), (6, buy(P=2, TOTAL=4)), (90_000, HEARTBEAT))
    job.drain(topic.stream())
    printed.clear()
    topic.arrive((2, buy(P=999, TOTAL=30)))
    job.drain(topic.stream())
    assert printed == [f"({VOLUME},20)", f"({PRICE},999.0)", f"({PRICE},999.0)"]
    prices_df = (
        job.results.read().filter("output = 'price'").select("window_end", "messages")
    )
    assert_rows_equal(prices_df, [(at(5), 2), (at(10), 3), (at(15), 1)])
    assert_rows_equal(stored(job), [(VOLUME, "4", at(10)), (PRICE, "2.0", at(15))])

    topic.arrive((7, buy(P=3, TOTAL=8)))
    job.drain(topic.stream())
    assert_rows_equal(stored(job), [(VOLUME, "6", at(10)), (PRICE, "3.0", at(15))])


def test_batch_does_not_read_or_rewrite_panes_of_closed_windows(make_job, topic):
    job = make_job()
    topic.arrive((0, buy()), (50_000, buy()))
    job.drain(topic.stream())
    old_folder, recent_folder = sorted(job.panes.table.version().folders)
    topic.arrive((50_020, buy()))
    job.drain(topic.stream())
    version = job.panes.table.version()
    assert old_folder in version.folders and recent_folder not in version.folders
    assert not any(
        old_folder in file
        for file in job.panes.due_windows(version.number).inputFiles()
    )


class FailsOnce:
    """Wrap a function to raise ``ConnectionError`` on the Nth call and delegate all other calls."""

    def __init__(self, function, fail_on_call):
        self._function = function
        self._calls_left = fail_on_call

    def __call__(self, *args):
        self._calls_left -= 1
        if self._calls_left == 0:
            raise ConnectionError("a made-up interruption")
        return self._function(*args)


@pytest.mark.parametrize("step", ["log", "store", "first line", "third line"])
def test_restart_after_failure_at_any_step_emits_no_duplicates(
    spark, job_folder, topic, printed, step
):
    settings = replace(ARRIVAL_TIME_SETTINGS, metrics=MetricSettings(window_long=10))
    topic.arrive((0, buy(P=1, TOTAL=2)), (5, buy(P=3, TOTAL=6)), (100, HEARTBEAT))
    printer = FailsOnce(
        printed.append, {"first line": 1, "third line": 3}.get(step, -1)
    )
    job = MetricsJob(spark, job_folder, settings, printer=printer)
    job.results.append = FailsOnce(job.results.append, 1 if step == "log" else -1)
    job.store.upsert = FailsOnce(job.store.upsert, 1 if step == "store" else -1)
    with pytest.raises(StreamingQueryException, match="interruption"):
        job.drain(topic.stream())

    restarted_job = MetricsJob(spark, job_folder, settings, printer=printed.append)
    restarted_job.drain(topic.stream())
    expected_values = [(2, 1.0), (4, 3.0), (6, 3.0)]
    assert printed == [
        f"({key},{value})" for pair in expected_values for key, value in zip(KEYS, pair)
    ]
    assert_rows_equal(
        stored(restarted_job), [(VOLUME, "6", at(15)), (PRICE, "3.0", at(15))]
    )


def test_stop_waits_for_running_batch_to_finish_printing(
    spark, job_folder, topic, printed
):
    def print_slowly(line):
        printed.append(line)
        time.sleep(0.02)

    topic.arrive((0, buy()), (1000, "{cut off"))
    job = MetricsJob(spark, job_folder, ARRIVAL_TIME_SETTINGS, printer=print_slowly)
    job.start(topic.stream()).wait(until=lambda: bool(printed))
    assert len(printed) == 60 + 2
    job.drain(topic.stream())
    assert len(printed) == 60 + 2


def test_fail_policy_reports_bad_record_reason_and_offset(make_job, topic):
    topic.arrive((0, buy()), (1, "[]"))
    with pytest.raises(
        StreamingQueryException, match=r"\(not_object\) at partition 0, offset 1"
    ):
        make_job(bad_records=BadRecordPolicy.FAIL).drain(topic.stream())


class UnreachableStore:
    def upsert(self, values):
        raise ConnectionError("the store is down")


def test_both_metrics_stop_if_one_fails(spark, job_folder, topic):
    topic.arrive((0, buy()), (100, buy()))
    settings = replace(ARRIVAL_TIME_SETTINGS, job_name="desk")
    running_job = MetricsJob(spark, job_folder, settings, UnreachableStore()).start(
        topic.stream()
    )
    assert {query.name for query in running_job.queries.values()} == {"desk.metrics"}
    with pytest.raises(StreamingQueryException, match="the store is down"):
        running_job.wait()
    assert not spark.streams.active


def test_wall_clock_closes_windows_without_input_and_across_restart(
    make_job, topic, printed
):
    settings = {"time_basis": TimeBasis.CLOCK, "metrics": MetricSettings(6, 2, 2)}
    topic.arrive((0, buy(P=7, TOTAL=5)), (0, HEARTBEAT))
    job = make_job(**settings)
    deadline = time.monotonic() + 120
    job.start(topic.stream()).wait(lambda: printed or time.monotonic() > deadline)
    assert printed

    make_job(**settings).finish(topic.stream())
    results_df = job.results.read().select(
        "metric_key", "messages", "buys", "value_text"
    )
    assert_rows_equal(results_df, 3 * [(VOLUME, 2, 1, "5")] + [(PRICE, 2, 1, "7.0")])
    assert_rows_equal(stored(job).drop("window_end"), [(VOLUME, "5"), (PRICE, "7.0")])


def test_wall_clock_counts_each_message_in_all_overlapping_windows(spark, odd_dir):
    valid_df = screen(TOPIC_RECORDS.read(spark, odd_dir)).filter("reason IS NULL")
    messages, buys = valid_df.agg(count("*"), count_if(TradeRule().matches())).first()
    totals_df = wall_clock_metrics_stream(spark, odd_dir).drop("window_count")
    assert_rows_equal(
        totals_df, [(VOLUME, 4 * messages, 4 * buys), (PRICE, 2 * messages, 2 * buys)]
    )


def test_wall_clock_rejects_trigger_interval_longer_than_slide(make_job, topic):
    with pytest.raises(ValueError, match="too seldom"):
        make_job(time_basis=TimeBasis.CLOCK).start(topic.stream(), every_s=6)
