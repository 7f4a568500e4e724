"""Tests for batch job output tables and their behavior on reruns. All messages are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_rows_equal
from tests.rows import T0, at, buy, create_df, history, records
from tickpane.catalog import jobs
from tickpane.operators.metrics import MetricSettings, Statistic
from tickpane.operators.screening import BadRecordPolicy
from tickpane.plans.archive.maintenance import TradeTable, write_deduplicated
from tickpane.plans.feed.ingest import BadRecordsError, ingest_records, bad_record_gate
from tickpane.plans.metrics.backfill import Backfill, DateRange
from tickpane.plans.metrics.configured import metrics_by_spec
from tickpane.plans.metrics.restatement import RestatedWindows
from tickpane.sinks.log import read_last_run
from tickpane.sources.tables import METRIC_SPECS


def test_backfill_overwrites_only_its_date_range_with_complete_midnight_windows(
    spark, job_folder
):
    backfill = Backfill(
        spark, job_folder, MetricSettings(statistics=(Statistic.PRICE,))
    )
    invalid_payloads = ["{", buy(TS=0)]
    backfill.run(
        records(spark, [*invalid_payloads, buy(TS=T0 - 7, P=1), buy(TS=T0 + 100, P=1)])
    )
    corrected_df = records(spark, [*invalid_payloads, buy(TS=T0 - 7, P=2)])
    backfill.run(corrected_df, DateRange(at(0).date(), at(0).date()))
    results_df = backfill.results.read().select("window_end", "metric_value")
    assert_rows_equal(results_df, [(at(-5), 1.0), (at(0), 2.0)])
    skipped_df = backfill.skipped.read().select("record_id", "reason")
    assert_rows_equal(skipped_df, [(0, "not_json"), (1, "untimed")])


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2024, 3, 2), date(2024, 3, 1))


def test_merge_keeps_latest_version_and_is_idempotent(spark, job_folder):
    table = TradeTable(spark, job_folder)
    table.merge_history(
        history(spark, [{"trade_id": "tied"}, {"trade_id": "newer"}, {}])
    )
    messages = [
        buy(ID="tied", RTS=T0),
        buy(ID="newer", RTS=T0 - 1),
        buy(ID="new", P=3),
        buy(),
    ]
    for _ in range(2):
        table.merge_records(records(spark, messages))
        assert_rows_equal(
            table.read().select("trade_id", "price", "origin"),
            [
                ("tied", None, "topic"),
                ("newer", 100.0, "history"),
                ("new", 3.0, "topic"),
            ],
        )
        unidentified_df = table.unidentified().select("origin", "source_id")
        assert_rows_equal(unidentified_df, [("history", 2), ("topic", 3)])


def test_incremental_merge_does_not_rewrite_files_of_unaffected_days(spark, job_folder):
    table = TradeTable(spark, job_folder)
    seconds_per_day = 86_400
    daily_trades = [
        {"trade_id": str(i), "rts": T0 + i * seconds_per_day} for i in range(3)
    ]
    table.merge_history(history(spark, daily_trades))
    first_day_file, *_ = files_before = sorted(table.read().inputFiles())
    table.merge_records(records(spark, [buy(ID="1", RTS=T0 + 2 * seconds_per_day)]))
    assert set(files_before) & set(table.read().inputFiles()) == {first_day_file}
    origins_df = table.read().select("trade_id", "origin")
    assert_rows_equal(origins_df, [("0", "history"), ("1", "topic"), ("2", "history")])


@pytest.mark.parametrize(
    "name",
    [
        "window_summary_rollup",
        "decode_trade_messages",
        "bad_record_quarantine",
        "bad_record_gate",
        "payload_validate_echo",
        "distinct_trades_estimate",
        "configured_metrics",
    ],
)
def test_job_can_be_rerun_in_same_folder(spark, odd_dir, job_folder, name):
    jobs()[name](spark, odd_dir, folder=job_folder)
    first_df = read_last_run(spark, job_folder)
    jobs()[name](spark, odd_dir, folder=job_folder)
    second_df = read_last_run(spark, job_folder)
    assert (
        first_df.count() == second_df.count() > 0
        and first_df.inputFiles() != second_df.inputFiles()
    )


def test_deduplicating_previous_output_replaces_it_without_losing_rows(
    spark, job_folder
):
    duplicates = [
        {"trade_id": "7", "rts": rts, "ccseq": 5} for rts in (None, T0 + 1, T0, T0)
    ]
    first_df = write_deduplicated(history(spark, [*duplicates, {}, {}]), job_folder)
    assert_rows_equal(
        first_df.select("row_id", "ccseq", "copies"),
        [(2, 5, 4), (4, None, 1), (5, None, 1)],
    )
    second_df = write_deduplicated(first_df, job_folder)
    assert_rows_equal(second_df.select("row_id", "copies"), [(2, 1), (4, 1), (5, 1)])


def test_restating_late_buys_updates_only_affected_windows_and_is_idempotent(
    spark, job_folder
):
    windows = RestatedWindows(spark, job_folder)
    buys_df = history(
        spark, [{"total": 10.0}, {"ts": T0 + 295, "rts": T0 + 400, "total": 21.0}]
    )
    windows.publish(buys_df)
    on_time_rows = [(at(end), 1, 10, 1, 10) for end in range(5, 301, 5)]
    assert_rows_equal(windows.read(), on_time_rows)
    added_rows = [(at(end), 0, 0, 1, 21) for end in range(305, 596, 5)]
    for _ in range(2):
        windows.restate(buys_df)
        assert_rows_equal(
            windows.read(), [*on_time_rows[:-1], (at(300), 1, 10, 2, 15), *added_rows]
        )


def test_every_record_is_accepted_or_quarantined_by_reason(spark, job_folder):
    accepted_df, quarantined_df = ingest_records(
        records(spark, [buy(), None, "{}", "{}"]), job_folder
    )
    assert_rows_equal(accepted_df.select("record_id", "payload"), [(0, buy())])
    assert_rows_equal(
        quarantined_df.select("record_id", "payload"), [(1, None), (2, "{}"), (3, "{}")]
    )
    partitions = {
        folder.name
        for folder in Path(job_folder, "run=1/verdict=quarantined").iterdir()
    }
    assert partitions == {"reason=not_json", "reason=no_type"}


def test_ingest_with_fail_policy_reports_bad_record_partition_and_offset(
    spark, job_folder
):
    with pytest.raises(PySparkException, match="partition 0, offset 1"):
        ingest_records(records(spark, [buy(), "{}"]), job_folder, BadRecordPolicy.FAIL)


def test_bad_record_gate_counts_match_quarantined_records(spark, odd_dir, job_folder):
    report_df = bad_record_gate(spark, odd_dir, job_folder)
    quarantine_counts = (
        spark.read.parquet(job_folder).groupBy("partition_no").count().collect()
    )
    assert_rows_equal(
        report_df.filter("NOT passed").select("partition_no", "bad_records"),
        quarantine_counts,
    )


def test_bad_record_gate_with_fail_policy_raises_error_with_report(spark, odd_dir):
    with pytest.raises(BadRecordsError) as exc_info:
        bad_record_gate(spark, odd_dir, policy=BadRecordPolicy.FAIL)
    first_row = exc_info.value.report.orderBy("partition_no").first()
    assert str(exc_info.value).endswith(
        f"partition 0, offset {first_row.first_bad_offset}"
    )


def test_invalid_metric_specs_are_skipped_and_reported(spark):
    invalid_specs = {
        "unknown_stat": {"stat_name": "median"},
        "unknown_amount_field": {"stat_name": "avg", "amount_field": "qty"},
        "window_below_one_second": {"stat_name": "max", "window_s": 0},
        "slide_below_one_second": {"stat_name": "max", "slide_s": -5},
    }
    rows = [
        {"metric_key": reason} | settings for reason, settings in invalid_specs.items()
    ]
    values_df, skipped_df = metrics_by_spec(
        history(spark, [{}]), create_df(spark, METRIC_SPECS.schema, rows)
    )
    assert values_df.isEmpty()
    assert_rows_equal(
        skipped_df.select("metric_key", "reason"),
        [(reason, reason) for reason in invalid_specs],
    )
