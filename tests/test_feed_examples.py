"""Check raw message reports against hand-computed examples. All messages are synthetic."""

from random import Random

from tests.comparison import assert_rows_equal
from tests.rows import ABSENT, T0, at, buy, create_df, make_record_rows
from tickpane.plans.feed.backlog import bucket_records
from tickpane.sources.tables import (
    FEED_FRAMES,
    FEED_REQUESTS,
    GROUP_COMMITS,
    STORE_WRITES,
    TOPIC_RECORDS,
)

ALPHA, BETA = "0~Alpha~BTC~USD", "0~Beta~BTC~USD"
SUBSCRIPTION_TABLES = {
    FEED_REQUESTS: [
        (1, 1, at(10), "SubAdd", [ALPHA, ALPHA, None, "0~~BTC~USD", "0~Idle~BTC~USD"]),
        (2, 1, at(20), "SubAdd", [ALPHA]),
        (3, 1, at(0), "subadd", [BETA]),
        (4, 2, at(0), "SubAdd", [ALPHA]),
        (5, 3, at(0), "SubAdd", None),
    ],
    FEED_FRAMES: [
        (1, 1, at(9), buy(ID="a", TOTAL=1000)),
        *2 * [(2, 1, at(10), buy(TYPE=0, TOTAL=4.9))],
        (3, 2, at(11), buy(ID="a", TOTAL=9.9)),
        (4, 1, at(12), buy(ID="a", TOTAL=500)),
        (5, 3, at(13), buy()),
        (6, 1, at(14), buy(M="Beta")),
        (7, 1, at(14), buy(M="")),
        (8, 1, at(14), buy(M=ABSENT)),
    ],
}


def test_subscription_filter_keeps_frames_only_once_their_session_subscribes(run_job):
    subscribed_df = run_job("subscription_filter", SUBSCRIPTION_TABLES).drop("payload")
    assert_rows_equal(
        subscribed_df,
        [(2, 1, ALPHA, at(10)), (3, 2, ALPHA, at(0)), (4, 1, ALPHA, at(10))],
    )


def test_channels_are_classified_as_malformed_unrequested_idle_or_live(run_job):
    expected = [
        ("0~~BTC~USD", 1, 1, at(14), "malformed"),
        (BETA, 0, 1, at(14), "unrequested"),
        ("0~Idle~BTC~USD", 1, 0, None, "idle"),
        (ALPHA, 2, 5, at(13), "live"),
    ]
    assert_rows_equal(run_job("subscription_coverage", SUBSCRIPTION_TABLES), expected)


def test_trades_are_deduplicated_to_first_subscribed_frame(run_job):
    expected = [("Alpha", at(end), 2, (4 + 9) // 2) for end in range(15, 311, 5)]
    assert_rows_equal(
        run_job("subscribed_market_metrics", SUBSCRIPTION_TABLES), expected
    )


def test_consumer_backlog_counts_unread_records_at_commit_time(run_job):
    rng = Random(3)
    offsets = sorted(rng.sample(range(6000), 4000))
    records = [(n, n % 2, n, at((n + rng.randrange(90)) / 2000), "") for n in offsets]
    commits = [
        (f"group{n}", n % 3, rng.choice(offsets), rng.choice(records)[3])
        for n in range(20)
    ]
    expected = []
    for group, partition, committed_offset, committed_at in commits:
        unread = [
            arrived_at
            for _, record_partition, offset, arrived_at, _ in records
            if record_partition == partition
            and offset >= committed_offset
            and arrived_at <= committed_at
        ]
        expected.append(
            (
                group,
                partition,
                committed_at,
                committed_offset,
                len(unread),
                min(unread, default=None),
            )
        )
    superseded_commits = [
        (*commit[:2], offset, commit[3]) for commit in commits for offset in (None, -1)
    ]
    tables = {TOPIC_RECORDS: records, GROUP_COMMITS: commits + superseded_commits}
    assert_rows_equal(run_job("consumer_backlog", tables), expected)


def test_single_record_buckets_are_used_only_near_a_commit(spark):
    records_df = create_df(
        spark, TOPIC_RECORDS.schema, make_record_rows(2560 * [(0, "")])
    )
    commits_df = create_df(spark, GROUP_COMMITS.schema, [("desk", 0, 300, at(1))])
    assert_rows_equal(
        bucket_records(commits_df, records_df).groupBy("records").count(),
        [(256, 9), (1, 256)],
    )


def test_relay_reconciliation_reports_lost_and_duplicated_frames(run_job):
    frames = [
        (1, 1, at(5), "lost"),
        (2, 1, at(6), ""),
        (3, 1, at(7), "ok"),
        (3, 1, at(7), "ok"),
    ]
    records = make_record_rows(
        [(4, "lost"), (5, ""), (8, ""), (9, "ok"), (9, "stray"), (9, None)]
    )
    report_df = run_job(
        "relay_reconciliation", {FEED_FRAMES: frames, TOPIC_RECORDS: records}
    )
    assert_rows_equal(
        report_df, [(1, at(5), 1, 0, "lost"), (2, at(6), 1, 2, "doubled")]
    )


def test_partition_load_reports_offset_gaps_and_peak_load(run_job):
    records = [
        (1, 0, 10, at(0), "é"),
        (2, 0, 11, at(4.9), None),
        (3, 0, 15, at(5), "abc"),
    ]
    report_df = run_job(
        "topic_partition_load", {TOPIC_RECORDS: [*records, (4, 1, 7, at(0), "")]}
    )
    assert_rows_equal(
        report_df, [(0, 3, 5, 10, 15, 3, 2, 1.5), (1, 1, 0, 7, 7, 0, 1, 0.5)]
    )


def test_lateness_is_measured_against_trades_that_arrived_strictly_earlier(run_job):
    trades = [(0, T0 + 100), (0, T0), (1, T0 + 95), (2, str(T0 + 99)), (3, 0)]
    records = make_record_rows((arrival, buy(TS=ts)) for arrival, ts in trades)
    report_df = run_job("lateness_allowance_report", {TOPIC_RECORDS: records})
    assert_rows_equal(
        report_df.filter("late_trades > 0"),
        [(0, 4, 2, 0.5), (1, 4, 1, 0.25), (2, 4, 1, 0.25)],
    )


def test_message_types_are_compared_as_strings(run_job):
    payloads = ['{"TYPE":0}', '{"TYPE":"0"}', '{"TYPE":0.0}', None]
    records = make_record_rows(
        [*((59, payload) for payload in payloads), (60, '{"type":"0"}')]
    )
    expected = [
        (at(0), "0", 2, 22, 0.5),
        (at(0), "0.0", 1, 12, 0.25),
        (at(0), None, 1, 0, 0.25),
    ]
    report_df = run_job("message_type_mix", {TOPIC_RECORDS: records})
    assert_rows_equal(report_df, [*expected, (at(60), None, 1, 12, 1.0)])


def test_coercion_audit_classifies_amounts_into_six_forms(run_job):
    records = make_record_rows(
        [(0, buy(Q=-1, P="2.5", TOTAL="-1e300")), (0, buy(Q=None, P="NaN"))]
    )
    forms = [("Q", "number", 1), ("P", "quoted", 0), ("TOTAL", "too_large", 1)]
    forms += [("Q", "null", 0), ("P", "unusable", 0), ("TOTAL", "absent", 0)]
    expected = [
        ("Alpha", field, form, 1, negative_count)
        for field, form, negative_count in forms
    ]
    assert_rows_equal(
        run_job("amount_coercion_audit", {TOPIC_RECORDS: records}), expected
    )


def test_field_profile_uses_last_value_of_each_top_level_key(run_job):
    payloads = [
        '{"TYPE":"0","P":1,"P":"1"}',
        '{"TYPE":"0","x":{"Q":1}}',
        '{"TYPE":"9"}',
    ]
    expected = [
        (None, "TYPE", "string", 2, 1.0, at(0), at(1), True),
        (None, "P", "string", 1, 0.5, at(0), at(0), True),
        (None, "x", "object", 1, 0.5, at(1), at(1), False),
    ]
    profile_df = run_job(
        "message_field_census", {TOPIC_RECORDS: make_record_rows(enumerate(payloads))}
    )
    assert_rows_equal(profile_df, expected)


def test_dashboard_shows_latest_write_until_30_minute_expiry(run_job):
    writes = [(2, "k", "new", at(0), at(0)), (1, "k", "tied", at(0), at(0))]
    writes += 2 * [(3, "k", "late", at(-5), at(120))]
    fresh = [("k", at(poll_ts), "new", at(0), False) for poll_ts in (0, 60)]
    regressed = [
        ("k", at(poll_ts), "late", at(-5), True)
        for poll_ts in range(120, 120 + 1800, 60)
    ]
    assert_rows_equal(
        run_job("dashboard_series", {STORE_WRITES: writes}), fresh + regressed
    )
