"""Check dashboard polls of a last-write-wins store against a replay of synthetic writes."""

import random

from tests.comparison import assert_rows_equal
from tests.rows import at
from tickpane.sources.tables import STORE_WRITES

DAY = 86_400


def test_values_and_regressions_carry_across_day_boundaries_and_idle_days(run_job):
    rng = random.Random(0)
    midnights = (0, DAY, 5 * DAY)
    writes = [
        (
            rng.choice(midnights) + rng.randrange(-2400, 2400, 20),
            write_id,
            rng.choice("ab"),
        )
        for write_id in range(40)
    ]
    window_ends = [rng.randrange(100) for _ in writes]
    expected = []
    for poll_ts in (
        midnight + offset for midnight in midnights for offset in range(-2400, 4200, 60)
    ):
        for key in "ab":
            prior_writes = [
                (ts, write_id)
                for ts, write_id, k in writes
                if k == key and ts <= poll_ts
            ]
            if prior_writes and poll_ts < max(prior_writes)[0] + 1800:
                _, latest_id = max(prior_writes)
                is_regressed = any(
                    window_ends[i] > window_ends[latest_id] for _, i in prior_writes
                )
                expected.append(
                    (
                        key,
                        at(poll_ts),
                        str(latest_id),
                        at(window_ends[latest_id]),
                        is_regressed,
                    )
                )
    rows = [
        (write_id, key, str(write_id), at(window_ends[write_id]), at(ts))
        for ts, write_id, key in writes
    ]
    assert_rows_equal(run_job("dashboard_series", {STORE_WRITES: rows}), expected)
