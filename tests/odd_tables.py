"""Generate small tables of edge-case feed data: nulls, duplicates, ties and extreme values.

All data is synthetic, including the deliberately corrupted payloads. The trades are skewed, with
over a third on one instrument, and the timestamps span midnight and a daylight saving transition.
"""

import json
import math
from random import Random

from tests.rows import T0, at
from tickpane.operators.decode import FIELDS
from tickpane.sources.tables import (
    FEED_FRAMES,
    FEED_REQUESTS,
    GROUP_COMMITS,
    METRIC_SPECS,
    METRIC_STORE,
    STORE_WRITES,
    TOPIC_RECORDS,
    TRADE_HISTORY,
    SourceTable,
)

_INT64_MAX = 2**63 - 1
_PREMIUMS = {
    "Alpha": 1.0,
    "Beta": 1.0007,
    "Gamma": 0.9989,
    "Delta": 1.043,
    "Zéta": 0.961,
}
_PRICES = {
    ("BTC", "USD"): 50_000.0,
    ("USD", "BTC"): 0.00002,
    ("AAA", "USD"): 12.5,
    ("AAA", "BTC"): 0.00025,
    ("BBB", "AAA"): 3.0,
    ("BBB", "CCC"): 0.4,
    ("XXX", "YYY"): 7.0,
}
_EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -3.9,
    1e-20,
    2.5e7,
    9.1e18,
    9.3e18,
    1e300,
    math.nan,
    math.inf,
    -math.inf,
]
_EDGE_CASE_TIMES = [None, 0, -5, T0 * 1000, _INT64_MAX]
_EDGE_CASE_VALUES = {
    "msg_type": [None, "2", "999", "00", ""],
    "market": [None, "", "alpha", "Alpha ", "A~B"],
    "fsym": [None, "btc", "USD"],
    "tsym": [None, "USD ", "BTC"],
    "flags": [None, "", "6", "02", " 2", "18", "buy", "99999999999"],
    "trade_id": [None, "", "7", "07"],
    "ts": _EDGE_CASE_TIMES,
    "qty": _EDGE_CASE_AMOUNTS,
    "price": _EDGE_CASE_AMOUNTS,
    "total": _EDGE_CASE_AMOUNTS,
    "rts": _EDGE_CASE_TIMES,
    "ccseq": [None, -1, 0, 2**16 - 1, 2**16, 2**32, 2**48 + 1, _INT64_MAX],
    "tsns": [None, -1, 1_000_000_000],
    "rtsns": [None, -1, 2_500_000_000],
}
_EDGE_CASE_JSON_VALUES = [
    None,
    "n/a",
    "NaN",
    "1,204.50",
    " 7",
    "+7",
    "7.",
    True,
    [2],
    {"P": 1},
    2.0,
]
_MALFORMED_PAYLOADS = [
    "",
    " ",
    "pong",
    "7",
    "null",
    "[1, {}]",
    "{}",
    '{"type":"0"}',
    "{'TYPE':'0'}",
]
_HEARTBEAT = '{"TYPE":"999","MESSAGE":"PULSE"}'


def generate_edge_case_tables(seed: int = 1) -> dict[SourceTable, list[dict]]:
    """Generate rows for every source table. Streaming tables are sorted by arrival time."""
    rng = Random(seed)
    hourly_bursts = [
        3600 * rng.randint(-21, 20) + rng.randrange(420) for _ in range(2500)
    ]
    archive = _generate_trades(rng, sorted(hourly_bursts))
    two_bursts = [rng.choice([-200, 500]) + rng.randrange(330) for _ in range(700)]
    frames = _generate_frames(rng, sorted(two_bursts))
    records = _generate_records(rng, frames)
    return {
        TRADE_HISTORY: [
            trade | {"row_id": row_id} for row_id, trade in enumerate(archive)
        ],
        FEED_FRAMES: sorted(
            frames + rng.sample(frames, 40), key=lambda row: row["received_at"]
        ),
        TOPIC_RECORDS: records,
        FEED_REQUESTS: [_generate_request(rng, request_id) for request_id in range(40)],
        GROUP_COMMITS: [_generate_commit(rng, records) for _ in range(150)],
        STORE_WRITES: rng.choices(
            [_write(rng, write_id) for write_id in range(200)], k=300
        ),
        METRIC_STORE: [
            {"metric_key": "k", "metric_value": "stale", "window_end": None},
            {"metric_key": "K", "metric_value": "newest", "window_end": at(10**6)},
            {"metric_key": "k ", "metric_value": "tied", "window_end": at(95)},
            {"metric_key": "unowned", "metric_value": "x", "window_end": None},
        ],
        METRIC_SPECS: [_generate_metric_spec(rng, spec_id) for spec_id in range(24)],
    }


def _generate_trades(rng: Random, seconds: list[int]) -> list[dict]:
    """Generate one trade per receive time, with some resends, corrections and edge-case values."""
    trades, sequence_numbers = [], {}
    for second in seconds:
        market = rng.choice(list(_PREMIUMS))
        pair = rng.choice(list(_PRICES))
        if rng.random() < 0.4:
            market, pair = "Alpha", ("BTC", "USD")
        sequence_numbers[market, pair] = sequence_numbers.get(
            (market, pair), 50
        ) + rng.choice([1] * 9 + [4])
        price = _PRICES[pair] * _PREMIUMS[market] * rng.uniform(0.998, 1.002)
        qty = round(rng.uniform(0.01, 3), 3)
        ts = T0 + second - rng.choice([0, 0, 0, 1, 2, 3, -2, -12, 10, 11, 400])
        trade = {
            "msg_type": "0",
            "market": market,
            "fsym": pair[0],
            "tsym": pair[1],
            "flags": str(rng.choice([1, 2, 2, 4]) + (8 if pair[0] == "USD" else 0)),
            "trade_id": rng.choice([str(len(trades)), f"{ts}00{rng.randrange(2)}"]),
            "ts": ts,
            "qty": qty,
            "price": price,
            "total": qty * price,
            "rts": T0 + second,
            "ccseq": sequence_numbers[market, pair],
            "tsns": rng.choice([None, 0, 999, 487_000_500]),
            "rtsns": rng.choice([None, 199_000_000]),
        }
        if trades and rng.random() < 0.1:
            trade = rng.choice(trades[-400:]) | rng.choice([{}, {"rts": T0 + second}])
        fields_to_corrupt = [name for name in trade if rng.random() < 0.03]
        trades.append(
            trade
            | {name: rng.choice(_EDGE_CASE_VALUES[name]) for name in fields_to_corrupt}
        )
    return trades


def _generate_payload(rng: Random, trade: dict) -> str:
    message = {
        FIELDS[name].key: value for name, value in trade.items() if value is not None
    }
    key = rng.choice(list(message))
    message[key] = rng.choices(
        [message[key], str(message[key]), rng.choice(_EDGE_CASE_JSON_VALUES)], [6, 1, 2]
    )[0]
    text = json.dumps(message, separators=(",", ":"), ensure_ascii=False)
    variants = [
        json.dumps(message, indent=1, sort_keys=True),
        json.dumps({"extra": {"TYPE": "9", "list": [[], {}, 'a":b']}} | message),
        '{"P":1,"TYPE":"9",' + text[1:],
        text.replace('"TYPE":"0"', '"TYPE":0').replace('"F":"2"', '"F":2'),
        text.replace('"TYPE":"0"', '"TYPE":0.0'),
        text.replace("BTC", "\\u0042TC").replace('"TS"', '"\\u0054S"'),
        text[: rng.randrange(len(text))],
        text + rng.choice([" \n", "x", "{}", ","]),
        rng.choice(_MALFORMED_PAYLOADS),
    ]
    return rng.choices([text, rng.choice(variants), _HEARTBEAT], [6, 3, 1])[0]


def _generate_frames(rng: Random, seconds: list[int]) -> list[dict]:
    return [
        {
            "frame_id": frame_id,
            "session_id": rng.choice([1, 1, 1, 2, 3]),
            "received_at": at(second + rng.choice([0, 0, 0.25, 0.999999])),
            "payload": _generate_payload(rng, trade),
        }
        for frame_id, (second, trade) in enumerate(
            zip(seconds, _generate_trades(rng, seconds), strict=True)
        )
    ]


def _generate_records(rng: Random, frames: list[dict]) -> list[dict]:
    """Generate topic records from frames, with some delayed, duplicated or dropped."""
    delays = [
        at(delay) - at(0) for delay in (0, 0, 0, 0.001, 0.5, 2, -1, 60, 60.000001)
    ]
    arrivals = [(at(-900), _HEARTBEAT), (at(3), None), (at(1100), None)] + [
        (frame["received_at"] + rng.choice(delays), frame["payload"])
        for frame in frames
        for _ in range(rng.choice([0, 2] + [1] * 15))
    ]
    return [
        {
            "record_id": index * 7919 % 10_007,
            "partition_no": rng.choice([0, 0, 0, 1, 2]),
            "offset_no": 1000 + (index ^ 5),
            "arrived_at": arrived_at,
            "payload": payload,
        }
        for index, (arrived_at, payload) in enumerate(
            sorted(arrivals, key=lambda row: row[0])
        )
    ]


def _generate_request(rng: Random, request_id: int) -> dict:
    channels = [
        f"0~{market}~{fsym}~{tsym}" for market in _PREMIUMS for fsym, tsym in _PRICES
    ]
    edge_case_channels = [
        None,
        "",
        "0~Alpha~BTC",
        "0~~BTC~USD",
        "0~A~B~BTC~USD",
        "0~Idle~BTC~USD",
    ]
    subs = [channels[0], *rng.choices(channels + edge_case_channels, k=15)]
    return {
        "request_id": request_id,
        "session_id": rng.choice([1, 2, 4]),
        "sent_at": at(rng.randrange(-300, 600)),
        "verb": rng.choice(["SubAdd"] * 5 + ["subadd", "SubRemove", None]),
        "subs": rng.choice([subs] * 6 + [[], None]),
    }


def _generate_commit(rng: Random, records: list[dict]) -> dict:
    return {
        "group_name": rng.choice(["test", "test", "Test", "other"]),
        "partition_no": rng.choice([0, 0, 0, 1, 9]),
        "next_offset": rng.choice(
            [None, 0, 10**6] + [rng.choice(records)["offset_no"]] * 9
        ),
        "committed_at": rng.choice(records[::12])["arrived_at"],
    }


def _write(rng: Random, write_id: int) -> dict:
    return {
        "write_id": write_id,
        "metric_key": rng.choice(
            ["k", "k", "k", "K", "k ", "new", f"rare{write_id % 9}"]
        ),
        "metric_value": str(write_id),
        "window_end": rng.choice([None, at(95), at(5 * rng.randrange(20))]),
        "written_at": at(rng.choice([0, 4000]) + 20 * rng.randrange(40)),
    }


def _generate_metric_spec(rng: Random, spec_id: int) -> dict:
    fsym, tsym = rng.choice(
        [("BTC", "USD")] * 3 + [("AAA", "USD"), ("BTC", None), ("USD",) * 2]
    )
    window_configs = [
        (None, None),
        (7, 5),
        (20, 60),
        (3600, 900),
        (45, 20),
        (0, 5),
        (60, -1),
        (None, 90),
    ]
    window_s, slide_s = window_configs[spec_id % len(window_configs)]
    return {
        "spec_id": spec_id,
        "metric_key": f"metric{spec_id % 5}",
        "fsym": fsym,
        "tsym": tsym,
        "direct_flag": rng.choice(["2", "2", "1", None]),
        "reversed_flag": rng.choice(["10", "2", None]),
        "stat_name": rng.choice(["avg", "max"] * 4 + ["AVG", None]),
        "amount_field": rng.choice([None, None, "TOTAL", "P", "Q", "qty"]),
        "window_s": window_s,
        "slide_s": slide_s,
    }
