"""Check decoding against a strict JSON parser. All payloads, valid or corrupted, are synthetic."""

import json
import math
import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from tests.rows import ABSENT, T0, at, buy, create_df, records
from tickpane.functions.payloads import payload_is_json, payload_is_regular
from tickpane.operators.decode import FIELDS, decode
from tickpane.operators.metrics import message_volume
from tickpane.operators.screening import bad_records, screen
from tickpane.plans.feed.ingest import pretty_print_frames, parse_trades
from tickpane.sources.tables import FEED_FRAMES

NOT_JSON = object()
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
REGULAR_FIELDS = {"ID": "7", "TS": T0, "Q": 0.5, "P": 1.25e-7, "TOTAL": 6.5, "RTS": T0}
EDGE_CASE_PAYLOADS = [
    '{"TYPE":0,"M":1.50,"P":"1e2"}',
    '{"TYPE":0.0,"M":true,"P":-0}',
    '{"TYPE":"9","TYPE":"0","M":"first","M":null}',
    '{"M":"P","x":"M","P":2,"MM":"longer key","aP":3}',
    '{"M":"","P":"NaN"}',
    '{"M":"a,b:c}{","P":1e999}',
    '{"M":"\\"P\\":7,","TYPE":"0"}',
    '{"\\u004d":"escaped key","P":"\\u0031"}',
    '{"M":"tab\\there \\ud83d\\ude00 😀","inner":{"M":"nested","P":5},"list":[{"P":6}]}',
    ' {\n"M" : "spaced" ,\t"P" : 1.5E+3 } \r\n',
    '{"M":"raw\ttab"}',
    '{"M":"a"}{"M":"b"}',
    '{"M":"a"},{"M":"b"}',
    '{"M":"a",}',
    '{"P":01}',
    '{"P":NaN}',
    '{"P":1.}',
    '{"P":truely}',
    "{'M':'a'}",
    '{M:"a"}',
    *["{}", "[]", "[1,]", "null", '"text"', "7", "7 7", "7],[7", "", " ", "\n"],
]


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return NOT_JSON


def as_string(value):
    if isinstance(value, bool):
        return json.dumps(value)
    return str(value) if isinstance(value, str) else None


def as_number(value):
    is_number = isinstance(value, str) and NUMBER.fullmatch(value)
    return float(value) if is_number and math.isfinite(float(value)) else None


def assert_decoded_strictly(spark, payloads):
    expected = []
    for record_id, payload in enumerate(payloads):
        parsed = parse(payload)
        members = parsed if isinstance(parsed, dict) else {}
        fields = (as_string(members.get("TYPE")), as_string(members.get("M")))
        price = as_number(members.get("P"))
        expected.append(
            (
                record_id,
                parsed is not NOT_JSON,
                isinstance(parsed, dict),
                *fields,
                price,
            )
        )
    decoded_df = decode(records(spark, payloads), "market", "price")
    columns = [
        "record_id",
        payload_is_json(),
        "is_object",
        "msg_type",
        "market",
        "price",
    ]
    assert_rows_equal(decoded_df.select(*columns), expected)


def generate_corrupted_payloads(count):
    rng = Random(7)
    valid_payloads = [
        buy(**REGULAR_FIELDS),
        buy(**REGULAR_FIELDS, TSNS=1, RTSNS=2),
        buy(P="7", M="Zéta"),
    ]
    payloads = []
    for payload in rng.choices(10 * valid_payloads + EDGE_CASE_PAYLOADS, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \n0-.ePM'])
            payload = (
                payload[:position] + inserted + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    # An unpaired surrogate is valid JSON, but cannot be encoded as UTF-8 for comparison.
    return [payload for payload in payloads if "\\ud" not in payload]


def test_edge_case_payloads_match_strict_parser(spark):
    assert_decoded_strictly(spark, EDGE_CASE_PAYLOADS)


def test_randomly_corrupted_payloads_match_strict_parser(spark):
    assert_decoded_strictly(spark, generate_corrupted_payloads(6000))


KEYS = st.sampled_from(["TYPE", "M", "P", "m", "other"]) | st.text(max_size=3)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=6),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=2),
    max_leaves=4,
)
OBJECT_TEXTS = st.builds(
    json.dumps,
    st.dictionaries(KEYS, VALUES, max_size=5),
    ensure_ascii=st.booleans(),
    separators=st.sampled_from([(",", ":"), (" ,\n", "\t: ")]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(OBJECT_TEXTS, min_size=30, max_size=30))
def test_generated_objects_match_strict_parser(spark, payloads):
    assert_decoded_strictly(spark, payloads)


def test_regular_flat_and_spaced_messages_decode_identically(spark):
    payloads, expected = [], []
    for ccseq, tsns, rtsns in product([None, 5], [None, 6], [None, 7]):
        regular = buy(
            **REGULAR_FIELDS,
            CCSEQ=ccseq or ABSENT,
            TSNS=tsns or ABSENT,
            RTSNS=rtsns or ABSENT,
        )
        payloads += (
            regular,
            regular.replace("{", '{"extra":1,'),
            regular.replace(",", ", "),
        )
        expected += 3 * [
            (
                "0",
                "Alpha",
                "BTC",
                "USD",
                "2",
                *REGULAR_FIELDS.values(),
                ccseq,
                tsns,
                rtsns,
            )
        ]
    messages_df = records(spark, payloads)
    assert messages_df.filter(payload_is_regular()).count() == 8
    assert_rows_equal(decode(messages_df, *FIELDS).select(*FIELDS), expected)


def test_large_payloads_are_fully_parsed(spark):
    extra_fields = {f"key{i}": i for i in range(20_000)}
    payloads = [
        buy(**extra_fields, P=1.5),
        buy(note='escaped "quotes" ' * 20_000, P=2.5),
        buy(book=[[i, {"P": 0}] for i in range(20_000)], P=3.5),
    ]
    assert_decoded_strictly(spark, [*payloads, *(payload[:-1] for payload in payloads)])


def test_deeply_nested_extra_field_does_not_invalidate_message(spark):
    payload = buy(P=7)[:-1] + ',"extra":' + 5000 * "[" + 5000 * "]" + "}"
    assert_rows_equal(
        screen(records(spark, [payload]), "price").select("price", "reason"),
        [(7.0, None)],
    )


def test_volume_is_truncated_total_or_zero_if_invalid(spark):
    cases = [
        (95.68158483, 95),
        ("71.8", 71),
        (-3.9, -3),
        (2**63 - 1, 2**63 - 1),
        (2**63, 0),
        (1e300, 0),
        *(
            (invalid_total, 0)
            for invalid_total in ("abc", "NaN", " 7", None, ABSENT, True, [7])
        ),
    ]
    decoded_df = decode(
        records(spark, [buy(TOTAL=total) for total, _ in cases]), v=message_volume()
    )
    expected = [(record_id, volume) for record_id, (_, volume) in enumerate(cases)]
    assert_rows_equal(decoded_df.select("record_id", "v"), expected)


def test_trade_timestamps_are_utc_with_microsecond_precision(spark):
    dst_gap_offset = 2 * 3600 + 1800
    cases = [
        ({"TS": T0 + dst_gap_offset, "TSNS": 487_000_999}, at(dst_gap_offset + 0.487)),
        ({"TS": str(T0), "TSNS": 1_000_000_000}, at(0)),
        *(({"TS": invalid_ts}, None) for invalid_ts in (0, T0 * 1000, float(T0), None)),
    ]
    trades_df = parse_trades(records(spark, [buy(**fields) for fields, _ in cases]))
    expected = [
        (record_id, traded_at) for record_id, (_, traded_at) in enumerate(cases)
    ]
    assert_rows_equal(trades_df.select("record_id", "traded_at"), expected)


@pytest.mark.parametrize("find", [bad_records, screen])
def test_record_is_rejected_only_if_malformed_or_missing_required_field(spark, find):
    cases = [
        (None, "not_json"),
        (buy() + "x", "not_json"),
        ("[1]", "not_object"),
        (buy(TYPE=ABSENT, type="0"), "no_type"),
        (buy(TYPE=ABSENT, inner={"TYPE": "0"}), "no_type"),
        (buy(TSYM=ABSENT, M="TSYM"), "no_symbol"),
        (buy(FSYM="USD", TSYM="BTC", F=ABSENT), "no_flag"),
        (buy(FSYM="AAA", F=ABSENT), None),
        (buy(TYPE=0.0, FSYM=ABSENT), None),
        (buy(TYPE=None), None),
        (buy(F=None, TOTAL="n/a"), None),
    ]
    rejected_df = find(records(spark, [payload for payload, _ in cases])).filter(
        "reason IS NOT NULL"
    )
    expected = [
        (record_id, reason) for record_id, (_, reason) in enumerate(cases) if reason
    ]
    assert_rows_equal(rejected_df.select("record_id", "reason"), expected)


def test_pretty_print_formats_valid_json_and_preserves_other_text(spark, odd_rows):
    payloads = [*EDGE_CASE_PAYLOADS, *(row["payload"] for row in odd_rows[FEED_FRAMES])]
    frames_df = create_df(
        spark, "frame_id bigint, payload string", 2 * list(enumerate(payloads))
    )
    rows = pretty_print_frames(frames_df).orderBy("frame_id").collect()
    for payload, row in zip(payloads, rows, strict=True):
        assert row.is_json == (parse(payload) is not NOT_JSON)
        assert row.line_count == row.echo.count("\n") + 1
        if row.is_json:
            assert json.dumps(parse(row.echo)) == json.dumps(parse(payload))
            assert indent_widths(row.echo) == indent_widths(
                json.dumps(parse(payload), indent=4)
            )
        else:
            assert row.echo == payload


def indent_widths(text):
    return [len(line) - len(line.lstrip(" ")) for line in text.split("\n")]


def test_filtering_decoded_fields_parses_json_only_once(spark):
    source_df = spark.range(1).select(col("id").cast("string").alias("payload"))
    trades_df = decode(source_df, "market", "price").filter(
        "market = 'Alpha' AND price > 1"
    )
    assert (
        trades_df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
        == 1
    )
