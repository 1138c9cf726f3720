"""Message status, vendor totals and topic reports."""

import datetime as dt
import json
import math

import pytest

from brute import classify, vendor_totals
from conftest import assert_same_rows, tables
from tripline.operators import messages as ops
from tripline.plans import speed
from tripline.schemas import MESSAGE_SCHEMA
from tripline.sources.tables import read_messages

# Messages made up for the test, one per rule, with the status each must get.
HAND_MESSAGES = [
    ('{"VendorID":1,"fare_amount":10.5}', "accepted"),
    ('{"VendorID":"1","fare_amount":"2.5"}', "accepted"),
    ('{"VendorID":2,"fare_amount":4,"tip_amount":NaN}', "accepted"),
    ('{"VendorID":0,"fare_amount":5}', "ignored"),
    ('{"fare_amount":5}', "ignored"),
    ('{"VendorID":1}', "ignored"),
    ('{"VendorID":1,"fare_amount":-3}', "ignored"),
    ('{"VendorID":1,"fare_amount":NaN}', "ignored"),
    ('{"VendorID":1,"fare_amount":null}', "rejected"),
    ('{"VendorID":1,"fare_amount":"abc"}', "rejected"),
    ("[1]", "rejected"),
    ('{"VendorID":1,"fare_amount":Infinity}', "rejected"),
    ('{"VendorID":1.0,"fare_amount":2}', "accepted"),
    ('{"VendorID":"0","fare_amount":2}', "ignored"),
    ('{"VendorID":1,"fare_amount":true}', "rejected"),
    ("oops", "rejected"),
]

# Further made-up edge forms: trailing junk, single quotes, truncation, empty text.
EXTRA_MESSAGES = [
    '{"VendorID": 1, "fare_amount": 3} trailing',
    "{'VendorID': 1, 'fare_amount': 3}",
    '{"VendorID": 1, "fare_amount": 3',
    "",
    "   ",
    '  {"VendorID": 2, "fare_amount": " 7.25 "}\n',
    '{"VendorID": 1.5, "fare_amount": 3}',
    '{"VendorID": true, "fare_amount": 3}',
    '{"VendorID": "abc", "fare_amount": 3}',
    '{"VendorID": null, "fare_amount": 3}',
    '{"VendorID": [1], "fare_amount": 3}',
    '{"VendorID": 2, "fare_amount": [3]}',
    '{"VendorID": 2, "fare_amount": {"v": 3}}',
    '{"VendorID": 2, "fare_amount": -Infinity}',
    '{"VendorID": 2, "fare_amount": "Infinity"}',
    '{"VendorID": 2, "fare_amount": "NaN"}',
    '{"VendorID": 2, "fare_amount": 1e400}',
    '{"VendorID": -3, "fare_amount": 1}',
    '{"VendorID": 2, "VendorID": 0, "fare_amount": 1}',
    "{}",
    '{"VendorID": 2, "fare_amount": 0}',
    '{"VendorID": 2, "fare_amount": "12"}',
]


def topic(spark, payloads):
    t0 = dt.datetime(2023, 2, 1)
    rows = [(i, t0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_hand_messages(spark):
    df = ops.message_status(topic(spark, [p for p, _ in HAND_MESSAGES]))
    got = {r.msg_offset: r.status for r in df.collect()}
    assert [got[i] for i in range(len(HAND_MESSAGES))] == [s for _, s in HAND_MESSAGES]
    totals = {
        r.VendorID: (r.messages, r.total_fare)
        for r in ops.vendor_fare_totals(ops.classify_messages(topic(spark, [p for p, _ in HAND_MESSAGES]))).collect()
    }
    assert totals == {1: (3, 15.0), 2: (1, 4.0)}
    counts = {s: sum(1 for _, x in HAND_MESSAGES if x == s) for s in ("accepted", "ignored", "rejected")}
    assert counts == {"accepted": 4, "ignored": 6, "rejected": 6}


def test_extra_forms_match_plain_python(spark):
    payloads = [p for p, _ in HAND_MESSAGES] + EXTRA_MESSAGES
    got = {r.msg_offset: (r.status, r.vendor_id, r.fare) for r in ops.message_status(topic(spark, payloads)).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == classify(p), p


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_matches_plain_python(spark, scale):
    msgs = read_messages(spark, f"{tables(scale)}/trip_messages.parquet")
    rows = [(r.msg_offset, r.payload) for r in msgs.collect()]
    expected = [(o, *classify(p)) for o, p in rows]
    actual = [tuple(r) for r in ops.message_status(msgs).collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vendor_totals_batch(spark, scale):
    msgs = read_messages(spark, f"{tables(scale)}/trip_messages.parquet")
    expected = [(v, n, t) for v, (n, t) in vendor_totals([(r.msg_offset, r.payload) for r in msgs.collect()]).items()]
    actual = [tuple(r) for r in speed.vendor_fare_totals_batch(spark, tables(scale)).collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("block_size", [7, 1 << 20])
def test_running_totals_match_sequential_sum(spark, block_size):
    msgs = read_messages(spark, f"{tables('sf0.01')}/trip_messages.parquet")
    running, expected = {}, []
    for o, p in sorted((r.msg_offset, r.payload) for r in msgs.collect()):
        status, v, fare = classify(p)
        if status == "accepted":
            running[v] = running.get(v, 0.0) + fare
            expected.append((o, v, fare, running[v]))
    actual = [tuple(r) for r in ops.vendor_running_totals(ops.classify_messages(msgs), block_size).collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("block_size", [5, 1 << 20])
def test_late_messages_by_blocks(spark, block_size):
    msgs = read_messages(spark, f"{tables('sf0.01')}/trip_messages.parquet")
    rows = sorted((r.msg_offset, r.published_at) for r in msgs.collect())
    expected, ahead = [], None
    for o, t in rows:
        if ahead is not None and ahead > t:
            expected.append((o, t, (ahead - t).total_seconds()))
        ahead = t if ahead is None else max(ahead, t)
    actual = [tuple(r) for r in ops.late_messages(msgs, block_size).collect()]
    assert expected and len(actual) == len(expected)
    assert_same_rows(actual, expected)


def test_vendor_keys_and_display(spark):
    # Totals made up for the test, some on rounding midpoints.
    totals = spark.createDataFrame(
        [(2, 1234.5), (1, 0.125), (7, 2.675), (6, 1e7 + 0.004)], "VendorID bigint, total_fare double"
    )
    rows = {r.key_name: r.total_display for r in ops.vendor_total_keys(totals).collect()}
    assert rows["realtime_fare:vendor:2"] == "1234.50"
    assert rows["realtime_fare:vendor:1"] in ("0.13", "0.12")
    assert rows["realtime_fare:vendor:7"] in ("2.68", "2.67")
    assert rows["realtime_fare:vendor:6"] == "10000000.00"


def test_field_profile_counts_types(spark):
    payloads = [
        '{"a": 1, "b": "x", "c": null}',
        '{"a": NaN, "b": [1], "d": {"e": 1}}',
        "[1]",
        "oops",
        '{"A": true, "b": 1, "b": "y", "b": [2]}',
    ]
    rows = {(r.field, r.json_type): r.messages for r in ops.message_field_profile(topic(spark, payloads)).collect()}
    assert rows == {
        ("a", "number"): 2,
        ("b", "string"): 1,
        ("c", "null"): 1,
        ("b", "array"): 2,
        ("d", "object"): 1,
        ("A", "boolean"): 1,
        (None, None): 2,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_profile_matches_plain_python(spark, scale):
    msgs = read_messages(spark, f"{tables(scale)}/trip_messages.parquet")
    counts = {}
    for r in msgs.collect():
        try:
            doc = json.loads(r.payload)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            counts[(None, None)] = counts.get((None, None), 0) + 1
            continue
        for k, v in doc.items():
            t = (
                "null" if v is None else "boolean" if isinstance(v, bool) else "number"
                if isinstance(v, (int, float)) else "string" if isinstance(v, str)
                else "array" if isinstance(v, list) else "object"
            )
            counts[(k, t)] = counts.get((k, t), 0) + 1
    actual = {(r.field, r.json_type): r.messages for r in ops.message_field_profile(msgs).collect()}
    assert actual == counts


def test_zone_totals_read_whole_numbers(spark):
    payloads = [
        '{"VendorID": 1, "fare_amount": 2, "PULocationID": 5}',
        '{"VendorID": 1, "fare_amount": 3, "PULocationID": "5"}',
        '{"VendorID": 1, "fare_amount": 4, "PULocationID": 5.0}',
        '{"VendorID": 1, "fare_amount": 5, "PULocationID": 5.5}',
        '{"VendorID": 1, "fare_amount": 6}',
        '{"VendorID": 0, "fare_amount": 7, "PULocationID": 5}',
    ]
    rows = {r.pickup_zone_id: (r.messages, r.total_fare) for r in ops.zone_fare_totals(ops.classify_messages(topic(spark, payloads))).collect()}
    assert rows == {5: (3, 9.0), None: (2, 11.0)}


def test_classification_has_no_python_udf(spark):
    plan = ops.message_status(topic(spark, ["{}"]))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_zone_totals_match_plain_python(spark, scale):
    msgs = read_messages(spark, f"{tables(scale)}/trip_messages.parquet")
    expected = {}
    for r in msgs.collect():
        status, _, fare = classify(r.payload)
        if status != "accepted":
            continue
        zone = json.loads(r.payload).get("PULocationID")
        z = None
        if isinstance(zone, (int, float, str)) and not isinstance(zone, bool):
            try:
                v = float(zone)
                z = int(v) if math.isfinite(v) and v == math.floor(v) else None
            except ValueError:
                z = None
        n, t = expected.get(z, (0, 0.0))
        expected[z] = (n + 1, t + fare)
    actual = [tuple(r) for r in ops.zone_fare_totals(ops.classify_messages(msgs)).collect()]
    assert_same_rows(actual, [(z, n, t) for z, (n, t) in expected.items()])


# Payloads made up for the test: text after the object, odd numbers, repeated keys, large ids.
EXACT_PAYLOADS = [
    '{"VendorID":1,"fare_amount":3}}',
    '{"VendorID":1,"fare_amount":3}{"x":1}',
    '{"VendorID":1,"fare_amount":3} junk }',
    '{"VendorID":1,"fare_amount":3},{"_end":1}',
    '{"VendorID":1,"fare_amount":"2.5f"}',
    '{"VendorID":1,"fare_amount":"0x1p3"}',
    '{"VendorID":1,"fare_amount":"NaN"}',
    '{"VendorID":"1d","fare_amount":2}',
    '{"VendorID":1,"fare_amount":2,"z":-INF}',
    '{"VendorID":1,"fare_amount":2,"z":"say -INF"}',
    '{"VendorID":1,"fare_amount":2,"z":{"a":1,"a":2}}',
    '{"VendorID":9007199254740993,"fare_amount":2}',
    '{"VendorID":"9223372036854775807","fare_amount":0.1}',
    '{"VendorID":99999999999999999999999,"fare_amount":3}',
    ' {"VendorID":"1.0","fare_amount":" 2.5 "} ',
]


def test_payloads_are_read_exactly(spark):
    from brute import classify

    rows = spark.createDataFrame(list(enumerate(EXACT_PAYLOADS)), "msg_offset long, payload string")
    found = {r[0]: tuple(r)[1:] for r in ops.message_status(rows).collect()}
    assert found == {k: classify(p) for k, p in enumerate(EXACT_PAYLOADS)}
    assert [found[k][0] for k in (0, 1, 2, 4, 8)] == ["rejected"] * 5 and found[11][1] == 9007199254740993


def test_topic_and_trip_checks_read_their_table_once(spark):
    from tripline.operators import profiling
    from tripline.sources.tables import TripTables

    t = TripTables(spark, tables("sf0.001"))
    for df in (ops.resent_messages(t.messages()), ops.message_field_profile(t.messages()), profiling.raw_trip_duplicates(t.trips())):
        assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
