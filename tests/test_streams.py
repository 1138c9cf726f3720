"""Streaming jobs: totals equal the batch results however the input is split,
survive a restart, and do not change when a sink batch is replayed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brute import vendor_totals
from conftest import assert_same_rows, tables
from tripline.operators import cleaning, messages as ops, summaries
from tripline.plans import speed
from tripline.sources.keyed import read_latest, upsert_batch
from tripline.sources.tables import TripTables
from tripline.streaming import speed_layer as sl
from tripline.streaming import topic_metrics
from tripline.streaming import trips as trip_streams
from tripline.streaming.topic import message_stream

NOW = {"availableNow": True}


def stage(df, folder, parts):
    """Writes ``df`` into ``folder`` as ``parts`` separate appends (files)."""
    with_part = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        with_part.where(F.col("_part") == p).drop("_part").write.mode("append").parquet(folder)


def stage_in_order(df, folder, parts, order_col):
    """Writes ``df`` into ``folder`` as ``parts`` appends of consecutive ``order_col`` ranges."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    for p in range(parts):
        part = (F.col(order_col) >= lo + p * step) & (F.col(order_col) < lo + (p + 1) * step)
        df.where(part).write.mode("append").parquet(folder)


def expected_vendor_totals(spark, scale):
    msgs = TripTables(spark, tables(scale)).messages()
    return [(v, t) for v, (n, t) in vendor_totals([(r.msg_offset, r.payload) for r in msgs.collect()]).items()]


@pytest.mark.parametrize("parts,max_files", [(1, None), (5, 1), (4, 3)])
def test_speed_layer_independent_of_split(spark, scratch_dir, parts, max_files):
    msgs = TripTables(spark, tables("sf0.01")).messages()
    topic = f"{scratch_dir}/topic"
    stage(msgs, topic, parts)
    outputs = sl.Outputs(f"{scratch_dir}/out")
    sl.await_all(sl.start_speed_layer(message_stream(spark, topic, max_files), outputs, NOW))
    actual = [tuple(r) for r in sl.read_vendor_totals(spark, outputs).collect()]
    assert_same_rows(actual, expected_vendor_totals(spark, "sf0.01"))


def test_speed_layer_over_table_path(spark):
    actual = [tuple(r) for r in speed.speed_layer(spark, tables("odd")).collect()]
    assert_same_rows(actual, expected_vendor_totals(spark, "odd"))


@pytest.mark.parametrize("split", [0, 300, 1199, 5000])
def test_speed_layer_restart_continues_from_checkpoint(spark, scratch_dir, split):
    msgs = TripTables(spark, tables("sf0.01")).messages()
    topic = f"{scratch_dir}/topic"
    outputs = sl.Outputs(f"{scratch_dir}/out")
    msgs.where(F.col("msg_offset") < split).write.mode("append").parquet(topic)
    if split > 0:
        speed.run_speed_layer(spark, topic, outputs)
    msgs.where(F.col("msg_offset") >= split).write.mode("append").parquet(topic)
    speed.run_speed_layer(spark, topic, outputs)
    speed.run_speed_layer(spark, topic, outputs)
    actual = [tuple(r) for r in sl.read_vendor_totals(spark, outputs).collect()]
    assert_same_rows(actual, expected_vendor_totals(spark, "sf0.01"))
    rejects = sl.read_rejects(spark, outputs)
    expected_rejects = speed.message_status(spark, tables("sf0.01")).where("status = 'rejected'")
    assert rejects.count() == expected_rejects.count()
    assert rejects.select("msg_offset").distinct().count() == rejects.count()


def test_rejects_keep_payload_bytes(spark):
    rejects = {r.msg_offset: r.payload for r in speed.speed_layer_rejects(spark, tables("odd")).collect()}
    raw = {r.msg_offset: r.payload for r in TripTables(spark, tables("odd")).messages().collect()}
    assert rejects and all(raw[o] == p for o, p in rejects.items())


def test_keyed_upsert_replay_leaves_table_unchanged(spark, scratch_dir):
    path = f"{scratch_dir}/keyed"
    # Totals made up for the test.
    b0 = spark.createDataFrame([(1, 10.0), (2, 5.0)], "VendorID bigint, total_fare double")
    b1 = spark.createDataFrame([(1, 12.5)], "VendorID bigint, total_fare double")
    upsert_batch(b0, 0, path)
    upsert_batch(b1, 1, path)
    first = sorted(tuple(r) for r in read_latest(spark, path, ["VendorID"]).collect())
    upsert_batch(b1, 1, path)
    upsert_batch(b0, 0, path)
    again = sorted(tuple(r) for r in read_latest(spark, path, ["VendorID"]).collect())
    assert first == again == [(1, 12.5), (2, 5.0)]


def test_status_counts_stream(spark):
    actual = [tuple(r) for r in speed.stream_status_counts(spark, tables("odd")).collect()]
    expected = [tuple(r) for r in speed.message_status(spark, tables("odd")).groupBy("status").count().collect()]
    assert_same_rows(actual, expected)


def test_zone_totals_stream_equals_batch(spark, scratch_dir):
    from tripline.operators import messages as ops

    msgs = TripTables(spark, tables("sf0.01")).messages()
    expected = [tuple(r) for r in ops.zone_fare_totals(ops.classify_messages(msgs)).collect()]
    topic = f"{scratch_dir}/topic"
    stage(msgs, topic, 3)
    outputs = sl.Outputs(f"{scratch_dir}/out")
    sl.await_all([topic_metrics.start_zone_fare_totals(message_stream(spark, topic, 1), outputs, NOW)])
    actual = [
        tuple(r)
        for r in read_latest(
            spark, outputs.table("zone_fare_totals"), ["pickup_zone_id"],
            "pickup_zone_id bigint, messages bigint, total_fare double, batch_id bigint",
        ).collect()
    ]
    assert_same_rows(actual, expected)


def test_window_totals_stream_equals_batch(spark, scratch_dir):
    from tripline.operators import messages as ops

    msgs = TripTables(spark, tables("sf0.01")).messages()
    expected = [
        tuple(r)
        for r in ops.accepted(ops.classify_messages(msgs))
        .groupBy(F.col("vendor_id").alias("VendorID"), F.date_trunc("hour", "published_at").alias("w"))
        .agg(F.count(F.lit(1)), F.sum("fare"))
        .collect()
    ]
    topic = f"{scratch_dir}/topic"
    stage_in_order(msgs, topic, 4, "msg_offset")
    outputs = sl.Outputs(f"{scratch_dir}/out")
    sl.await_all([topic_metrics.start_vendor_window_totals(message_stream(spark, topic, 1), outputs, NOW)])
    actual = [
        tuple(r)
        for r in read_latest(
            spark, outputs.table("vendor_window_totals"), ["VendorID", "window_start"],
            "VendorID bigint, window_start timestamp_ntz, messages bigint, total_fare double, batch_id bigint",
        ).collect()
    ]
    assert_same_rows(actual, expected)


def test_late_message_counts_after_a_restart(spark, scratch_dir):
    # Two messages made up for the test; the second is published five hours late.
    t0 = dt.datetime(2023, 2, 3, 12, 0)
    rows1 = [(0, t0, '{"VendorID": 1, "fare_amount": 5}')]
    rows2 = [(1, t0 - dt.timedelta(hours=5), '{"VendorID": 1, "fare_amount": 7}')]
    topic = f"{scratch_dir}/topic"
    schema = "msg_offset bigint, published_at timestamp_ntz, payload string"
    outputs = sl.Outputs(f"{scratch_dir}/out")
    for rows in (rows1, rows2):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(topic)
        sl.await_all([topic_metrics.start_vendor_window_totals(message_stream(spark, topic), outputs, NOW)])
    got = sorted(
        (r.window_start, r.messages, r.total_fare)
        for r in read_latest(spark, outputs.table("vendor_window_totals"), ["VendorID", "window_start"]).collect()
    )
    assert got == [(dt.datetime(2023, 2, 3, 7, 0), 1, 7.0), (dt.datetime(2023, 2, 3, 12, 0), 1, 5.0)]


def test_dedup_totals_count_each_payload_once(spark, scratch_dir):
    msgs = TripTables(spark, tables("sf0.01")).messages()
    firsts = {}
    for r in msgs.collect():
        if r.payload not in firsts or r.msg_offset < firsts[r.payload]:
            firsts[r.payload] = r.msg_offset
    expected = [(v, t) for v, (n, t) in vendor_totals([(o, p) for p, o in firsts.items()]).items()]
    topic = f"{scratch_dir}/topic"
    stage(msgs, topic, 3)
    outputs = sl.Outputs(f"{scratch_dir}/out")
    sl.await_all([topic_metrics.start_dedup_vendor_totals(message_stream(spark, topic, 1), outputs, NOW)])
    # A restart with nothing new must not change the totals.
    sl.await_all([topic_metrics.start_dedup_vendor_totals(message_stream(spark, topic, 1), outputs, NOW)])
    actual = [
        tuple(r)
        for r in read_latest(spark, outputs.table("dedup_vendor_totals"), ["VendorID"]).collect()
    ]
    assert_same_rows(actual, expected)


def test_hourly_stream_equals_batch(spark, scratch_dir):
    t = TripTables(spark, tables("odd"))
    raw = f"{scratch_dir}/raw"
    stage(t.trips(), raw, 3)
    outputs = sl.Outputs(f"{scratch_dir}/out")
    for _ in range(2):
        q = trip_streams.start_hourly_summary(trip_streams.trip_stream(spark, raw, 1), t.zones(), outputs, NOW)
        sl.await_all([q])
    actual = [tuple(r) for r in trip_streams.read_hourly_summary(spark, outputs).collect()]
    expected = [tuple(r) for r in summaries.gold_hourly_summary(cleaning.silver_trips(t.trips(), t.zones())).collect()]
    assert_same_rows(actual, expected, ordered=True)


def test_daily_upsert_with_late_batch(spark, scratch_dir):
    t = TripTables(spark, tables("sf0.01"))
    trips = t.trips()
    raw = f"{scratch_dir}/raw"
    outputs = sl.Outputs(f"{scratch_dir}/out")
    early = F.col("tpep_pickup_datetime") < F.lit("2023-01-20").cast("timestamp_ntz")
    # Second batch holds later trips plus a share of early ones, which arrive late.
    late_share = F.pmod(F.xxhash64(*trips.columns), F.lit(3)) == 0
    trips.where(early & ~late_share).write.mode("append").parquet(raw)
    sl.await_all([trip_streams.start_daily_summary_upsert(trip_streams.trip_stream(spark, raw), t.zones(), outputs, NOW)])
    trips.where(~early | late_share).write.mode("append").parquet(raw)
    sl.await_all([trip_streams.start_daily_summary_upsert(trip_streams.trip_stream(spark, raw), t.zones(), outputs, NOW)])
    actual = [tuple(r) for r in trip_streams.read_daily_summary(spark, outputs).collect()]
    silver = cleaning.silver_trips(t.trips(), t.zones())
    expected = [
        tuple(r)
        for r in silver.groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
        .agg(F.count("VendorID"), F.sum("fare_amount"))
        .collect()
    ]
    assert_same_rows(actual, expected)


def test_serving_view_combines_both_sides(spark):
    rows = {r.VendorID: r for r in speed.serving_vendor_fares(spark, tables("sf0.01")).collect()}
    speed_totals = dict(expected_vendor_totals(spark, "sf0.01"))
    for v, r in rows.items():
        assert r.combined_fare == pytest.approx((r.batch_fare or 0.0) + (r.speed_fare or 0.0))
        if v in speed_totals:
            assert r.speed_fare == pytest.approx(speed_totals[v])
    assert set(speed_totals) <= set(rows)


def test_incremental_gold_equals_batch_and_replays_cleanly(spark, scratch_dir):
    from tripline.streaming import gold_incremental as gi

    t = TripTables(spark, tables("odd"))
    trips = t.trips()
    raw = f"{scratch_dir}/raw"
    outputs = sl.Outputs(f"{scratch_dir}/out")
    late = F.coalesce(F.col("passenger_count") >= 2, F.lit(False))
    for part in (trips.where(~late), trips.where(late)):
        part.write.mode("append").parquet(raw)
        sl.await_all([gi.start_gold_incremental(trip_streams.trip_stream(spark, raw), t.zones(), outputs, NOW)])
    expected = [tuple(r) for r in summaries.gold_summaries_long(cleaning.silver_trips(trips, t.zones())).collect()]
    first = [tuple(r) for r in gi.read_gold_long(spark, outputs).collect()]
    assert_same_rows(first, expected)
    # Replaying the last batch rewrites the same folders and leaves gold unchanged.
    gi.refresh_batch(t.zones(), outputs)(spark.read.parquet(raw).where(late), 1)
    assert_same_rows([tuple(r) for r in gi.read_gold_long(spark, outputs).collect()], expected)


def test_streamed_running_totals_match_sequential_sums(spark, scratch_dir):
    from brute import classify
    from tripline.streaming import running_totals

    msgs = TripTables(spark, tables("sf0.01")).messages()
    topic = f"{scratch_dir}/topic"
    outputs = sl.Outputs(f"{scratch_dir}/out")
    stage_in_order(msgs, topic, 3, "msg_offset")
    for _ in range(2):
        sl.await_all([running_totals.start_running_totals(message_stream(spark, topic, 1), outputs, NOW)])
    running, expected = {}, []
    for o, p in sorted((r.msg_offset, r.payload) for r in msgs.collect()):
        status, v, fare = classify(p)
        if status == "accepted":
            running[v] = running.get(v, 0.0) + fare
            expected.append((o, v, fare, running[v]))
    actual = [tuple(r) for r in running_totals.read_running_totals(spark, outputs).collect()]
    assert_same_rows(actual, expected)


def test_first_copies_of_batches_with_and_without_rows():
    import pandas as pd

    frames = [pd.DataFrame({"_payload_key": keys, "fare": range(len(keys))}) for keys in ([b"a", b"b", b"a"], [], [b"b", b"c"])]
    kept = list(topic_metrics.first_copies_per_partition()(frames))
    assert [list(f["_payload_key"]) for f in kept] == [[b"a", b"b"], [], [b"c"]]
    assert all(list(f.columns) == ["_payload_key", "fare"] for f in kept)


def test_running_totals_are_corrected_when_messages_come_late(spark, scratch_dir):
    from tripline.streaming import running_totals as rt

    msgs = TripTables(spark, tables("sf0.01")).messages()
    expected = [tuple(r) for r in ops.vendor_running_totals(ops.classify_messages(msgs)).collect()]
    outputs = sl.Outputs(f"{scratch_dir}/out")
    write = rt.add_batch(outputs, block_size=100)
    accepted = ops.accepted(ops.classify_messages(msgs)).select("msg_offset", F.col("vendor_id").alias("VendorID"), "fare").cache()
    # The latest offsets come first, the others mixed; one batch is replayed.
    late = [F.col("msg_offset") >= 900, (F.col("msg_offset") < 900) & (F.col("msg_offset") % 2 == 1), (F.col("msg_offset") < 900) & (F.col("msg_offset") % 2 == 0)]
    for batch_id in (0, 1, 1, 2):
        write(accepted.where(late[batch_id]), batch_id)
    assert_same_rows([tuple(r) for r in rt.read_running_totals(spark, outputs, block_size=100).collect()], expected)
    for first, last in ((450, 777), (500, None), (None, 99), (0, 0)):
        some = [r for r in expected if (first or 0) <= r[0] <= (10**9 if last is None else last)]
        assert_same_rows([tuple(r) for r in rt.read_running_totals(spark, outputs, first, last, 100).collect()], some)


def test_few_key_state_uses_few_partitions(spark, scratch_dir):
    import os

    outputs = sl.Outputs(f"{scratch_dir}/out")
    sl.await_all(sl.start_speed_layer(message_stream(spark, f"{tables('sf0.001')}/trip_messages.parquet"), outputs, NOW))
    parts = [p for p in os.listdir(f"{outputs.checkpoint('vendor_totals')}/state/0") if p.isdigit()]
    assert len(parts) == sl.FEW_KEYS_STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_window_start_is_wall_clock_hour_in_any_zone(spark, scratch_dir, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made up for the test: one message inside New York's spring-forward gap.
        rows = [(0, dt.datetime(2023, 3, 12, 2, 30, 5), '{"VendorID": 1, "fare_amount": 5}')]
        topic = f"{scratch_dir}/topic"
        spark.createDataFrame(rows, "msg_offset bigint, published_at timestamp_ntz, payload string").write.parquet(topic)
        outputs = sl.Outputs(f"{scratch_dir}/out")
        sl.await_all([topic_metrics.start_vendor_window_totals(message_stream(spark, topic), outputs, NOW)])
        got = [r.window_start for r in read_latest(spark, outputs.table("vendor_window_totals"), ["VendorID", "window_start"]).collect()]
        assert got == [dt.datetime(2023, 3, 12, 2, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dedup_with_one_hot_payload(spark, scratch_dir):
    # Made up for the test: one payload repeated in every file, next to distinct ones.
    hot = '{"VendorID": 2, "fare_amount": 10.0}'
    rows = [(i, dt.datetime(2023, 2, 1), hot if i % 3 else f'{{"VendorID": 1, "fare_amount": {i}}}') for i in range(600)]
    schema = "msg_offset bigint, published_at timestamp_ntz, payload string"
    topic = f"{scratch_dir}/topic"
    for lo in range(0, 600, 200):
        spark.createDataFrame(rows[lo:lo + 200], schema).repartition(3).write.mode("append").parquet(topic)
    outputs = sl.Outputs(f"{scratch_dir}/out")
    sl.await_all([topic_metrics.start_dedup_vendor_totals(message_stream(spark, topic, 1), outputs, NOW)])
    got = {r.VendorID: r.total_fare for r in read_latest(spark, outputs.table("dedup_vendor_totals"), ["VendorID"]).collect()}
    assert got == {2: 10.0, 1: float(sum(i for i in range(600) if i % 3 == 0 and i > 0))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_are_exactly_the_rejected_offsets(spark, scale):
    from brute import classify

    raw = {r.msg_offset: r.payload for r in TripTables(spark, tables(scale)).messages().collect()}
    expected = sorted((o, p) for o, p in raw.items() if classify(p)[0] == "rejected")
    assert sorted(tuple(r) for r in speed.speed_layer_rejects(spark, tables(scale)).collect()) == expected


def test_served_keys_match_plain_python_totals(spark):
    from decimal import ROUND_HALF_UP, Decimal

    expected = {
        f"realtime_fare:vendor:{v}": (t, str(Decimal(repr(t)).quantize(Decimal("0.01"), ROUND_HALF_UP)))
        for v, t in expected_vendor_totals(spark, "sf0.01")
    }
    rows = {r.key_name: (r.total_fare, r.total_display) for r in speed.vendor_total_keys(spark, tables("sf0.01")).collect()}
    assert rows.keys() == expected.keys()
    for k, (total, display) in rows.items():
        assert total == pytest.approx(expected[k][0])
        assert display == expected[k][1]


def test_speed_layer_in_continuous_mode(spark, scratch_dir):
    outputs = sl.Outputs(f"{scratch_dir}/out")
    topic = f"{tables('sf0.01')}/trip_messages.parquet"
    classifier, totals = sl.start_speed_layer(message_stream(spark, topic), outputs, {"processingTime": "1 second"})
    try:
        classifier.processAllAvailable()
        totals.processAllAvailable()
    finally:
        classifier.stop()
        totals.stop()
    actual = [tuple(r) for r in sl.read_vendor_totals(spark, outputs).collect()]
    assert_same_rows(actual, expected_vendor_totals(spark, "sf0.01"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_holds_every_object_typed(spark, scratch_dir, scale):
    import json
    from decimal import Decimal

    from brute import _number
    from tripline.streaming import archive

    msgs = TripTables(spark, tables(scale)).messages()
    outputs = sl.Outputs(f"{scratch_dir}/out")
    stage_in_order(msgs, f"{scratch_dir}/topic", 3, "msg_offset")
    for _ in range(2):
        sl.await_all([archive.start_archive(message_stream(spark, f"{scratch_dir}/topic", 1), outputs, NOW)])
    found = {r["msg_offset"]: r.asDict() for r in archive.read_archive(spark, outputs).collect()}
    rejects = {r["msg_offset"] for r in archive.read_archive(spark, outputs, rejects=True).collect()}
    for r in msgs.collect():
        try:
            doc = json.loads(r["payload"], parse_float=Decimal)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            assert r["msg_offset"] in rejects
            continue
        row = found.pop(r["msg_offset"])
        assert row["payload"] == r["payload"] and row["published_at"] == r["published_at"]
        for field in archive.FIELDS:
            value, kind = doc.get(field.name), field.dataType.simpleString()
            if kind in ("double", "bigint"):
                value = _number(value)
                value = float(value) if kind == "double" and value is not None else value
                if kind == "bigint":
                    value = int(value) if value is not None and value == value and value == int(value) else None
            elif not isinstance(value, str):
                value = None
            elif kind == "timestamp_ntz":
                value = dt.datetime.fromisoformat(value)
            assert row[field.name] == value or (value != value and row[field.name] != row[field.name]), (field.name, value)
    assert not found
