"""The hourly view counts each trip once, whatever the batch run covers."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brute import classify
from conftest import assert_same_rows, tables
from tripline.operators import cleaning
from tripline.plans.speed import lambda_hourly_view
from tripline.sources.tables import TripTables
from tripline.streaming import hourly_view as hv
from tripline.streaming import speed_layer as sl
from tripline.streaming.topic import message_stream

NOW = {"availableNow": True}


def mean(values):
    values = [v for v in values if v is not None and v == v]
    return sum(values) / len(values) if values else None


def published(payloads):
    """(pickup, fare, minutes) of each different accepted payload that has a pickup."""
    for text in set(payloads):
        status, _, fare = classify(text)
        if status != "accepted":
            continue
        trip = json.loads(text)
        pickup, minutes = trip.get("tpep_pickup_datetime"), trip.get("trip_duration_minutes")
        try:
            pickup = dt.datetime.fromisoformat(pickup)
        except (TypeError, ValueError):
            continue
        try:
            minutes = None if isinstance(minutes, bool) else float(minutes)
        except (TypeError, ValueError):
            minutes = None
        yield pickup, fare, minutes


def expected(silver, payloads, end):
    hours = defaultdict(list)
    for r in silver:
        if r.tpep_pickup_datetime < end:
            hours[r.tpep_pickup_datetime.hour].append((r.VendorID is not None, 0, r.fare_amount, r.trip_duration_minutes))
    for pickup, fare, minutes in published(payloads):
        if pickup >= end:
            hours[pickup.hour].append((1, 1, fare, minutes))
    return [(h, sum(r[0] for r in rows), sum(r[1] for r in rows), mean([r[2] for r in rows]), mean([r[3] for r in rows])) for h, rows in hours.items()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_view_of_the_tables(spark, scale):
    t = TripTables(spark, tables(scale))
    silver = cleaning.silver_trips(t.trips(), t.zones()).select("VendorID", "tpep_pickup_datetime", "fare_amount", "trip_duration_minutes")
    payloads = [r.payload for r in t.messages().select("payload").collect()]
    found = [tuple(r) for r in lambda_hourly_view(spark, tables(scale)).collect()]
    assert_same_rows(found, expected(silver.collect(), payloads, dt.datetime(2023, 1, 25)))


def test_newer_runs_take_over_and_resent_trips_count_once(spark, scratch_dir):
    # Messages made up for the test.
    def message(day, hour, fare=10.0, **more):
        return json.dumps({"VendorID": 1, "fare_amount": fare, "tpep_pickup_datetime": f"2023-01-{day:02}T{hour:02}:30:00", "trip_duration_minutes": 6, **more})

    texts = [message(1, 5), message(2, 5, 20.0), message(3, 5, 30.0), message(3, 7), message(3, 7), '{"VendorID": 1, "fare_amount": 5}']
    outputs = sl.Outputs(f"{scratch_dir}/out")
    for k in range(2):  # the second half arrives later, and repeats a payload of the first
        rows = [(i, dt.datetime(2023, 1, 4), text) for i, text in enumerate(texts) if k == 0 or i in (0, 4)]
        spark.createDataFrame(rows, "msg_offset long, published_at timestamp_ntz, payload string").write.mode("append").parquet(f"{scratch_dir}/topic")
        sl.await_all([hv.start_published_hours(message_stream(spark, f"{scratch_dir}/topic"), outputs, NOW)])

    def view():
        return sorted(tuple(r) for r in hv.read_hours(spark, outputs).collect())

    assert view() == [(5, 3, 3, 20.0, 6.0), (7, 1, 1, 10.0, 6.0)]
    trips = [(2, dt.datetime(2023, 1, day, 5, 15), 40.0, 8.0) for day in (1, 2, 3)]
    silver = spark.createDataFrame(trips, "VendorID long, tpep_pickup_datetime timestamp_ntz, fare_amount double, trip_duration_minutes double")
    hv.take_batch_run(silver, dt.datetime(2023, 1, 2), outputs)
    assert view() == [(5, 3, 2, 30.0, pytest.approx(20 / 3)), (7, 1, 1, 10.0, 6.0)]
    hv.take_batch_run(silver, dt.datetime(2023, 1, 4), outputs)
    assert view() == [(5, 3, 0, 40.0, 8.0)]
    hv.take_batch_run(silver.where(F.lit(False)), dt.datetime(2023, 1, 3), outputs)
    assert view() == [(5, 1, 1, 30.0, 6.0), (7, 1, 1, 10.0, 6.0)]
    with pytest.raises(ValueError):
        hv.take_batch_run(silver, dt.datetime(2023, 1, 2, 0, 30), outputs)
