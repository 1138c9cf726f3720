"""Trip features, cleaning rules and zone enrichment on hand-built rows."""

import datetime as dt
import math

import pytest

from tripline.operators import cleaning, enrich, summaries
from tripline.schemas import SILVER_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA

BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=dt.datetime(2023, 1, 2, 10, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2023, 1, 2, 10, 10, 0),
    passenger_count=1.0,
    trip_distance=2.0,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=1,
    DOLocationID=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=13.5,
    congestion_surcharge=0.0,
    airport_fee=0.0,
)

# Zone rows made up for the test: a repeated id, missing-value tokens, an
# untrimmed borough and an extra column.
ZONES = [
    (1, "Harborview", "Pier One", "Core Zone"),
    (2, "Westmoor", "Hill", "Outer Zone"),
    (3, "N/A", "", "N/A"),
    (4, "Unknown", "NA", "Airports"),
    (5, "Eastbrook ", "Bay", "Outer Zone"),
    (57, "Southfield", "Foundry Park", "Outer Zone"),
    (57, "Southfield", "Foundry Park Annex", "Outer Zone"),
]


def trip(**changes):
    row = dict(BASE)
    for k, v in changes.items():
        if k == "seconds":
            row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + dt.timedelta(seconds=v)
        else:
            row[k] = v
    return tuple(row[c] for c in TRIP_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def zones_df(spark):
    return spark.createDataFrame(ZONES, ZONE_SCHEMA)


CASES = [
    ("base", {}, True),
    ("zero duration", {"seconds": 0}, False),
    ("negative duration", {"seconds": -60}, False),
    ("one day", {"seconds": 86400}, False),
    ("just under a day", {"seconds": 86399}, True),
    ("half second, no distance", {"seconds": 0.5, "trip_distance": 0.0}, True),
    ("fare zero", {"fare_amount": 0.0}, False),
    ("fare negative", {"fare_amount": -5.0}, False),
    ("fare null", {"fare_amount": None}, False),
    ("fare nan", {"fare_amount": float("nan")}, False),
    ("no passengers", {"passenger_count": 0.0}, False),
    ("seven passengers", {"passenger_count": 7.0}, False),
    ("passengers null", {"passenger_count": None}, False),
    ("passengers nan", {"passenger_count": float("nan")}, False),
    ("six passengers", {"passenger_count": 6.0}, True),
    ("fractional passengers", {"passenger_count": 1.5}, True),
    ("100 mph", {"seconds": 3600, "trip_distance": 100.0}, False),
    ("just under 100 mph", {"seconds": 3600, "trip_distance": 99.99}, True),
    ("distance zero", {"trip_distance": 0.0}, True),
    ("distance negative", {"trip_distance": -1.0}, True),
    ("distance null", {"trip_distance": None}, False),
    ("distance nan", {"trip_distance": float("nan")}, False),
    ("tip null", {"tip_amount": None}, True),
    ("tip nan", {"tip_amount": float("nan")}, True),
    ("vendor null", {"VendorID": None}, True),
    ("pickup zone unmatched", {"PULocationID": 266}, True),
    ("payment zero", {"payment_type": 0}, True),
    ("payment null", {"payment_type": None}, True),
    ("pickup null", {"tpep_pickup_datetime": None}, False),
]


@pytest.mark.parametrize("name,changes,kept", CASES, ids=[c[0] for c in CASES])
def test_cleaning_edge_cases(spark, name, changes, kept):
    out = cleaning.silver_trips(trips_df(spark, [trip(**changes)]), zones_df(spark)).collect()
    assert (len(out) == 1) == kept


def test_base_row_features(spark):
    row = cleaning.trip_features(trips_df(spark, [trip()])).first()
    assert row.trip_duration_minutes == 10.0
    assert row.average_speed_mph == pytest.approx(12.0)
    assert row.tip_percentage == pytest.approx(20.0)
    assert row.time_of_day == "Morning" and row.pickup_hour == 10


def test_features_at_zero_divisors_are_null(spark):
    rows = cleaning.trip_features(
        trips_df(spark, [trip(seconds=0), trip(fare_amount=0.0), trip(tip_amount=float("nan"))])
    ).collect()
    assert rows[0].average_speed_mph is None
    assert rows[1].tip_percentage is None
    assert math.isnan(rows[2].tip_percentage)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_duration_ignores_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [trip(tpep_pickup_datetime=dt.datetime(2023, 3, 12, 2, 30), seconds=3600)]
        out = cleaning.silver_trips(trips_df(spark, rows), zones_df(spark)).first()
        assert out.trip_duration_minutes == 60.0
        assert out.time_of_day == "Night"
        assert cleaning.trip_features(trips_df(spark, rows)).first().pickup_hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "hour,period",
    [(4, "Night"), (5, "Morning"), (11, "Morning"), (12, "Afternoon"), (16, "Afternoon"),
     (17, "Evening"), (20, "Evening"), (21, "Night"), (0, "Night")],
)
def test_time_of_day_edges(spark, hour, period):
    start = dt.datetime(2023, 1, 2, hour, 0)
    row = cleaning.trip_features(trips_df(spark, [trip(tpep_pickup_datetime=start, seconds=600)])).first()
    assert row.time_of_day == period


def test_zone_cleaning_and_fan_out(spark):
    clean = {(r.zone_id, r.zone): r for r in enrich.clean_zone_lookup(zones_df(spark)).collect()}
    assert clean[(3, None)].borough is None and clean[(3, None)].service_zone is None
    assert clean[(4, None)].borough == "Unknown"
    assert clean[(5, "Bay")].borough == "Eastbrook "
    rows = enrich.trips_with_zones(trips_df(spark, [trip(PULocationID=57, DOLocationID=57)]), zones_df(spark)).collect()
    assert len(rows) == 4
    assert {(r.pickup_zone, r.dropoff_zone) for r in rows} == {
        (a, b) for a in ("Foundry Park", "Foundry Park Annex") for b in ("Foundry Park", "Foundry Park Annex")
    }


def test_silver_columns_and_pass_through(spark):
    silver = cleaning.silver_trips(trips_df(spark, [trip()]), zones_df(spark))
    assert silver.columns == SILVER_COLUMNS
    row = silver.first()
    assert (row.pickup_borough, row.dropoff_borough) == ("Harborview", "Westmoor")
    assert row.total_amount == 13.5 and row.store_and_fwd_flag == "N"


def test_zone_lookup_from_csv_nulls_tokens(spark, scratch_dir):
    path = f"{scratch_dir}/zones.csv"
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,N/A,"Pier, One",Core Zone\n2,NA,,N/A\n3,Unknown,nan,Airports\n4,Eastbrook ,  Bay,Outer Zone\n')
    from tripline.sources.tables import read_zone_lookup

    rows = {r.zone_id: r for r in enrich.clean_zone_lookup(read_zone_lookup(spark, path)).collect()}
    assert rows[1].borough is None and rows[1].zone == "Pier, One"
    assert rows[2].borough is None and rows[2].zone is None and rows[2].service_zone is None
    assert rows[3].borough == "Unknown" and rows[3].zone is None
    assert rows[4].borough == "Eastbrook " and rows[4].zone == "  Bay"


def test_summaries_follow_counting_rules(spark):
    rows = [
        trip(),
        trip(VendorID=None, fare_amount=20.0),
        trip(PULocationID=266),
        trip(payment_type=0, tip_amount=float("nan")),
        trip(tip_amount=float("nan")),
    ]
    silver = cleaning.silver_trips(trips_df(spark, rows), zones_df(spark))
    hourly = summaries.gold_hourly_summary(silver).collect()
    assert [(r.hour_of_day, r.total_trips) for r in hourly] == [(10, 4)]
    assert hourly[0].average_fare == pytest.approx(12.0)
    boroughs = summaries.gold_borough_summary(silver).collect()
    assert [(r.pickup_borough, r.number_of_trips) for r in boroughs] == [("Harborview", 3)]
    payments = summaries.gold_payment_summary(silver).collect()
    assert [(r.payment_type_name, r.total_trips) for r in payments] == [("Credit card", 3)]
    # 20, 10 (the row without a vendor still enters the mean) and 20; NaN skipped.
    assert payments[0].average_tip_percentage == pytest.approx(50.0 / 3)


def test_unknown_summary_name_fails_before_work(spark):
    silver = cleaning.silver_trips(trips_df(spark, [trip()]), zones_df(spark))
    with pytest.raises(ValueError):
        summaries.gold_summaries_long(silver, ["hourly", "weekly"])


def test_rejected_reasons_in_rule_order(spark):
    rows = [trip(seconds=0, fare_amount=0.0), trip(fare_amount=-1.0, passenger_count=0.0), trip(passenger_count=9.0), trip(seconds=60, trip_distance=50.0), trip()]
    got = [r.reject_reason for r in cleaning.rejected_trips(trips_df(spark, rows)).collect()]
    assert got == ["duration", "fare", "passengers", "speed"]
    counts = {r.rule: r.failing_rows for r in cleaning.cleaning_rule_counts(trips_df(spark, rows)).collect()}
    assert counts == {"duration": 1, "fare": 2, "passengers": 2, "speed": 2, "any": 4}


def test_conform_parses_text_timestamps(spark):
    from tripline.sources.tables import conform_trips

    raw = spark.createDataFrame(
        [("2", "2023-01-02 10:00:00", "2023-01-02 10:10:00.5", "1", "2.5")],
        "VendorID string, tpep_pickup_datetime string, tpep_dropoff_datetime string, payment_type string, fare_amount string",
    )
    out = conform_trips(raw)
    assert out.schema == TRIP_SCHEMA
    row = out.first()
    assert row.tpep_dropoff_datetime == dt.datetime(2023, 1, 2, 10, 10, 0, 500000)
    assert (row.VendorID, row.payment_type, row.fare_amount, row.tip_amount) == (2, 1, 2.5, None)
    bad = spark.createDataFrame([("yesterday",)], "tpep_pickup_datetime string")
    with pytest.raises(Exception):
        conform_trips(bad).collect()


def test_null_pickup_is_night_before_filtering(spark):
    row = cleaning.trip_features(trips_df(spark, [trip(tpep_pickup_datetime=None)])).first()
    assert row.time_of_day == "Night" and row.trip_duration_minutes is None and row.pickup_hour is None


def test_files_with_drifted_types_read_together(spark, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from tripline.sources.tables import read_trip_files

    base = trips_df(spark, [trip(), trip(passenger_count=2.0)])
    # Made up for the test: an older upload with integer passengers and no airport_fee.
    base.withColumn("passenger_count", F.col("passenger_count").cast("long")).drop("airport_fee").coalesce(1).write.parquet(f"{scratch_dir}/old")
    base.coalesce(1).write.parquet(f"{scratch_dir}/new")
    files = [
        os.path.join(folder, f)
        for folder in (f"{scratch_dir}/old", f"{scratch_dir}/new")
        for f in os.listdir(folder)
        if f.endswith(".parquet")
    ]
    df = read_trip_files(spark, files)
    assert df.schema == TRIP_SCHEMA
    rows = sorted(((r.passenger_count, r.airport_fee) for r in df.collect()), key=repr)
    assert rows == sorted([(1.0, None), (1.0, 0.0), (2.0, None), (2.0, 0.0)], key=repr)


def test_duplicates_treat_negative_zero_nan_and_null_as_equal(spark):
    from tripline.operators import profiling

    rows = [
        trip(fare_amount=0.0), trip(fare_amount=-0.0),
        trip(tip_amount=float("nan")), trip(tip_amount=float("nan")),
        trip(VendorID=None), trip(VendorID=None),
        trip(trip_distance=7.0),
    ]
    got = sorted(r.copies for r in profiling.raw_trip_duplicates(trips_df(spark, rows)).collect())
    assert got == [2, 2, 2]
