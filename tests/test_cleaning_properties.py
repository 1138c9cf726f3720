"""Property test: the silver filter agrees with plain-Python cleaning rules on random rows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripline.operators import cleaning
from tripline.schemas import TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA

odd_doubles = st.one_of(
    st.none(),
    st.sampled_from([0.0, -0.0, 1.0, 6.0, 7.0, 1.5, -5.0, 99.99, 100.0, float("nan"), float("inf"), -float("inf")]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
)
seconds = st.one_of(
    st.sampled_from([0, -60, 0.5, 60, 3600, 86399, 86400, 86400 * 3]),
    st.floats(min_value=-1e5, max_value=2e5, allow_nan=False),
)


@st.composite
def trip_rows(draw):
    pickup = dt.datetime(2023, 1, 1) + dt.timedelta(seconds=draw(st.integers(0, 31 * 86400)))
    secs = draw(seconds)
    dropoff = pickup + dt.timedelta(microseconds=round(secs * 1e6))
    return dict(
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=dropoff,
        passenger_count=draw(odd_doubles),
        trip_distance=draw(odd_doubles),
        fare_amount=draw(odd_doubles),
        tip_amount=draw(odd_doubles),
    )


def kept(row) -> bool:
    minutes = (row["tpep_dropoff_datetime"] - row["tpep_pickup_datetime"]) / dt.timedelta(microseconds=1) / 1e6 / 60
    d, f, p = row["trip_distance"], row["fare_amount"], row["passenger_count"]
    speed = None if minutes == 0 or d is None else d / (minutes / 60)

    def ok(x, test):
        return x is not None and not math.isnan(x) and test(x)

    return (
        0 < minutes < 1440
        and ok(f, lambda x: x > 0)
        and ok(p, lambda x: 1 <= x <= 6)
        and ok(speed, lambda x: x < 100)
    )


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(trip_rows(), min_size=40, max_size=120))
def test_silver_filter_matches_plain_python(spark, rows):
    full = []
    for i, r in enumerate(rows):
        values = dict.fromkeys(TRIP_COLUMNS)
        values.update(r, VendorID=i, PULocationID=1, DOLocationID=1, payment_type=1)
        full.append(tuple(values[c] for c in TRIP_COLUMNS))
    zones = spark.createDataFrame([(1, "Harborview", "Pier", "Core Zone")], ZONE_SCHEMA)
    silver = cleaning.silver_trips(spark.createDataFrame(full, TRIP_SCHEMA), zones)
    got = sorted(r.VendorID for r in silver.select("VendorID").collect())
    assert got == [i for i, r in enumerate(rows) if kept(r)]
