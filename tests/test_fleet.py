import datetime as dt

import numpy as np
import pandas as pd
import pytest

from conftest import tables
from tripline.operators import fleet
from tripline.sources.tables import TripTables

PICKUP, DROPOFF = fleet.PICKUP, fleet.DROPOFF


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def trips(spark, request):
    return TripTables(spark, tables(request.param)).trips()


@pytest.fixture(scope="module")
def served(trips):
    return fleet.served_trips(trips).toPandas()


def test_idle_gaps(trips, served):
    rows = []
    for vendor, own in served.dropna(subset="VendorID").groupby("VendorID"):
        pickups, dropoffs = np.sort(own[PICKUP].to_numpy()), own[DROPOFF].to_numpy()
        at = np.searchsorted(pickups, dropoffs)
        gaps = np.append(pickups, np.datetime64("NaT"))[at] - dropoffs
        rows.append(pd.DataFrame({"VendorID": vendor, "pickup_date": own[PICKUP].dt.date.to_numpy(), "gap": gaps / np.timedelta64(1, "m")}))
    expected = pd.concat(rows).groupby(["VendorID", "pickup_date"])["gap"].agg(["size", "count", "mean", "max"])
    found = fleet.vendor_idle_gaps(trips).toPandas().set_index(["VendorID", "pickup_date"]).sort_index()
    assert found.index.tolist() == expected.index.tolist()
    assert np.allclose(found.to_numpy(float), expected.to_numpy(float), equal_nan=True)


def test_peak_trips(trips, served):
    expected = set()
    for vendor, own in served.dropna(subset="VendorID").groupby("VendorID"):
        begin, end = own[PICKUP].to_numpy(), own[DROPOFF].to_numpy()
        days = {d for a, b in zip(begin, end) for d in pd.date_range(pd.Timestamp(a).normalize(), pd.Timestamp(b) - pd.Timedelta(1, "us"))}
        for day in days:
            first, last = np.datetime64(day), np.datetime64(day + pd.Timedelta(days=1))
            moments = np.unique(np.append(begin[(begin >= first) & (begin < last)], first))
            under_way = np.array([((begin <= m) & (end > m)).sum() for m in moments])
            at = int(under_way.argmax())
            expected.add((vendor, day.date(), under_way[at], pd.Timestamp(moments[at]).to_pydatetime()))
    assert {tuple(r) for r in fleet.vendor_peak_trips(trips).collect()} == expected


def test_expected_fares(trips, served):
    found = fleet.expected_fares(trips).toPandas()
    assert len(found) == len(served)
    for code, own in served.groupby("RatecodeID", dropna=False):
        rows = np.c_[np.ones(len(own)), own["trip_distance"], own["trip_duration_minutes"]]
        rows = rows / np.maximum(np.abs(rows).max(axis=0), 1e-9)
        fares = rows @ np.linalg.lstsq(rows, own["fare_amount"], rcond=None)[0]
        same = found["RatecodeID"].isna() if pd.isna(code) else found["RatecodeID"] == code
        assert np.allclose(np.sort(fares), np.sort(found.loc[same, "expected_fare"]))


def test_forecast_depends_on_history_alone(trips, served):
    forecast = lambda rows: {tuple(r)[:2]: r["predicted_trips"] for r in fleet.zone_demand_forecast(rows).collect()}
    found = forecast(trips)
    start = np.datetime64(fleet.FORECAST_START)
    past = served[(served[PICKUP] >= np.datetime64(fleet.HISTORY_START)) & (served[PICKUP] < start)]
    assert len(found) == past["PULocationID"].nunique() * 168 and min(found.values()) >= 0
    assert found == forecast(trips.where(trips[PICKUP] < fleet._at(fleet.FORECAST_START)))
    assert max(t for _, t in found) == dt.datetime(2023, 1, 31, 23)


def test_trips_are_not_gathered_by_rate_code(spark, trips):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fleet.expected_fares(trips)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
