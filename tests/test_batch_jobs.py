"""Batch jobs: outputs written, replaced on a rerun, and readable as promised."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from tripline.operators import cleaning, summaries
from tripline.plans import reports
from tripline.sources.tables import TripTables


def _exact_rank_ok(values, candidate, q, tolerance_rows):
    values = sorted(values)
    lo = sum(1 for v in values if v < candidate)
    hi = sum(1 for v in values if v <= candidate)
    target = q * len(values)
    return lo - tolerance_rows <= target <= hi + tolerance_rows


def test_approx_quantiles_within_rank_bound(spark):
    t = TripTables(spark, tables("sf0.01"))
    s = cleaning.silver_trips(t.trips(), t.zones()).withColumn("h", F.hour("tpep_pickup_datetime"))
    fares = {}
    for r in s.select("h", "fare_amount").collect():
        fares.setdefault(r.h, []).append(r.fare_amount)
    for r in reports.approx_fare_quantiles_by_hour(spark, tables("sf0.01")).collect():
        v = fares[r.hour_of_day]
        assert r.trips == len(v)
        tol = max(1, 0.01 * len(v))
        assert _exact_rank_ok(v, r.p50_fare, 0.5, tol) and _exact_rank_ok(v, r.p90_fare, 0.9, tol)


def test_approx_median_duration_within_rank_bound(spark):
    t = TripTables(spark, tables("odd"))
    s = cleaning.silver_trips(t.trips(), t.zones()).where("pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL")
    groups = {}
    for r in s.select("pickup_borough", "dropoff_borough", "trip_duration_minutes").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    out = reports.approx_median_duration_by_borough_pair(spark, tables("odd")).collect()
    assert len(out) == len(groups)
    for r in out:
        v = groups[(r.pickup_borough, r.dropoff_borough)]
        assert r.trips == len(v)
        assert _exact_rank_ok(v, r.median_minutes, 0.5, max(1, 0.01 * len(v)))


def test_approx_distinct_pairs_within_five_percent(spark):
    t = TripTables(spark, tables("sf0.1"))
    s = cleaning.silver_trips(t.trips(), t.zones())
    exact = {
        r.h: r.n
        for r in s.groupBy(F.hour("tpep_pickup_datetime").alias("h"))
        .agg(F.count_distinct(F.coalesce(F.col("PULocationID"), F.lit(-1)), F.coalesce(F.col("DOLocationID"), F.lit(-1))).alias("n"))
        .collect()
    }
    for r in reports.approx_distinct_zone_pairs_by_hour(spark, tables("sf0.1")).collect():
        assert abs(r.approx_zone_pairs - exact[r.hour_of_day]) <= 0.05 * exact[r.hour_of_day]


def test_gold_long_matches_parts(spark):
    t = TripTables(spark, tables("sf0.001"))
    s = cleaning.silver_trips(t.trips(), t.zones())
    long = summaries.gold_summaries_long(s)
    assert long.where("summary = 'hourly'").count() == summaries.gold_hourly_summary(s).count()
    assert long.where("summary = 'borough'").count() == summaries.gold_borough_summary(s).count()
    assert long.where("summary = 'payment'").count() == summaries.gold_payment_summary(s).count()


def test_resent_messages_match_a_plain_count(spark):
    from tripline.operators import messages as ops

    msgs = TripTables(spark, tables("sf0.01")).messages()
    offsets = {}
    for r in msgs.collect():
        offsets.setdefault(r.payload, []).append(r.msg_offset)
    expected = sorted((min(own), max(own), len(own)) for own in offsets.values() if len(own) > 1)
    found = ops.resent_messages(msgs)
    assert sorted((r["first_offset"], r["last_offset"], r["copies"]) for r in found.collect()) == expected and expected
