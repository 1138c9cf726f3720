"""Corrected versions of an upload: only changed dates are built again, and all ends up in line."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, tables
from tripline.functions import trips as fx
from tripline.operators import cleaning, summaries
from tripline.plans import revisions
from tripline.sources.tables import TripTables


def plain(rows):
    return Counter(str(tuple(r)) for r in rows.collect())


def assert_in_line(spark, root, trips, zones):
    fresh = cleaning.silver_trips(trips, zones)
    assert plain(revisions.read_silver(spark, root).drop("pickup_date")) == plain(fresh)
    for name in ("hourly", "borough", "payment"):
        got = [tuple(r) for r in revisions.read_gold(spark, root, name).collect()]
        assert_same_rows(got, [tuple(r) for r in summaries.gold_summary(fresh, name).collect()])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_revision_equals_a_fresh_build(spark, scratch_dir, scale):
    t = TripTables(spark, tables(scale))
    trips, zones = t.trips(), t.zones()
    # A correction made up for the test: one date vanishes, one has dearer trips, one has each trip twice.
    date = fx.pickup_date()
    days = [r[0] for r in trips.groupBy(date).count().orderBy(F.desc("count"), date).limit(3).collect()]
    gone, dearer, doubled = days
    revised = trips.where(date != F.lit(gone)).withColumn("fare_amount", F.col("fare_amount") + F.when(date == F.lit(dearer), 1.0).otherwise(0.0))
    revised = revised.unionByName(revised.where(date == F.lit(doubled)))

    first = revisions.take_in(trips, zones, scratch_dir)
    assert first.agg(F.sum("added"), F.sum("withdrawn")).first() == (trips.count(), 0)
    assert_in_line(spark, scratch_dir, trips, zones)
    unchanged = revisions._dates(spark, scratch_dir).where(~F.col("pickup_date").isin(days)).collect()

    counts = dict(map(tuple, trips.groupBy(date).count().collect()))
    changes = {r.pickup_date: r for r in revisions.take_in(revised, zones, scratch_dir).collect()}
    assert set(changes) == set(days)
    assert tuple(changes[gone])[1:] == (0, counts[gone], 0, None)
    assert (changes[doubled].added, changes[doubled].withdrawn) == (counts[doubled], 0)
    assert changes[dearer].added == changes[dearer].withdrawn > 0
    assert_in_line(spark, scratch_dir, revised, zones)
    kept = revisions._dates(spark, scratch_dir).where(~F.col("pickup_date").isin(days)).collect()
    assert sorted(kept) == sorted(unchanged)

    assert revisions.take_in(revised, zones, scratch_dir).isEmpty()
    assert_in_line(spark, scratch_dir, revised, zones)


def test_a_run_that_broke_off_does_not_count(spark, scratch_dir, monkeypatch):
    t = TripTables(spark, tables("odd"))
    trips, zones = t.trips(), t.zones()
    revisions.take_in(trips, zones, scratch_dir)
    fewer = trips.where("VendorID = 1")

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(revisions, "write_version", fail)
        with pytest.raises(OSError):
            revisions.take_in(fewer, zones, scratch_dir)
    assert_in_line(spark, scratch_dir, trips, zones)
    revisions.take_in(fewer, zones, scratch_dir)
    assert_in_line(spark, scratch_dir, fewer, zones)


def test_equal_rows_have_equal_digests(spark):
    t = TripTables(spark, tables("odd")).trips().limit(1)
    same = [t.withColumn("tip_amount", F.lit(v)) for v in (0.0, -0.0)]
    assert revisions.row_digests(same[0].unionByName(same[1])).collect()[0].copies == 2
    apart = [t.withColumn("store_and_fwd_flag", F.lit(v).cast("string")) for v in (None, "", "null")]
    assert revisions.row_digests(apart[0].unionByName(apart[1]).unionByName(apart[2])).count() == 3


def test_versions_are_compared_in_one_shuffle(spark):
    trips = TripTables(spark, tables("sf0.001")).trips()
    before = spark.createDataFrame(revisions.row_digests(trips).collect())
    digests = revisions.row_digests(trips.where("VendorID = 1").unionByName(trips.where("VendorID = 1")), before)
    assert digests._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    own, others = trips.where("VendorID = 1").count(), trips.where("VendorID IS DISTINCT FROM 1").count()
    assert revisions.changed_dates(digests).agg(F.sum("added"), F.sum("withdrawn")).first() == (own, others)
