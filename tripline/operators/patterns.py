"""Reports on patterns in time: travel times, trips that could share a car, gaps in uploads.

What a busy zone pair or vendor does in one hour, or what takes equally long, is summed up
first. The tasks that see a whole pair or vendor get those sums only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions import trips as fx
from tripline.operators.fleet import PICKUP, served_trips

PAIR = ["PULocationID", "DOLocationID"]
UNKNOWN_ZONES = (264, 265)
PARTY, WAIT = 2, "interval 5 minutes"
MONTH_START, MONTH_HOURS = dt.datetime(2023, 1, 1), 744
LEAST_MISSED = 10


def zone_pair_travel_times(trips: DataFrame) -> DataFrame:
    """Trips and exact median minutes per zone pair and pickup hour, next to those of the pair."""
    served = served_trips(trips).withColumn("hour_of_day", F.hour(PICKUP))
    equal = served.groupBy(*PAIR, "hour_of_day", "trip_duration_minutes").agg(F.count("*").alias("n"))
    median = F.percentile("trip_duration_minutes", F.lit(0.5), F.col("n"))
    hours = equal.groupBy(*PAIR, "hour_of_day").agg(F.sum("n").alias("trips"), median.alias("median_minutes"))
    pairs = equal.groupBy(*PAIR).agg(F.sum("n").alias("pair_trips"), median.alias("pair_median_minutes"))
    return hours.join(pairs, PAIR).select(*PAIR, "hour_of_day", "trips", "median_minutes", "pair_trips", "pair_median_minutes")


def shareable_trips(trips: DataFrame) -> DataFrame:
    """Per zone pair: small parties' trips, and how many pairs of them could have shared a car.

    In a row of pickups that are each at most five minutes after the one before, neighbours
    can share, so a row of n trips gives n div 2 pairs. Rows are found within each hour first
    and then joined across hours.
    """
    small = served_trips(trips).where(F.col("passenger_count") <= PARTY)
    small = small.where(~F.col("PULocationID").isin(*UNKNOWN_ZONES) & ~F.col("DOLocationID").isin(*UNKNOWN_ZONES))
    begins = lambda at, last, order: F.when(F.col(at) <= F.lag(last).over(order) + F.expr(WAIT), 0).otherwise(1)
    hour = Window.partitionBy(*PAIR, "hour").orderBy(PICKUP)
    within = small.select(*PAIR, PICKUP, fx.hour_start(PICKUP).alias("hour")).withColumn("new", begins(PICKUP, PICKUP, hour))
    rows = within.withColumn("row", F.sum("new").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.groupBy(*PAIR, "hour", "row").agg(F.count("*").alias("n"), F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"))
    pair = Window.partitionBy(*PAIR).orderBy("first")  # at most twelve rows an hour
    rows = rows.withColumn("new", begins("first", "last", pair)).withColumn("row", F.sum("new").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.groupBy(*PAIR, "row").agg(F.sum("n").alias("n"))
    return rows.groupBy(*PAIR).agg(F.sum("n").alias("trips"), F.sum(F.expr("n div 2")).alias("shared_cars"))


def vendor_upload_gaps(uploads: DataFrame, start: dt.datetime = MONTH_START, hours: int = MONTH_HOURS) -> DataFrame:
    """Runs of hours without an upload in which a vendor usually sends at least ten.

    A vendor's usual number for an hour of day is its median over the dates from ``start`` on.
    """
    end = start + dt.timedelta(hours=hours)
    known = uploads.where(F.col("VendorID").isNotNull() & (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
    counts = known.groupBy("VendorID", fx.hour_start("received_at").alias("hour")).agg(F.count("*").alias("n"))
    every = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end - dt.timedelta(hours=1)).cast("timestamp_ntz"), F.expr("interval 1 hour"))
    grid = counts.select("VendorID").distinct().select("VendorID", F.explode(every).alias("hour"))
    grid = grid.join(counts, ["VendorID", "hour"], "left").fillna(0, "n")
    usual = F.median("n").over(Window.partitionBy("VendorID", F.hour("hour")))
    # Hours of one gap have seen as many hours with uploads before them.
    seen = F.count(F.when(F.col("n") > 0, 1)).over(Window.partitionBy("VendorID").orderBy("hour"))
    gaps = grid.select("VendorID", "hour", "n", usual.alias("usual"), seen.alias("seen")).where("n = 0")
    gaps = gaps.groupBy("VendorID", "seen").agg(
        F.min("hour").alias("gap_start"),
        (F.max("hour") + F.expr("interval 1 hour")).alias("gap_end"),
        F.count("*").alias("hours"),
        F.sum("usual").cast("long").alias("missed_uploads"),
    )
    return gaps.where(F.col("missed_uploads") >= LEAST_MISSED).drop("seen")
