"""Fleet and demand reports over cleaned trips, each exact repeat counted once.

Sequences of events are cut into hours, so that the busiest vendor's trips are spread over
many tasks; what one hour needs from others is a small row per vendor and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions import trips as fx
from tripline.operators.cleaning import add_features, clean_trips
from tripline.operators.enrich import broadcast_if_small
from tripline.schemas import TRIP_COLUMNS

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
FORECAST_START, FORECAST_HOURS = dt.datetime(2023, 1, 25), 168
HISTORY_START = dt.datetime(2023, 1, 1)
# Weight of a zone's usual hour of day, in weeks, against the same hour of the same weekday.
USUAL_WEEKS = 24
# Regressors whose correlation is closer to 1 than this are taken for one.
COLLINEAR = 1e-10


def served_trips(trips: DataFrame) -> DataFrame:
    """Trips that pass the cleaning rules, exact repeats once, with their minutes."""
    return clean_trips(add_features(trips)).dropDuplicates(TRIP_COLUMNS).select(*TRIP_COLUMNS, "trip_duration_minutes")


def vendor_idle_gaps(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup date: gaps from a dropoff to the vendor's next pickup."""
    served = served_trips(trips).where("VendorID is not null").select("VendorID", PICKUP, DROPOFF)
    # Each trip gives two events; a pickup at the moment of a dropoff comes after it.
    event = lambda at, kind: F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"))
    events = served.select("VendorID", F.to_date(PICKUP).alias("pickup_date"), F.explode(F.array(event(PICKUP, 1), event(DROPOFF, 0))).alias("e"))
    events = events.select("VendorID", "pickup_date", "e.*", fx.hour_start("e.at").alias("hour"))
    pickup = F.when(F.col("kind") == 1, F.col("at"))
    hour = Window.partitionBy("VendorID", "hour")
    later = hour.orderBy(F.desc("at"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("next", F.min(pickup).over(later)).where("kind = 0")
    firsts = events.groupBy("VendorID", "hour").agg(F.min(pickup).alias("first"))
    after = Window.partitionBy("VendorID").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("VendorID", "hour", F.min("first").over(after).alias("first_later"))
    gap = fx.trip_duration_minutes("at", F.coalesce("next", "first_later"))
    return (
        within.join(firsts, ["VendorID", "hour"])
        .withColumn("gap", gap)
        .groupBy("VendorID", "pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("gap").alias("gaps"),
            F.avg("gap").alias("average_gap_minutes"),
            F.max("gap").alias("longest_gap_minutes"),
        )
    )


def vendor_peak_trips(trips: DataFrame) -> DataFrame:
    """Per vendor and date: most trips under way at one moment, and the first such moment.

    A trip is cut at full hours, and each hour counts the trips under way from its start.
    """
    served = served_trips(trips).where("VendorID is not null").select("VendorID", PICKUP, DROPOFF)
    hours = F.sequence(fx.hour_start(PICKUP), F.col(DROPOFF) - F.expr("interval 1 microsecond"), F.expr("interval 1 hour"))
    parts = served.select("VendorID", PICKUP, DROPOFF, F.explode(hours).alias("hour"))
    begins = F.struct(F.greatest(PICKUP, "hour").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"))
    hour_end = F.col("hour") + F.expr("interval 1 hour")
    changes = F.when(F.col(DROPOFF) < hour_end, F.array(begins, ends)).otherwise(F.array(begins))
    moments = parts.select("VendorID", "hour", F.explode(changes).alias("e")).select("VendorID", "hour", "e.*")
    # At one moment, trips end before others begin.
    order = Window.partitionBy("VendorID", "hour").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn("under_way", F.sum("change").over(order))
        .groupBy("VendorID", F.to_date("hour").alias("service_date"), "under_way")
        .agg(F.min("at").alias("at"))
        .groupBy("VendorID", "service_date")
        .agg(F.max("under_way").alias("peak_trips"), F.max_by("at", "under_way").alias("peak_at"))
    )


def _tariff() -> dict[str, Column]:
    """Least-squares fare per mile and minute, from centred moments of a group.

    If distance and minutes tell the same, one of them carries the whole slope: the fares
    expected of the group's own trips don't depend on which.
    """
    var = {k: F.var_pop(k) for k in ("trip_distance", "minutes")}
    cov = {k: F.covar_pop(k, "fare_amount") for k in var}
    both = F.covar_pop("trip_distance", "minutes")
    spread = var["trip_distance"] * var["minutes"]
    rest = spread - both * both
    free = rest > COLLINEAR * spread
    per_mile = F.when(free, (cov["trip_distance"] * var["minutes"] - cov["minutes"] * both) / rest)
    per_minute = F.when(free, (cov["minutes"] * var["trip_distance"] - cov["trip_distance"] * both) / rest)
    by_distance = var["trip_distance"] > 0
    return {
        "per_mile": per_mile.when(by_distance, cov["trip_distance"] / var["trip_distance"]).otherwise(0.0),
        "per_minute": per_minute.when(by_distance, 0.0).when(var["minutes"] > 0, cov["minutes"] / var["minutes"]).otherwise(0.0),
        "mean_fare": F.avg("fare_amount"),
        "mean_distance": F.avg("trip_distance"),
        "mean_minutes": F.avg("minutes"),
    }


def expected_fares(trips: DataFrame) -> DataFrame:
    """Each trip's fare next to what the tariff of its rate code's trips gives for it.

    Nearly all trips share one rate code, so the tariffs are sent to the trips.
    """
    finite = lambda c: F.abs(c) < float("inf")
    served = served_trips(trips).where(finite("fare_amount") & finite("trip_distance")).withColumnRenamed("trip_duration_minutes", "minutes")
    tariff = served.groupBy(F.col("RatecodeID").alias("code")).agg(*[c.alias(k) for k, c in _tariff().items()])
    tariff = broadcast_if_small(tariff, keys=trips.select("RatecodeID").distinct())
    expected = (
        F.col("mean_fare")
        + F.col("per_mile") * (F.col("trip_distance") - F.col("mean_distance"))
        + F.col("per_minute") * (F.col("minutes") - F.col("mean_minutes"))
    )
    return served.join(tariff, F.col("RatecodeID").eqNullSafe(F.col("code"))).select(
        "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "RatecodeID", "trip_distance", "fare_amount", expected.alias("expected_fare")
    )


def _at(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def zone_demand_forecast(
    trips: DataFrame, history_start: dt.datetime = HISTORY_START, start: dt.datetime = FORECAST_START, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Hourly pickups per zone after ``start``, forecast from the days before, and as they came.

    The forecast is the zone's mean in the same hour of the same weekday, drawn towards its
    mean in that hour of any day, since a few weeks say little about one weekday.
    """
    counts = (
        served_trips(trips)
        .where((F.col(PICKUP) >= _at(history_start)) & (F.col(PICKUP) < _at(start + dt.timedelta(hours=hours))))
        .where("PULocationID is not null")
        .groupBy("PULocationID", fx.hour_start(PICKUP).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    past = counts.where(F.col("hour_start") < _at(start))
    days = [history_start + dt.timedelta(days=k) for k in range((start - history_start).days)]
    weeks = F.create_map(*[F.lit(x) for d in range(7) for x in (d, sum(day.weekday() == d for day in days))])
    usual = past.groupBy("PULocationID", F.hour("hour_start").alias("hour")).agg(
        (F.sum("trips") / len(days)).alias("usual"),
        *[F.sum(F.when(F.weekday("hour_start") == d, F.col("trips")).otherwise(0)).alias(f"day_{d}") for d in range(7)],
    )
    span = F.sequence(_at(start), _at(start + dt.timedelta(hours=hours - 1)), F.expr("interval 1 hour"))
    asked = past.select("PULocationID").distinct().select("PULocationID", F.explode(span).alias("hour_start"))
    asked = asked.withColumn("hour", F.hour("hour_start"))
    weekday = F.weekday("hour_start")
    seen = F.element_at(F.array(*[F.col(f"day_{d}") for d in range(7)]), weekday + 1)
    forecast = (seen + USUAL_WEEKS * F.col("usual")) / (F.element_at(weeks, weekday) + USUAL_WEEKS)
    return (
        asked.join(usual, ["PULocationID", "hour"], "left")
        .join(counts, ["PULocationID", "hour_start"], "left")
        .select("PULocationID", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce(forecast, F.lit(0.0)).alias("predicted_trips"))
    )
