"""The hourly summary up to the present: the last batch run, continued by published trips.

A stream keeps sums of the published trips per hour of pickup, for all hours. A batch run
stores its own sums per hour of day together with the moment up to which it covers pickups.
Readers add to the newest complete run the published hours from that moment on. So a newer run
takes over at once: the same step brings in its trips and leaves out the published ones that it
covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions import trips as fx
from tripline.operators import messages as ops
from tripline.sources.keyed import read_latest
from tripline.sources.versions import read_version, write_version
from tripline.streaming.archive import typed_field
from tripline.streaming.speed_layer import Outputs, start_keyed
from tripline.streaming.topic_metrics import first_copies, payload_key, state_on_disk

SUMS = ["rows", "trips", "fare_sum", "fare_n", "minutes_sum", "minutes_n"]
SUMS_SCHEMA = "rows bigint, trips bigint, fare_sum double, fare_n bigint, minutes_sum double, minutes_n bigint"
PUBLISHED_SCHEMA = f"pickup_hour timestamp_ntz, {SUMS_SCHEMA}, batch_id bigint"
RUN_SCHEMA = f"hour_of_day int, {SUMS_SCHEMA}, covers_until timestamp_ntz, run bigint"


def _sums(vendor: str, fare: str, minutes: str) -> list[Column]:
    fare, minutes = fx.nan_to_null(fare), fx.nan_to_null(minutes)
    values = [F.count(F.lit(1)), F.count(vendor), F.sum(fare), F.count(fare), F.sum(minutes), F.count(minutes)]
    return [value.alias(name) for value, name in zip(values, SUMS)]


def start_published_hours(messages: DataFrame, outputs: Outputs, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the accepted trips of a message stream summed up per hour of pickup.

    A payload that was sent again counts once. Trips without a readable pickup are left out.
    """
    keyed = messages.withColumn("_payload_key", payload_key())
    accepted = ops.accepted(ops.classify_messages(keyed, ["_payload_key", "payload"]))
    parsed = F.col("_parsed")
    trips = accepted.select(
        "_payload_key",
        "vendor_id",
        "fare",
        typed_field(parsed, "trip_duration_minutes").alias("minutes"),
        # As text: pandas has no timestamps for years far from now.
        fx.hour_start(typed_field(parsed, "tpep_pickup_datetime")).cast("string").alias("pickup_hour"),
    ).where(F.col("pickup_hour").isNotNull())
    hours = first_copies(trips).groupBy(F.col("pickup_hour").cast("timestamp_ntz").alias("pickup_hour"))
    with state_on_disk(messages.sparkSession):
        return start_keyed(hours.agg(*_sums("vendor_id", "fare", "minutes")), outputs, "published_hours", ["pickup_hour"], trigger)


def take_batch_run(silver: DataFrame, covers_until: dt.datetime, outputs: Outputs) -> None:
    """Makes the silver trips picked up before ``covers_until``, a full hour, the batch part."""
    if covers_until != covers_until.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"a batch run must end at a full hour, not at {covers_until}")
    spark = silver.sparkSession
    end = F.lit(covers_until.isoformat(sep=" ")).cast("timestamp_ntz")
    sums = (
        silver.where(F.col("tpep_pickup_datetime") < end)
        .groupBy(fx.pickup_hour().alias("hour_of_day"))
        .agg(*_sums("VendorID", "fare_amount", "trip_duration_minutes"))
    )
    last = read_version(spark, outputs.table("batch_runs"), RUN_SCHEMA).agg(F.max("run")).first()[0]
    run = 0 if last is None else last + 1
    # All 24 hours have a row, so that a run without trips is a run too.
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day")).join(sums, "hour_of_day", "left")
    rows = hours.withColumns({"covers_until": end, "run": F.lit(run).cast("long")})
    write_version(rows, outputs.table("batch_runs"), run, ["hour_of_day"], 1)


def read_hours(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Trips, mean fare and mean duration per hour of day; without a batch run, of all published trips.

    ``speed_trips`` are those of ``total_trips`` that come from messages.
    """
    # A bounded read (24 rows): both parts must go by the same run.
    stored = read_version(spark, outputs.table("batch_runs"), RUN_SCHEMA).collect()
    batch = spark.createDataFrame(stored, RUN_SCHEMA)
    published = read_latest(spark, outputs.table("published_hours"), ["pickup_hour"], PUBLISHED_SCHEMA)
    if stored:
        end = F.lit(stored[0]["covers_until"].isoformat(sep=" ")).cast("timestamp_ntz")
        published = published.where(F.col("pickup_hour") >= end)
    published = published.select(F.hour("pickup_hour").alias("hour_of_day"), *SUMS, F.col("trips").alias("speed_trips"))
    both = batch.select("hour_of_day", *SUMS, F.lit(0).cast("long").alias("speed_trips")).unionByName(published)
    totals = both.groupBy("hour_of_day").agg(*[F.sum(c).alias(c) for c in [*SUMS, "speed_trips"]])
    return totals.where("rows > 0").select(
        "hour_of_day",
        F.col("trips").alias("total_trips"),
        "speed_trips",
        F.try_divide("fare_sum", "fare_n").alias("average_fare"),
        F.try_divide("minutes_sum", "minutes_n").alias("average_duration_mins"),
    )
