"""Incremental batch layers: silver and summaries kept current as raw trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions import trips as fx
from tripline.operators import cleaning, summaries
from tripline.schemas import TRIP_SCHEMA
from tripline.sources.keyed import read_latest
from tripline.sources.tables import stream_source_path
from tripline.streaming.speed_layer import (
    FEW_KEYS_STATE_PARTITIONS,
    Outputs,
    apply_trigger,
    start_keyed,
)


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip files as a stream, with the declared trip schema."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def start_silver_incremental(
    trips: DataFrame, zones_raw: DataFrame, outputs: Outputs, trigger=None
) -> StreamingQuery:
    """Appends silver rows as raw files arrive; the file sink commits each batch once.

    The zone lookup is a static broadcast side of a stream-static join, so each
    micro-batch is the same shuffle-free stage as the batch build.
    """
    silver = cleaning.silver_trips(trips, zones_raw)
    writer = (
        silver.writeStream.outputMode("append")
        .format("parquet")
        .option("path", outputs.table("silver"))
        .option("checkpointLocation", outputs.checkpoint("silver"))
    )
    return apply_trigger(writer, trigger).start()


def start_hourly_summary(
    trips: DataFrame, zones_raw: DataFrame, outputs: Outputs, trigger=None
) -> StreamingQuery:
    """Hourly gold summary as running aggregates in the state store."""
    silver = cleaning.silver_trips(trips, zones_raw)
    hourly = (
        silver.withColumn("hour_of_day", fx.pickup_hour())
        .groupBy("hour_of_day")
        .agg(
            summaries.trips_count().alias("total_trips"),
            summaries.mean("fare_amount").alias("average_fare"),
            summaries.mean("trip_duration_minutes").alias("average_duration_mins"),
        )
    )
    return start_keyed(hourly, outputs, "hourly_summary", ["hour_of_day"], trigger, FEW_KEYS_STATE_PARTITIONS)


def read_hourly_summary(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """The hourly summary as last upserted, in hour order."""
    return (
        read_latest(
            spark,
            outputs.table("hourly_summary"),
            ["hour_of_day"],
            "hour_of_day int, total_trips bigint, average_fare double,"
            " average_duration_mins double, batch_id bigint",
        )
        .select(F.col("hour_of_day").cast("int"), "total_trips", "average_fare", "average_duration_mins")
        .orderBy("hour_of_day")
    )


def start_daily_summary_upsert(
    trips: DataFrame, zones_raw: DataFrame, outputs: Outputs, trigger=None
) -> StreamingQuery:
    """Per pickup date: trips and fare total, upserted by date as batches arrive.

    A late record updates its date's running aggregate, and the new absolute
    row for that date is upserted; a replayed batch writes the same rows again.
    """
    silver = cleaning.silver_trips(trips, zones_raw)
    daily = (
        silver.withColumn("pickup_date", fx.pickup_date())
        .groupBy("pickup_date")
        .agg(summaries.trips_count().alias("trips"), summaries.total("fare_amount").alias("fare_total"))
    )
    return start_keyed(daily, outputs, "daily_summary", ["pickup_date"], trigger, FEW_KEYS_STATE_PARTITIONS)


def read_daily_summary(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """The per-date table as last upserted."""
    return read_latest(
        spark,
        outputs.table("daily_summary"),
        ["pickup_date"],
        "pickup_date date, trips bigint, fare_total double, batch_id bigint",
    ).select(
        F.col("pickup_date").cast("date"), "trips", "fare_total"
    )
