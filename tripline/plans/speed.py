"""Speed-layer jobs and topic reports over a folder of input tables.

Streaming jobs run over the tables as they are (every file present is read on
first start) with an ``availableNow`` trigger, write their keyed outputs under a
fresh folder in the session's checkpoint root, and return the served result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import cleaning, messages as ops
from tripline.plans import publish
from tripline.plans.batch import read_silver, write_silver
from tripline.schemas import MESSAGE_SCHEMA, silver_schema
from tripline.session import run_folder
from tripline.sources.keyed import read_latest
from tripline.sources.landing import land
from tripline.sources.tables import TripTables
from tripline.streaming import speed_layer as sl
from tripline.streaming import archive, hourly_view, running_totals, topic_metrics, trips as trip_streams
from tripline.streaming.topic import message_stream

AVAILABLE_NOW = {"availableNow": True}


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.classify_messages(TripTables(spark, tables_dir).messages())


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_stream(spark, TripTables(spark, tables_dir).path("trip_messages"))


def run_speed_layer(spark: SparkSession, topic_path: str, outputs: sl.Outputs) -> None:
    """Runs the speed layer over everything on the topic now; resumable."""
    sl.await_all(sl.start_speed_layer(message_stream(spark, topic_path), outputs, AVAILABLE_NOW))


# Batch reports over the topic table.


def message_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, vendor and fare of every message on the topic table."""
    return ops.message_status(TripTables(spark, tables_dir).messages())


def vendor_fare_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages and fare totals per vendor over the whole topic table."""
    return ops.vendor_fare_totals(_classified(spark, tables_dir))


def vendor_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted message, the vendor's fare total right after it, by offset."""
    return ops.vendor_running_totals(_classified(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published earlier than a message ahead of them, with how late."""
    return ops.late_messages(TripTables(spark, tables_dir).messages())


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload texts published under two or more offsets."""
    return ops.resent_messages(TripTables(spark, tables_dir).messages())


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per top-level field and JSON type; non-objects counted apart."""
    return ops.message_field_profile(TripTables(spark, tables_dir).messages())


# Streaming jobs over the topic.


def speed_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the speed layer over the topic table; the served total per vendor."""
    outputs = sl.Outputs(run_folder(spark, "speed_layer"))
    run_speed_layer(spark, TripTables(spark, tables_dir).path("trip_messages"), outputs)
    return sl.read_vendor_totals(spark, outputs)


def speed_layer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the speed layer and returns its rejects table."""
    outputs = sl.Outputs(run_folder(spark, "speed_layer"))
    run_speed_layer(spark, TripTables(spark, tables_dir).path("trip_messages"), outputs)
    return sl.read_rejects(spark, outputs)


def vendor_total_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the speed layer and returns each vendor's store key and display text."""
    outputs = sl.Outputs(run_folder(spark, "speed_layer"))
    run_speed_layer(spark, TripTables(spark, tables_dir).path("trip_messages"), outputs)
    return sl.served_keys(sl.read_vendor_totals(spark, outputs))


def stream_vendor_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted message, the vendor's running total, computed by a stream."""
    outputs = sl.Outputs(run_folder(spark, "running_totals"))
    q = running_totals.start_running_totals(_topic_stream(spark, tables_dir), outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return running_totals.read_running_totals(spark, outputs)


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that holds a JSON object as a typed trip row, archived by a stream."""
    outputs = sl.Outputs(run_folder(spark, "archive"))
    sl.await_all([archive.start_archive(_topic_stream(spark, tables_dir), outputs, AVAILABLE_NOW)])
    return archive.read_archive(spark, outputs)


def lambda_hourly_view(spark: SparkSession, tables_dir: str, batch_end: str = "2023-01-25 00:00:00") -> DataFrame:
    """Trips per hour of day: silver before ``batch_end``, and the topic's trips from then on."""
    tables = TripTables(spark, tables_dir)
    outputs = sl.Outputs(run_folder(spark, "hourly_view"))
    sl.await_all([hourly_view.start_published_hours(_topic_stream(spark, tables_dir), outputs, AVAILABLE_NOW)])
    silver = cleaning.silver_trips(tables.trips(), tables.zones())
    hourly_view.take_batch_run(silver, dt.datetime.fromisoformat(batch_end), outputs)
    return hourly_view.read_hours(spark, outputs)


def _keyed_result(outputs: sl.Outputs, spark: SparkSession, name: str, keys: list[str], schema: str):
    return read_latest(spark, outputs.table(name), keys, schema)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per status, kept by a stream over the topic."""
    outputs = sl.Outputs(run_folder(spark, "status_counts"))
    q = topic_metrics.start_status_counts(_topic_stream(spark, tables_dir), outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return _keyed_result(
        outputs, spark, "status_counts", ["status"], "status string, messages bigint, batch_id bigint"
    )


def stream_zone_fare_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages and fares per pickup zone, kept by a stream over the topic."""
    outputs = sl.Outputs(run_folder(spark, "zone_fare_totals"))
    q = topic_metrics.start_zone_fare_totals(_topic_stream(spark, tables_dir), outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return _keyed_result(
        outputs,
        spark,
        "zone_fare_totals",
        ["pickup_zone_id"],
        "pickup_zone_id bigint, messages bigint, total_fare double, batch_id bigint",
    )


def stream_vendor_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages and fares per vendor and publish hour, late ones included."""
    outputs = sl.Outputs(run_folder(spark, "vendor_window_totals"))
    q = topic_metrics.start_vendor_window_totals(_topic_stream(spark, tables_dir), outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return _keyed_result(
        outputs,
        spark,
        "vendor_window_totals",
        ["VendorID", "window_start"],
        "VendorID bigint, window_start timestamp_ntz, messages bigint, total_fare double, batch_id bigint",
    )


def stream_dedup_vendor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor fare totals counting each distinct payload text once."""
    outputs = sl.Outputs(run_folder(spark, "dedup_vendor_totals"))
    q = topic_metrics.start_dedup_vendor_totals(_topic_stream(spark, tables_dir), outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return _keyed_result(
        outputs,
        spark,
        "dedup_vendor_totals",
        ["VendorID"],
        "VendorID bigint, total_fare double, batch_id bigint",
    )


# Streaming jobs over raw trip files.


def _trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_streams.trip_stream(spark, TripTables(spark, tables_dir).path("trip_records"))


def stream_silver_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds silver as a stream over the raw trip files and returns it."""
    outputs = sl.Outputs(run_folder(spark, "silver_stream"))
    zones = TripTables(spark, tables_dir).zones()
    q = trip_streams.start_silver_incremental(_trip_stream(spark, tables_dir), zones, outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return read_silver(spark, outputs.table("silver"))


def stream_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly gold summary kept by a stream over the raw trip files."""
    outputs = sl.Outputs(run_folder(spark, "hourly_stream"))
    zones = TripTables(spark, tables_dir).zones()
    q = trip_streams.start_hourly_summary(_trip_stream(spark, tables_dir), zones, outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return trip_streams.read_hourly_summary(spark, outputs)


def daily_summary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and fare total per pickup date, upserted by a stream over the raw trip files."""
    outputs = sl.Outputs(run_folder(spark, "daily_upsert"))
    zones = TripTables(spark, tables_dir).zones()
    q = trip_streams.start_daily_summary_upsert(_trip_stream(spark, tables_dir), zones, outputs, AVAILABLE_NOW)
    sl.await_all([q])
    return trip_streams.read_daily_summary(spark, outputs)


# Publishing and serving.


def _written_silver(spark: SparkSession, tables_dir: str, folder: str) -> str:
    t = TripTables(spark, tables_dir)
    path = f"{folder}/silver"
    write_silver(spark, t.path("trip_records"), t.path("zone_lookup"), path)
    return path


def publish_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds silver, then samples and publishes it; returns the published values."""
    folder = run_folder(spark, "publish")
    silver_path = _written_silver(spark, tables_dir, folder)
    topic = f"{folder}/topic"
    publish.publish_sample(spark, silver_path, topic, wait_timeout_s=60, poll_s=5)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic).select(F.col("payload").alias("value"))


def export_silver_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver trip as one flat JSON message."""
    t = TripTables(spark, tables_dir)
    return publish.encode_messages(cleaning.silver_trips(t.trips(), t.zones()))


def sample_vendor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the silver sample, consumes it with the speed layer, returns totals."""
    folder = run_folder(spark, "sample_speed")
    silver_path = _written_silver(spark, tables_dir, folder)
    topic = f"{folder}/topic"
    publish.publish_sample(spark, silver_path, topic, wait_timeout_s=60, poll_s=5)
    outputs = sl.Outputs(f"{folder}/speed")
    run_speed_layer(spark, topic, outputs)
    return sl.read_vendor_totals(spark, outputs)


def publish_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes silver, then streams its files and publishes a sample of each batch."""
    folder = run_folder(spark, "publish_on_arrival")
    silver_path = _written_silver(spark, tables_dir, folder)
    topic = f"{folder}/topic"
    stream = spark.readStream.schema(silver_schema()).option("maxFilesPerTrigger", 1).parquet(silver_path)
    q = (
        stream.writeStream.option("checkpointLocation", f"{folder}/checkpoints/publish")
        .foreachBatch(publish.publish_batch_sample(topic))
        .trigger(availableNow=True)
        .start()
    )
    sl.await_all([q])
    return spark.read.schema(
        "msg_offset bigint, published_at timestamp_ntz, payload string, batch_id bigint"
    ).parquet(topic)


def serving_vendor_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch fare totals from silver next to the speed layer's served totals."""
    t = TripTables(spark, tables_dir)
    batch = (
        cleaning.silver_trips(t.trips(), t.zones())
        .where(F.col("VendorID").isNotNull())
        .groupBy("VendorID")
        .agg(F.sum("fare_amount").alias("batch_fare"))
    )
    outputs = sl.Outputs(run_folder(spark, "serving"))
    run_speed_layer(spark, t.path("trip_messages"), outputs)
    speed = sl.read_vendor_totals(spark, outputs).withColumnRenamed("total_fare", "speed_fare")
    return serving_view(batch, speed)


def serving_view(batch_totals: DataFrame, speed_totals: DataFrame) -> DataFrame:
    """Full outer join of batch and speed totals per vendor; missing sides count as 0."""
    joined = batch_totals.join(speed_totals, "VendorID", "full_outer")
    return joined.select(
        "VendorID",
        "batch_fare",
        "speed_fare",
        (F.coalesce("batch_fare", F.lit(0.0)) + F.coalesce("speed_fare", F.lit(0.0))).alias("combined_fare"),
    )


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the manifest's files under a fresh raw folder; one receipt per file."""
    folder = run_folder(spark, "bronze")
    return land(spark, TripTables(spark, tables_dir).manifest(), f"{folder}/raw", f"{folder}/receipts")


# Expected results as DuckDB SQL, for the topic reports that need no JSON parsing.

LATE_MESSAGES_SQL = """
SELECT msg_offset, published_at,
       CAST(epoch_us(ahead) - epoch_us(published_at) AS DOUBLE) / 1e6 AS lateness_seconds
FROM (SELECT *, max(published_at) OVER (ORDER BY msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM trip_messages)
WHERE ahead > published_at
"""

RESENT_MESSAGES_SQL = """
SELECT min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies
FROM trip_messages GROUP BY payload HAVING count(*) >= 2
"""
