"""Further running aggregates over the trip topic, each a checkpointed stream
that upserts absolute values into a keyed table."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions import trips as fx
from tripline.operators import messages as ops
from tripline.streaming.speed_layer import FEW_KEYS_STATE_PARTITIONS, Outputs, start_keyed

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_status_counts(messages: DataFrame, outputs: Outputs, trigger=None) -> StreamingQuery:
    """Starts a stream counting messages per status into a keyed table."""
    classified = ops.classify_messages(messages, ["msg_offset", "payload"])
    return start_keyed(
        ops.status_counts(classified), outputs, "status_counts", ["status"], trigger, FEW_KEYS_STATE_PARTITIONS
    )


def start_zone_fare_totals(messages: DataFrame, outputs: Outputs, trigger=None) -> StreamingQuery:
    """Starts a stream of accepted fares per pickup zone into a keyed table."""
    classified = ops.classify_messages(messages, ["msg_offset", "payload"])
    return start_keyed(ops.zone_fare_totals(classified), outputs, "zone_fare_totals", ["pickup_zone_id"], trigger)


def start_vendor_window_totals(messages: DataFrame, outputs: Outputs, trigger=None) -> StreamingQuery:
    """Accepted fares per vendor and hour of publish time.

    A message counts in its hour however late it comes: there is no watermark,
    and the state is one small row per vendor and hour.
    """
    classified = ops.classify_messages(messages, ["msg_offset", "published_at", "payload"])
    hourly = (
        ops.accepted(classified)
        .groupBy(F.col("vendor_id").alias("VendorID"), fx.hour_start("published_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("fare").alias("total_fare"))
    )
    keys = ["VendorID", "window_start"]
    return start_keyed(hourly, outputs, "vendor_window_totals", keys, trigger, FEW_KEYS_STATE_PARTITIONS)


def payload_key(payload: str = "payload"):
    """32-byte SHA-256 digest of the payload text: the de-duplication key.

    Keeping the digest instead of the text bounds the state per payload
    (several kilobytes for some messages) to a fixed size.
    """
    return F.unhex(F.sha2(F.col(payload), 256))


def first_copies_per_partition():
    """A ``mapInPandas`` function keeping the first row per payload digest in each partition.

    It runs before the state shuffle so that a payload
    repeated many times reaches its state task at most once per input partition.
    Built here so executors receive it by value.
    """

    def keep_first(batches):
        seen = set()
        for frame in batches:
            fresh = []
            for key in map(bytes, frame["_payload_key"]):
                fresh.append(key not in seen)
                seen.add(key)
            yield frame.loc[fresh]

    return keep_first


def first_copies(small: DataFrame) -> DataFrame:
    """One row per ``_payload_key`` of a stream, across its batches and restarts."""
    return small.mapInPandas(first_copies_per_partition(), small.schema).dropDuplicates(["_payload_key"])


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started in this block keep their state in RocksDB, also after the block."""
    conf, key = spark.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    conf.set(key, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        conf.set(key, before)


def start_dedup_vendor_totals(messages: DataFrame, outputs: Outputs, trigger=None) -> StreamingQuery:
    """Vendor totals counting each distinct payload text once, across restarts.

    Messages are classified first (in the JVM, once); only the small
    (digest, status, vendor, fare) rows go through the per-partition
    de-duplication and then the stateful one, whose state is one 32-byte
    digest per payload ever seen. That state is kept in RocksDB, on the
    executors' disks rather than in their memory.
    """
    classified = ops.classify_messages(messages.withColumn("_payload_key", payload_key()), ["_payload_key", "payload"])
    distinct = first_copies(classified.select("_payload_key", "status", "vendor_id", "fare"))
    totals = (
        ops.accepted(distinct)
        .groupBy(F.col("vendor_id").alias("VendorID"))
        .agg(F.sum("fare").alias("total_fare"))
    )
    with state_on_disk(messages.sparkSession):
        return start_keyed(totals, outputs, "dedup_vendor_totals", ["VendorID"], trigger)
