"""The speed layer: running fare totals per vendor from the trip topic.

Two chained, checkpointed queries:

* classifier: parses each message once and appends its status, vendor and
  fare (and, for rejected messages, the raw payload) to a classified table
  through the exactly-once file sink. Its rejected rows are the rejects table.
* totals: streams the classified table's committed files, sums accepted fares
  per vendor in Spark's state store (no watermark, so totals start at 0 and
  never expire) and, in update mode, upserts each micro-batch's new absolute
  totals into a keyed table; replaying a batch rewrites the same values, so a
  retried sink write cannot double-count.

Offsets and state are committed together in the checkpoint, so a restarted
query resumes where it stopped and no message is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.messages import ACCEPTED, REJECTED
from tripline.operators import messages as ops
from tripline.sources.keyed import read_latest, upsert_writer

BatchWriter = Callable[[DataFrame, int], None]
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}

VENDOR_TOTALS_SCHEMA = "VendorID bigint, total_fare double, messages bigint, batch_id bigint"
CLASSIFIED_SCHEMA = (
    "msg_offset bigint, published_at timestamp_ntz, vendor_id bigint, fare double,"
    " payload string, status string"
)

# State partitions for aggregates over a handful of keys (vendors, statuses,
# hours). A stateful query keeps the partition count it first started with; a
# cluster-sized count would open that many mostly empty state stores in every
# micro-batch. Rows are combined per task before the state shuffle, so a few
# partitions carry the load whatever the input rate.
FEW_KEYS_STATE_PARTITIONS = 4


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Starts the queries in this block with ``n`` shuffle (state) partitions.

    The setting is read when a query starts (and kept in its checkpoint from
    then on), so it is restored for the session right after the start.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


@dataclass
class Outputs:
    """Where one streaming job keeps its results and checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def apply_trigger(writer, trigger: dict | None):
    """Applies a trigger given as keyword arguments (default: every 10 seconds)."""
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def start_keyed(
    aggregated: DataFrame,
    outputs: Outputs,
    name: str,
    keys: list[str],
    trigger: dict | None = None,
    partitions: int | None = None,
    serve: BatchWriter | None = None,
) -> StreamingQuery:
    """Runs a streaming aggregate in update mode into the keyed table ``name``.

    ``serve`` also gets every batch of absolute values once they are stored, to
    hand them to a key-value store.
    ``partitions`` sets the state partitions on first start (None: the
    session's shuffle partitions).
    """
    upsert = upsert_writer(outputs.table(name), keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        if serve:
            serve(batch, batch_id)

    writer = (
        aggregated.writeStream.queryName(f"{name}-{outputs.root.rsplit('/', 1)[-1]}")
        .outputMode("update")
        .option("checkpointLocation", outputs.checkpoint(name))
        .foreachBatch(write)
    )
    with state_partitions(aggregated.sparkSession, partitions):
        return apply_trigger(writer, trigger).start()


def start_classifier(messages: DataFrame, outputs: Outputs, trigger: dict | None = None) -> StreamingQuery:
    """Parses each message once and appends its status to the classified table.

    Rows keep offset, publish time, vendor and fare; the raw payload is kept
    for rejected messages only, so the table doubles as the rejects table. The
    exactly-once file sink partitions it by status.
    """
    classified = ops.classify_messages(messages, ["msg_offset", "published_at", "payload"])
    rows = classified.select(
        "msg_offset",
        "published_at",
        "vendor_id",
        "fare",
        F.when(F.col("status") == REJECTED, F.col("payload")).alias("payload"),
        "status",
    )
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("status")
        .option("path", outputs.table("classified"))
        .option("checkpointLocation", outputs.checkpoint("classified"))
    )
    return apply_trigger(writer, trigger).start()


def classified_stream(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """The classified table as a stream of committed files only (the sink's log)."""
    return spark.readStream.schema(CLASSIFIED_SCHEMA).parquet(outputs.table("classified"))


def start_totals(
    spark: SparkSession, outputs: Outputs, trigger: dict | None = None, serve: BatchWriter | None = None
) -> StreamingQuery:
    """Sums accepted fares per vendor in the state store and upserts absolute totals."""
    totals = (
        classified_stream(spark, outputs)
        .where(F.col("status") == ACCEPTED)
        .groupBy(F.col("vendor_id").alias("VendorID"))
        .agg(F.sum("fare").alias("total_fare"), F.count(F.lit(1)).alias("messages"))
    )
    return start_keyed(totals, outputs, "vendor_totals", ["VendorID"], trigger, FEW_KEYS_STATE_PARTITIONS, serve)


def start_speed_layer(
    messages: DataFrame, outputs: Outputs, trigger: dict | None = None, serve: BatchWriter | None = None
) -> list[StreamingQuery]:
    """Starts the classifier and the totals stream over a message stream.

    With an ``availableNow`` trigger the classifier finishes before the totals
    stream starts, so the totals see every message available now; with a
    processing-time trigger both run side by side.
    """
    classifier = start_classifier(messages, outputs, trigger)
    if trigger and (trigger.get("availableNow") or trigger.get("once")):
        await_all([classifier])
    return [classifier, start_totals(messages.sparkSession, outputs, trigger, serve)]


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Waits for queries started with an availableNow trigger, then checks errors."""
    for q in queries:
        if timeout_s is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_s):
            q.stop()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def read_vendor_totals(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Served vendor totals: the latest absolute total per vendor."""
    latest = read_latest(
        spark, outputs.table("vendor_totals"), ["VendorID"], VENDOR_TOTALS_SCHEMA
    )
    return latest.select(F.col("VendorID").cast("long"), "total_fare")


def read_classified(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Every message processed so far with its status, vendor and fare."""
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(outputs.table("classified"))


def read_rejects(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Rejected messages with their raw payload text."""
    return (
        read_classified(spark, outputs)
        .where(F.col("status") == REJECTED)
        .select("msg_offset", "payload")
    )


def served_keys(totals: DataFrame) -> DataFrame:
    """The store key and display text per vendor, as a key-value store serves them."""
    return ops.vendor_total_keys(totals)


def run_once(spark: SparkSession, messages: DataFrame, outputs: Outputs) -> None:
    """Processes everything available now, then stops (a restart continues)."""
    await_all(start_speed_layer(messages, outputs, {"availableNow": True}))


__all__ = [
    "Outputs",
    "start_speed_layer",
    "start_classifier",
    "start_totals",
    "read_classified",
    "start_keyed",
    "state_partitions",
    "FEW_KEYS_STATE_PARTITIONS",
    "await_all",
    "read_vendor_totals",
    "read_rejects",
    "served_keys",
    "run_once",
]
