"""Fare totals over a topic of several partitions.

Offsets repeat between partitions, so a message is known by its partition and offset.
Each partition's totals are kept apart, with the last offset that they include, and a
vendor's total is the sum over the partitions.

The totals are a table that every micro-batch replaces: those of the batch before, and what
the new messages add. There is no other state. So a stream can go on with any number of files
for its totals, and a batch that broke off is repeated from the same totals as the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.messages import ACCEPTED, REJECTED
from tripline.operators import messages as ops
from tripline.sources.keyed import read_if_present, upsert_batch
from tripline.sources.versions import read_version, write_version
from tripline.streaming.speed_layer import FEW_KEYS_STATE_PARTITIONS, BatchWriter, Outputs, apply_trigger

KEYS = ["partition_id", "VendorID"]
TOTALS_SCHEMA = "partition_id int, VendorID bigint, messages bigint, total_fare double, last_offset bigint"
REJECTS_SCHEMA = "partition_id int, msg_offset bigint, payload string, batch_id bigint"


def _added(classified: DataFrame) -> DataFrame:
    accepted = classified.where(F.col("status") == ACCEPTED)
    return accepted.select(
        "partition_id",
        F.col("vendor_id").alias("VendorID"),
        F.lit(1).cast("long").alias("messages"),
        F.col("fare").alias("total_fare"),
        F.col("msg_offset").alias("last_offset"),
    )


def start_partition_totals(
    messages: DataFrame,
    outputs: Outputs,
    trigger: dict | None = None,
    serve: BatchWriter | None = None,
    partitions: int = FEW_KEYS_STATE_PARTITIONS,
) -> StreamingQuery:
    """Keeps totals per partition and vendor, and the rejected messages, of a message stream.

    Messages have ``partition_id``, ``msg_offset`` and ``payload``. ``serve`` gets the fare totals
    over all partitions of the vendors that a batch changed. ``partitions`` is how many parts the
    totals are kept in; a stream that is started again may have another number.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ["partition_id", "msg_offset", "payload"]
        classified = ops.classify_messages(batch.select(*columns), columns).persist()
        try:
            new = _added(classified)
            totals = read_version(spark, outputs.table("partition_totals"), TOTALS_SCHEMA, before=batch_id).unionByName(new)
            totals = totals.groupBy(*KEYS).agg(
                F.sum("messages").alias("messages"), F.sum("total_fare").alias("total_fare"), F.max("last_offset").alias("last_offset")
            )
            write_version(totals, outputs.table("partition_totals"), batch_id, KEYS, partitions)
            upsert_batch(classified.where(F.col("status") == REJECTED).select(*columns), batch_id, outputs.table("rejects"))
            if serve:
                changed = vendor_totals(spark, outputs).join(new.select("VendorID").distinct(), "VendorID", "left_semi")
                serve(changed.select("VendorID", "total_fare"), batch_id)
        finally:
            classified.unpersist()

    writer = messages.writeStream.option("checkpointLocation", outputs.checkpoint("partition_totals")).foreachBatch(write)
    return apply_trigger(writer, trigger).start()


def read_partition_totals(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Accepted messages, fares and last offset per partition and vendor."""
    return read_version(spark, outputs.table("partition_totals"), TOTALS_SCHEMA)


def vendor_totals(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Each vendor's messages, fares and last offset over all partitions."""
    return read_partition_totals(spark, outputs).groupBy("VendorID").agg(
        F.sum("messages").alias("messages"), F.sum("total_fare").alias("total_fare"), F.max("last_offset").alias("last_offset")
    )


def read_rejects(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Rejected messages with partition, offset and raw text."""
    rows = read_if_present(spark, outputs.table("rejects"), REJECTS_SCHEMA)
    rows = spark.createDataFrame([], REJECTS_SCHEMA) if rows is None else rows
    return rows.drop("batch_id")
