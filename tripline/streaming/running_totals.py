"""Per-message running fare totals per vendor, over a stream whose messages may come late.

A message that arrives after others with higher offsets changes all of their totals. So the
stream writes no totals: it appends the accepted messages, and each batch's fares per vendor
and block of offsets. Readers add up the messages of the blocks that they ask for, on top of
the blocks before them. However old a late message is, it costs one more row, and the next
reader finds every later total corrected.

Both tables are written per batch id: a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.operators import messages as ops
from tripline.operators.ordered import DEFAULT_BLOCK_SIZE, running_sum
from tripline.sources.keyed import read_if_present, upsert_batch
from tripline.streaming.speed_layer import Outputs, apply_trigger

ACCEPTED_SCHEMA = "msg_offset bigint, VendorID bigint, fare double"
OUTPUT_SCHEMA = f"{ACCEPTED_SCHEMA}, running_total double"
BLOCKS_SCHEMA = "block bigint, VendorID bigint, fares double, batch_id bigint"


def add_batch(outputs: Outputs, block_size: int = DEFAULT_BLOCK_SIZE):
    """A ``foreachBatch`` function that stores a batch's accepted messages and their blocks' fares."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            upsert_batch(rows, batch_id, outputs.table("running_accepted"))
            block = F.floor(F.col("msg_offset") / block_size).alias("block")
            fares = rows.groupBy(block, "VendorID").agg(F.sum("fare").alias("fares"))
            upsert_batch(fares, batch_id, outputs.table("running_blocks"))
        finally:
            rows.unpersist()

    return write


def start_running_totals(messages: DataFrame, outputs: Outputs, trigger=None) -> StreamingQuery:
    """Starts the running-total stream over a message stream."""
    classified = ops.classify_messages(messages, ["msg_offset", "payload"])
    accepted = ops.accepted(classified).select("msg_offset", F.col("vendor_id").alias("VendorID"), "fare")
    writer = accepted.writeStream.option("checkpointLocation", outputs.checkpoint("running_totals"))
    return apply_trigger(writer.foreachBatch(add_batch(outputs)), trigger).start()


def read_running_totals(
    spark: SparkSession,
    outputs: Outputs,
    first: int | None = None,
    last: int | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Each accepted message and its vendor's total right after it, in order of offsets.

    With ``first`` or ``last``, only of messages from and up to these offsets; the messages of
    earlier blocks aren't read then. ``block_size`` must be the one that the stream writes with.
    """
    stored = read_if_present(spark, outputs.table("running_accepted"), f"{ACCEPTED_SCHEMA}, batch_id bigint")
    if stored is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    rows = stored.drop("batch_id")
    if last is not None:
        rows = rows.where(F.col("msg_offset") <= last)
    if first is None:
        totals = running_sum(rows, "msg_offset", "fare", "running_total", ["VendorID"], block_size)
        return totals.select("msg_offset", "VendorID", "fare", "running_total")
    block = first // block_size
    asked = running_sum(
        rows.where(F.col("msg_offset") >= block * block_size), "msg_offset", "fare", "_since", ["VendorID"], block_size
    ).where(F.col("msg_offset") >= first)
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(outputs.table("running_blocks")).where(F.col("block") < block)
    earlier = blocks.groupBy("VendorID").agg(F.sum("fares").alias("_before"))
    total = F.coalesce("_before", F.lit(0.0)) + F.col("_since")
    return asked.join(earlier, "VendorID", "left").select("msg_offset", "VendorID", "fare", total.alias("running_total"))
