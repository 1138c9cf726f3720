"""The trip topic as a stream: a folder of message files, or a Kafka topic.

Both give msg_offset, published_at and payload; a Kafka topic also gives partition_id. The file form
reads every file already present on first start (the earliest offset) and then
each file as it arrives; the checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.schemas import MESSAGE_SCHEMA, PARTITIONED_MESSAGE_SCHEMA
from tripline.sources.tables import stream_source_path


def message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams a folder (or table path) of Parquet message files."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def partitioned_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a folder of message files with ``partition_id``; files without it are partition 0."""
    reader = spark.readStream.schema(PARTITIONED_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    messages = reader.parquet(stream_source_path(path))
    return messages.withColumn("partition_id", F.coalesce("partition_id", F.lit(0)))


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Streams a Kafka topic from the earliest offset on first start.

    Needs the Spark Kafka connector on the classpath. The record offset is the
    message offset, the record timestamp the publish time (read in the session
    time zone, which should be UTC) and the value the payload text. Offsets
    repeat between a topic's partitions, so ``partition_id`` comes with them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return kafka_messages(raw)


def kafka_messages(records: DataFrame) -> DataFrame:
    """Records of the Kafka source as messages."""
    return records.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
        F.col("value").cast("string").alias("payload"),
    )
