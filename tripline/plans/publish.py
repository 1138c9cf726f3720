"""Publishing silver trips as JSON messages on the trip topic.

The topic here is a folder of Parquet message files (msg_offset, published_at,
payload), the form the speed layer streams from; a Kafka topic takes the same
``value`` column through Spark's Kafka sink.
"""

from __future__ import annotations

import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.messages import encode_row_json
from tripline.schemas import MESSAGE_SCHEMA, PARTITIONED_MESSAGE_SCHEMA, silver_schema
from tripline.sources.keyed import NOTHING_WRITTEN, read_if_present

log = logging.getLogger(__name__)

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def sample_exact_n(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED, strict: bool = False) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same input.

    Rows are ranked by a seeded 64-bit hash of all their values (ties broken by
    the values themselves) and the first n are kept. Spark takes the top n per
    task and merges them, so nothing but n rows per task is ever sorted or
    moved. The sample is one partition; saying so keeps later steps, such as the
    encoding, from being applied to all rows first. With ``strict`` a short input
    raises instead of returning all rows.
    """
    if strict and df.limit(n).count() < n:
        raise ValueError(f"fewer than {n} rows to sample")
    cols = [F.col(f"`{c}`") for c in df.columns]
    ranked = df.withColumn("_sample_rank", F.xxhash64(F.lit(seed), *cols))
    return ranked.orderBy("_sample_rank", *cols).limit(n).coalesce(1).drop("_sample_rank")


def encode_messages(df: DataFrame) -> DataFrame:
    """One ``value`` column: each row as a flat JSON object."""
    return df.select(encode_row_json(df.dtypes).alias("value"))


def as_topic_rows(values: DataFrame, first_offset: int = 0) -> DataFrame:
    """Numbers a bounded set of messages (a sample) as topic rows.

    The global numbering is only used on samples, whose size is capped by n.
    """
    order = Window.orderBy("value")
    return values.select(
        (F.row_number().over(order) - 1 + F.lit(first_offset)).cast("long").alias("msg_offset"),
        F.localtimestamp().alias("published_at"),
        F.col("value").alias("payload"),
    )


def next_offset(spark: SparkSession, topic_path: str) -> int:
    """The offset after the largest one on a file topic; 0 for a new topic."""
    topic = read_if_present(spark, topic_path, MESSAGE_SCHEMA)
    last = None if topic is None else topic.agg(F.max("msg_offset")).first()[0]
    return 0 if last is None else last + 1


def as_partitioned_rows(spark: SparkSession, values: DataFrame, topic_path: str, partitions: int) -> DataFrame:
    """A sample as rows of a topic with partitions, each going on after its last offset.

    Rows are one file, so the offsets of all partitions appear together or not at all, and
    a publication that broke off leaves none behind.
    """
    topic = read_if_present(spark, topic_path, PARTITIONED_MESSAGE_SCHEMA)
    topic = spark.createDataFrame([], PARTITIONED_MESSAGE_SCHEMA) if topic is None else topic
    ends = topic.groupBy(F.coalesce("partition_id", F.lit(0)).alias("partition_id")).agg((F.max("msg_offset") + 1).alias("next"))
    order = Window.partitionBy("partition_id").orderBy("value")
    dealt = values.withColumn("partition_id", F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int"))
    numbered = dealt.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(ends), "partition_id", "left")
    return numbered.select(
        (F.col("place") + F.coalesce("next", F.lit(0))).cast("long").alias("msg_offset"),
        F.localtimestamp().alias("published_at"),
        F.col("value").alias("payload"),
        "partition_id",
    ).coalesce(1)


def write_topic(topic_rows: DataFrame, topic_path: str) -> int:
    """Appends messages to a file topic; returns the number sent."""
    obs = Observation("messages_sent")
    topic_rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(topic_path)
    return int(obs.get["n"])


def write_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publishes each value as one keyless Kafka message (needs the Kafka connector)."""
    (
        values.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def wait_for_table(spark: SparkSession, path: str, schema, timeout_s: float = 900.0, poll_s: float = 30.0):
    """Returns the table at ``path`` once it can be read, or None after ``timeout_s``."""
    deadline = time.monotonic() + timeout_s
    while True:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in NOTHING_WRITTEN:
                raise
            if time.monotonic() >= deadline:
                log.error("no table at %s after %.0f s; nothing published", path, timeout_s)
                return None
            time.sleep(min(poll_s, max(0.0, deadline - time.monotonic())))


def publish_sample(
    spark: SparkSession,
    silver_path: str,
    topic_path: str,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    wait_timeout_s: float = 900.0,
    poll_s: float = 30.0,
    kafka_servers: str | None = None,
    partitions: int | None = None,
) -> int:
    """Waits for silver, samples n rows, publishes them; returns messages sent.

    ``topic_path`` is the folder of a file topic or, with ``kafka_servers``, the
    name of a Kafka topic. ``partitions`` deals the messages of a file topic into
    as many partitions.
    """
    silver = wait_for_table(spark, silver_path, silver_schema(), wait_timeout_s, poll_s)
    if silver is None:
        return 0
    values = encode_messages(sample_exact_n(silver, n, seed))
    if kafka_servers:
        obs = Observation("messages_sent")
        write_kafka(values.observe(obs, F.count(F.lit(1)).alias("n")), kafka_servers, topic_path)
        return int(obs.get["n"])
    if partitions:
        rows = as_partitioned_rows(spark, values, topic_path, partitions)
    else:
        rows = as_topic_rows(values, next_offset(spark, topic_path))
    sent = write_topic(rows, topic_path)
    log.info("messages published: %d", sent)
    return sent


def publish_batch_sample(topic_path: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED):
    """A ``foreachBatch`` function publishing a sample of each arriving batch.

    The batch's messages go to their own ``batch_id`` partition of the topic,
    replaced on a replay, so a retried batch is not published twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = as_topic_rows(encode_messages(sample_exact_n(batch, n, seed)), batch_id * n)
        (
            rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(topic_path)
        )

    return publish
