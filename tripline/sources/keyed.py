"""A keyed table that streaming jobs upsert into, batch by batch.

Each micro-batch writes the absolute current values of the keys it changed into
its own ``batch_id=<n>`` partition, replacing only that partition (dynamic
partition overwrite). A replayed batch therefore rewrites identical rows and
leaves the table unchanged. Every so many batches the current value of all keys
is written as a snapshot beside the table. Readers take the newest snapshot and
the batches after it, so a look-up reads a bounded number of partitions however
long the stream has run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.messages import vendor_key

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "through_batch"
BATCHES_PER_SNAPSHOT = 200
# Spark's conditions for a path that is missing, and for one that holds no file yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_present(spark: SparkSession, path: str, schema=None, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there.

    Any other fault, such as a denied or unreadable path, is raised.
    """
    reader = spark.read.options(**options)
    reader = reader if schema is None else reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def _replace_partition(rows: DataFrame, column: str, value: int, path: str) -> None:
    (
        rows.withColumn(column, F.lit(int(value)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def upsert_batch(
    batch: DataFrame, batch_id: int, path: str, keys: list[str] | None = None, every: int = BATCHES_PER_SNAPSHOT
) -> None:
    """Writes one batch of absolute per-key values; idempotent per batch id.

    With ``keys``, every ``every``-th batch also writes a snapshot.
    """
    _replace_partition(batch, BATCH_COLUMN, batch_id, path)
    if keys and (batch_id + 1) % every == 0:
        schema = batch.withColumn(BATCH_COLUMN, F.lit(0).cast("long")).schema
        current = read_latest(batch.sparkSession, path, keys, schema, before=batch_id + 1)
        _replace_partition(current, SNAPSHOT_COLUMN, batch_id, snapshot_path(path))


def upsert_writer(path: str, keys: list[str] | None = None):
    """A ``foreachBatch`` function that upserts into the keyed table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, path, keys)

    return write


def snapshot_path(path: str) -> str:
    """Where the snapshots of a keyed table lie."""
    return f"{path.rstrip('/')}_snapshots"


def _log(spark: SparkSession, path: str, schema, before: int | None) -> DataFrame:
    """The newest snapshot and the batches after it, up to but without ``before``."""
    log = read_if_present(spark, path, schema)
    if log is None:
        if schema is None:
            raise ValueError(f"there is no keyed table at {path}")
        return spark.createDataFrame([], schema)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    snapshots = read_if_present(spark, snapshot_path(path))
    if snapshots is None:
        return log
    if before is not None:
        snapshots = snapshots.where(F.col(SNAPSHOT_COLUMN) < before)
    newest = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    if newest is None:
        return log
    snapshot = snapshots.where(F.col(SNAPSHOT_COLUMN) == newest).withColumnRenamed(SNAPSHOT_COLUMN, BATCH_COLUMN)
    return log.where(F.col(BATCH_COLUMN) > newest).unionByName(snapshot.select(*log.columns))


def read_latest(spark: SparkSession, path: str, keys: list[str], schema=None, before: int | None = None) -> DataFrame:
    """Current value per key: the row written by the latest batch.

    ``schema`` (including the ``batch_id`` column) makes the read typed and
    lets a table that has not received any row yet read as empty. With
    ``before``, only batches below that id count.

    One aggregation over the log; ``max_by`` keeps it a partial-then-final
    hash aggregate instead of a window over all versions.
    """
    log = _log(spark, path, schema, before)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def redis_writer(host: str, port: int = 6379, db: int = 0):
    """A ``foreachBatch`` function that sets each key to its absolute total in Redis.

    Expects ``VendorID`` and ``total_fare``; keys are those of ``vendor_key``.
    Writes run on executors, one connection per partition; setting absolute
    values makes a replayed batch harmless. Needs the ``redis`` package on the
    executors.
    """

    def write_partition(rows) -> None:
        import redis

        client = redis.Redis(host=host, port=port, db=db)
        pipe = client.pipeline(transaction=False)
        for row in rows:
            pipe.set(row["key_name"], repr(float(row["total_fare"])))
        pipe.execute()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(vendor_key("VendorID").alias("key_name"), "total_fare").foreachPartition(write_partition)

    return write
