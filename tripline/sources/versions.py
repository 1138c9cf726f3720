"""A keyed table that is replaced as a whole, version by version.

Each version lies in one of a few slots, so the number of files is bounded however many
versions there were. A version tells how many rows it has. Readers take the newest one that
is complete, so they never see a version that is being written or replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.keyed import read_if_present

#: Versions that are kept. A reader may take as long as it takes to write all but one of them.
SLOTS = 16
FIELDS = "version bigint, version_rows bigint, slot int"


def write_version(rows: DataFrame, path: str, version: int, keys: list[str], files: int) -> None:
    """Writes all current rows as ``version``, in ``files`` files dealt by key. May be repeated."""
    rows = rows.persist()
    try:
        told = {"version": version, "version_rows": rows.count(), "slot": version % SLOTS}
        (
            rows.withColumns({name: F.lit(value) for name, value in told.items()})
            .repartition(files, *keys)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(path)
        )
    finally:
        rows.unpersist()


def read_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version, of those below ``before`` if that is given; else no rows."""
    found = read_if_present(spark, path, f"{schema}, {FIELDS}", ignoreMissingFiles="true")
    if found is None:
        return spark.createDataFrame([], schema)
    versions = found.groupBy("version").agg(F.count("*").alias("n"), F.max("version_rows").alias("all"))
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.where("n = all").agg(F.max("version")).first()[0]
    return found.where(F.col("version").eqNullSafe(F.lit(newest))).drop("version", "version_rows", "slot")
