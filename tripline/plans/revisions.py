"""Silver and gold that follow an upload through its corrected versions.

Of every version taken in, only the pickup dates whose rows changed are built again. To tell
which those are, the rows are compared by digest with those of the version before, copies
counted one by one, so the earlier files need not be kept.

Tables are split by run and pickup date, and a list names the run that holds each date. It is
replaced last, and at once: readers see either the old version's dates or the new one's, and a
run that broke off leaves nothing that counts. Files of replaced dates stay where they are, and
so do a run's digests of dates that it found unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import trips as fx
from tripline.operators import cleaning, summaries
from tripline.plans.batch import GOLD_OUTPUTS, ROWS_PER_FILE, deal_by_date
from tripline.schemas import TRIP_SCHEMA, silver_schema
from tripline.session import checkpoint_root
from tripline.sources.keyed import read_if_present
from tripline.sources.sinks import read_csv_summary, write_csv_summary
from tripline.sources.versions import read_version, write_version
from tripline.streaming.gold_incremental import PARTIALS_SCHEMA, daily_partials, gold_long_from_partials

#: The run that holds each pickup date, and that run's number.
DATES_SCHEMA = "pickup_date date, run string, number bigint"
DIGESTS_SCHEMA = "digest binary, copies bigint, more bigint, run string, pickup_date date"
CHANGES_SCHEMA = "pickup_date date, added bigint, withdrawn bigint"
#: Of a SHA-256 digest. Among 200 million trips, two different ones agree in these with odds of 1 to 10**12.
DIGEST_BYTES = 12


def _columns(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != "pickup_date")


SILVER_SCHEMA = f"{_columns(silver_schema())}, run string, pickup_date date"
DAILY_SCHEMA = f"{_columns(PARTIALS_SCHEMA)}, run string, pickup_date date"


def row_digests(trips: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Each different raw trip as a digest, with its pickup date and number of copies.

    ``more`` is how many copies that is beyond those in ``before``, the digests of an earlier
    version; its rows that are gone have no copies. Null equals null, NaN equals NaN and 0.0
    equals -0.0. Rows are moved once, to where their date is written, a busy date in pieces.
    """
    plain = [F.col(f.name) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name) for f in TRIP_SCHEMA.fields]
    text = F.to_json(F.array(*[c.cast("string") for c in plain]))
    rows = trips.select(fx.pickup_date().alias("pickup_date"), F.unhex(F.substring(F.sha2(text, 256), 1, 2 * DIGEST_BYTES)).alias("digest"))
    dates = rows.select("pickup_date")
    rows = rows.select("*", F.lit(1).cast("long").alias("copies"), F.lit(1).cast("long").alias("more"))
    if before is not None:
        dates = dates.unionByName(before.select("pickup_date"))
        digest = F.substring("digest", 1, DIGEST_BYTES).alias("digest")
        rows = rows.unionByName(before.select("pickup_date", digest, F.lit(0).cast("long").alias("copies"), (-F.col("copies")).alias("more")))
    most = dates.groupBy("pickup_date").count().agg(F.max("count")).first()[0] or 1
    piece = F.pmod(F.xxhash64("digest"), F.lit(-(-most // ROWS_PER_FILE))).alias("piece")
    return (
        rows.select("*", piece)
        .repartition("pickup_date", "piece")
        .groupBy("pickup_date", "piece", "digest")
        .agg(F.sum("copies").alias("copies"), F.sum("more").alias("more"))
        .drop("piece")
    )


def changed_dates(digests: DataFrame) -> DataFrame:
    """Rows added and withdrawn per pickup date, from digests compared with those before."""
    return digests.where("more != 0").groupBy("pickup_date").agg(
        F.sum(F.greatest("more", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("withdrawn")
    )


def _of_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """The rows of the given pickup dates, and of their run if ``dates`` names one."""
    on = rows["pickup_date"].eqNullSafe(dates["pickup_date"])
    if "run" in dates.columns:
        on = on & (rows["run"] == dates["run"])
    return rows.join(dates, on, "left_semi")


def _stored(spark: SparkSession, root: str, table: str, schema: str, dates: DataFrame) -> DataFrame:
    rows = read_if_present(spark, f"{root}/{table}", schema)
    return spark.createDataFrame([], schema) if rows is None else _of_dates(rows, dates)


def _write(rows: DataFrame, root: str, table: str, run: str) -> None:
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "pickup_date").parquet(f"{root}/{table}")


def _dates(spark: SparkSession, root: str) -> DataFrame:
    return read_version(spark, f"{root}/dates", DATES_SCHEMA)


def take_in(trips: DataFrame, zones_raw: DataFrame, root: str) -> DataFrame:
    """Brings silver and gold under ``root`` into line with this version of the upload.

    The first version counts as all new. Returns one row per changed pickup date: rows added
    and withdrawn, and the date's silver rows and their fares now. Taking in the same version
    again changes nothing and returns no rows. Silver of unchanged dates keeps the zone names
    that it was built with. One run at a time may write to ``root``.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    run = uuid.uuid4().hex
    known = _dates(spark, root)
    before = _stored(spark, root, "digests", DIGESTS_SCHEMA, known).where("copies > 0")
    _write(row_digests(trips, before), root, "digests", run)
    digests = spark.read.schema(DIGESTS_SCHEMA).parquet(f"{root}/digests").where(F.col("run") == run)
    changed_dates(digests).write.parquet(f"{root}/changes/{run}")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{root}/changes/{run}")
    if not changes.isEmpty():
        _replace_dates(trips, zones_raw, root, run, changes, known)
    own = _of_dates(read_silver(spark, root), changes).groupBy("pickup_date")
    now = own.agg(F.count(F.lit(1)).alias("silver_rows"), F.sum("fare_amount").alias("fare_total"))
    return changes.join(now.withColumnRenamed("pickup_date", "_date"), F.col("pickup_date").eqNullSafe(F.col("_date")), "left").select(
        "pickup_date", "added", "withdrawn", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"), "fare_total"
    )


def _replace_dates(trips: DataFrame, zones_raw: DataFrame, root: str, run: str, changes: DataFrame, known: DataFrame) -> None:
    spark = trips.sparkSession
    dated = _of_dates(trips.withColumn("pickup_date", fx.pickup_date()), changes)
    silver = cleaning.silver_trips(deal_by_date(dated), zones_raw).withColumn("pickup_date", fx.pickup_date())
    _write(silver, root, "silver", run)

    number = (known.agg(F.max("number")).first()[0] or 0) + 1
    new = changes.select("pickup_date", F.lit(run).alias("run"), F.lit(number).cast("long").alias("number"))
    kept = known.join(changes, known["pickup_date"].eqNullSafe(changes["pickup_date"]), "left_anti")
    dates = kept.unionByName(new).checkpoint()

    daily = daily_partials(_stored(spark, root, "silver", SILVER_SCHEMA, new))
    _write(daily.repartitionByRange("pickup_date"), root, "daily", run)
    long_path = f"{root}/gold/{run}/summaries_long"
    gold_long_from_partials(_stored(spark, root, "daily", DAILY_SCHEMA, dates)).write.parquet(long_path)
    for name, (table, _) in GOLD_OUTPUTS.items():
        write_csv_summary(summaries.from_long(spark.read.parquet(long_path), name), f"{root}/gold/{run}/{table}")
    write_version(dates, f"{root}/dates", number, ["pickup_date"], 1)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver of the version taken in last, with ``pickup_date``."""
    return _stored(spark, root, "silver", SILVER_SCHEMA, _dates(spark, root)).drop("run")


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One gold summary (hourly, borough or payment) of the version taken in last."""
    table, schema = GOLD_OUTPUTS[name]
    run = _dates(spark, root).agg(F.max_by("run", "number")).first()[0]
    if run is None:
        return spark.createDataFrame([], schema)
    return read_csv_summary(spark, f"{root}/gold/{run}/{table}", schema)
