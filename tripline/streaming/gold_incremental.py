"""Gold kept current as raw trip files arrive, re-aggregating only the dates they touch.

Each micro-batch of raw files:

1. writes its silver rows into silver partitioned by pickup date and by the
   batch that ingested them, replacing only that batch's folders, so a
   replayed batch rewrites the same files;
2. recomputes per-date partial aggregates (counts and sums per gold key) for
   the pickup dates the batch touched; the semi join on those dates lets Spark
   prune the silver scan to their partitions, and only their partial folders
   are replaced;
3. rebuilds the gold summaries from the partials (one row per date and key,
   so small) and writes the long table and the CSVs.

A late record for an old date therefore costs one date's recomputation, not a
full refresh, and the result equals a full refresh over all files seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripline.functions import trips as fx
from tripline.operators import cleaning, summaries
from tripline.plans.batch import GOLD_OUTPUTS
from tripline.schemas import silver_schema
from tripline.sources.sinks import write_csv_summary
from tripline.streaming.speed_layer import Outputs, apply_trigger

_KEYS = ["hour_of_day", "pickup_borough", "dropoff_borough", "payment_type_name"]
_SUMS = ["trips", "fare_sum", "fare_n", "minutes_sum", "minutes_n", "tip_sum", "tip_n"]

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("summary", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("payment_type_name", T.StringType()),
        T.StructField("trips", T.LongType()),
        T.StructField("fare_sum", T.DoubleType()),
        T.StructField("fare_n", T.LongType()),
        T.StructField("minutes_sum", T.DoubleType()),
        T.StructField("minutes_n", T.LongType()),
        T.StructField("tip_sum", T.DoubleType()),
        T.StructField("tip_n", T.LongType()),
        T.StructField("pickup_date", T.DateType()),
    ]
)


def daily_partials(silver: DataFrame) -> DataFrame:
    """Counts and sums per pickup date and gold key, for all three summaries at once."""
    prepared = silver.select(
        fx.pickup_date().alias("pickup_date"),
        fx.pickup_hour().alias("hour_of_day"),
        "pickup_borough",
        "dropoff_borough",
        fx.payment_type_name().alias("payment_type_name"),
        "VendorID",
        fx.nan_to_null("fare_amount").alias("_fare"),
        fx.nan_to_null("trip_duration_minutes").alias("_minutes"),
        fx.nan_to_null("tip_percentage").alias("_tip"),
    )
    sets = [["pickup_date", *summaries.GOLD_KEYS[n]] for n in summaries.GOLD_SUMMARIES]
    grouped = prepared.groupingSets(sets, "pickup_date", *_KEYS).agg(
        F.grouping("hour_of_day").alias("_not_hourly"),
        F.grouping("pickup_borough").alias("_not_borough"),
        F.count("VendorID").alias("trips"),
        F.sum("_fare").alias("fare_sum"),
        F.count("_fare").alias("fare_n"),
        F.sum("_minutes").alias("minutes_sum"),
        F.count("_minutes").alias("minutes_n"),
        F.sum("_tip").alias("tip_sum"),
        F.count("_tip").alias("tip_n"),
    )
    summary = (
        F.when(F.col("_not_hourly") == 0, F.lit("hourly"))
        .when(F.col("_not_borough") == 0, F.lit("borough"))
        .otherwise(F.lit("payment"))
    )
    tagged = grouped.withColumn("summary", summary)
    keep = (
        (F.col("summary") == "hourly")
        | (
            (F.col("summary") == "borough")
            & F.col("pickup_borough").isNotNull()
            & F.col("dropoff_borough").isNotNull()
        )
        | ((F.col("summary") == "payment") & F.col("payment_type_name").isNotNull())
    )
    return tagged.where(keep).select(*[f.name for f in PARTIALS_SCHEMA.fields])


def gold_long_from_partials(partials: DataFrame) -> DataFrame:
    """The long gold table from per-date partials: sums of sums, means as sum / count."""
    totals = partials.groupBy("summary", *_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])
    is_ = {n: F.col("summary") == n for n in summaries.GOLD_SUMMARIES}
    return totals.select(
        "summary",
        F.col("hour_of_day").cast("int"),
        "pickup_borough",
        "dropoff_borough",
        "payment_type_name",
        F.col("trips").cast("long"),
        F.when(is_["hourly"] | is_["borough"], F.try_divide("fare_sum", "fare_n")).alias("average_fare"),
        F.when(is_["hourly"], F.try_divide("minutes_sum", "minutes_n")).alias("average_duration_mins"),
        F.when(is_["payment"], F.try_divide("tip_sum", "tip_n")).alias("average_tip_percentage"),
    )


def _paths(outputs: Outputs) -> dict[str, str]:
    return {
        "silver": outputs.table("silver_by_date"),
        "partials": outputs.table("gold_daily_partials"),
        "long": outputs.table("gold_summaries_long"),
        "gold": outputs.table("gold"),
    }


def refresh_batch(zones_raw: DataFrame, outputs: Outputs):
    """The ``foreachBatch`` function of the incremental refresh."""
    paths = _paths(outputs)
    dated_schema = T.StructType(
        silver_schema().fields
        + [T.StructField("pickup_date", T.DateType()), T.StructField("ingest_batch", T.LongType())]
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_silver = cleaning.silver_trips(batch, zones_raw).withColumns(
            {"pickup_date": fx.pickup_date(), "ingest_batch": F.lit(int(batch_id)).cast("long")}
        )
        (
            new_silver.repartitionByRange("pickup_date", "tpep_pickup_datetime")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pickup_date", "ingest_batch")
            .parquet(paths["silver"])
        )
        silver = spark.read.schema(dated_schema).parquet(paths["silver"])
        touched = silver.where(F.col("ingest_batch") == int(batch_id)).select("pickup_date").distinct()
        affected = silver.join(touched, "pickup_date", "left_semi")
        (
            daily_partials(affected)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pickup_date")
            .parquet(paths["partials"])
        )
        partials = spark.read.schema(PARTIALS_SCHEMA).parquet(paths["partials"])
        gold_long_from_partials(partials).write.mode("overwrite").parquet(paths["long"])
        long = spark.read.parquet(paths["long"])
        for name, (table, _) in GOLD_OUTPUTS.items():
            write_csv_summary(summaries.from_long(long, name), f"{paths['gold']}/{table}")

    return run


def start_gold_incremental(
    trips: DataFrame, zones_raw: DataFrame, outputs: Outputs, trigger=None
) -> StreamingQuery:
    """Starts the incremental gold refresh over a stream of raw trip files."""
    writer = trips.writeStream.option("checkpointLocation", outputs.checkpoint("gold_incremental")).foreachBatch(
        refresh_batch(zones_raw, outputs)
    )
    return apply_trigger(writer, trigger).start()


def read_gold_long(spark, outputs: Outputs) -> DataFrame:
    """The long gold table as last written by the incremental refresh."""
    return spark.read.parquet(_paths(outputs)["long"])
