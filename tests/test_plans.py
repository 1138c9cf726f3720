"""Physical plans: broadcast joins, pushed filters, pruned scans, no Python UDFs."""

from conftest import tables
from tripline.plans import reports, speed


def executed(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_summary_prunes_columns_and_aggregates_partially(spark):
    plan = executed(reports.zone_hour_summary(spark, tables("sf0.01")))
    assert "partial_count" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "trip_records" in line][0]
    assert "total_amount" not in scan and "store_and_fwd_flag" not in scan


def test_running_totals_do_not_window_over_whole_vendor(spark):
    plan = executed(speed.vendor_running_totals(spark, tables("sf0.01")))
    assert "_block" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_late_trips_filter_reaches_scan(spark):
    plan = executed(reports.late_trip_records(spark, tables("sf0.01")))
    assert "PushedFilters: [Or(LessThan(tpep_pickup_datetime" in plan


def test_incremental_gold_prunes_silver_to_touched_dates(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tripline.functions import trips as fx
    from tripline.operators import cleaning
    from tripline.sources.tables import TripTables
    from tripline.streaming.gold_incremental import daily_partials

    t = TripTables(spark, tables("sf0.01"))
    silver = cleaning.silver_trips(t.trips(), t.zones()).withColumns(
        {"pickup_date": fx.pickup_date(), "ingest_batch": F.lit(0).cast("long")}
    )
    silver.write.partitionBy("pickup_date", "ingest_batch").parquet(f"{scratch_dir}/silver")
    stored = spark.read.parquet(f"{scratch_dir}/silver")
    touched = stored.where(F.col("ingest_batch") == 0).select("pickup_date").distinct()
    partials = daily_partials(stored.join(touched, "pickup_date", "left_semi"))
    partials.collect()
    assert "dynamicpruningexpression(pickup_date" in executed(partials)
