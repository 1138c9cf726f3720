"""Data-quality reports over the raw trip records and the zone lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions import trips as fx
from tripline.operators.enrich import broadcast_if_small
from tripline.schemas import AMOUNT_PART_COLUMNS, TRIP_COLUMNS

# The service month of the January 2023 trip file, as [start, end) wall clock.
SERVICE_MONTH_START = dt.datetime(2023, 1, 1)
SERVICE_MONTH_END = dt.datetime(2023, 2, 1)

# Largest accepted gap between total_amount and the sum of its parts.
AMOUNT_TOLERANCE = 0.01

# Leading or trailing white space, Unicode-aware.
_UNTRIMMED = r"(?U)^\s|\s$"

# Text the defect report counts as a missing name or zone.
DEFECT_MISSING_TOKENS = ["", "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"]


def _missing(c: str):
    return F.col(c).isNull() | F.col(c).isin(DEFECT_MISSING_TOKENS)


def _ntz(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def payment_code_counts(trips: DataFrame) -> DataFrame:
    """Trips per payment code (null as its own row) with the code's name."""
    return (
        trips.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("payment_type", fx.payment_type_name().alias("payment_type_name"), "trips")
    )


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids per role that match no lookup row, with their trip counts.

    Trips are first reduced to (role, id, count) by a partial aggregate, so the
    anti join against the lookup's ids runs on a few hundred rows.
    """
    used = (
        trips.select(
            F.explode(
                F.array(
                    F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                    F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
                )
            ).alias("u")
        )
        .select("u.role", "u.location_id")
        .groupBy("role", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = broadcast_if_small(
        zones.select(F.col("LocationID").cast("long").alias("location_id")).distinct()
    )
    return used.join(known, "location_id", "left_anti").select("role", "location_id", "trips")


ZONE_ISSUES = ["duplicate_id", "missing_borough", "missing_zone", "missing_service_zone", "untrimmed_text"]


def zone_lookup_defects(zones: DataFrame) -> DataFrame:
    """Per LocationID and issue, the number of lookup rows with that issue."""
    untrimmed = (
        F.coalesce(F.col("Borough").rlike(_UNTRIMMED), F.lit(False))
        | F.coalesce(F.col("Zone").rlike(_UNTRIMMED), F.lit(False))
        | F.coalesce(F.col("service_zone").rlike(_UNTRIMMED), F.lit(False))
    )
    per_id = zones.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_missing("Borough")).alias("missing_borough"),
        F.count_if(_missing("Zone")).alias("missing_zone"),
        F.count_if(_missing("service_zone")).alias("missing_service_zone"),
        F.count_if(untrimmed).alias("untrimmed_text"),
    )
    per_id = per_id.withColumn("duplicate_id", F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)))
    stack = ", ".join(f"'{i}', `{i}`" for i in ZONE_ISSUES)
    return (
        per_id.selectExpr("LocationID", f"stack({len(ZONE_ISSUES)}, {stack}) as (issue, rows)")
        .where(F.col("rows") > 0)
        .select(F.col("LocationID").cast("long"), "issue", F.col("rows").cast("long"))
    )


def raw_trip_duplicates(trips: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Grouping on every column treats null as equal to null and NaN as equal to
    NaN. The trips are read once, and copies are combined in each task first.
    """
    return (
        trips.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def distinct_trip_records(trips: DataFrame) -> DataFrame:
    """One row per distinct raw record."""
    return trips.select(*TRIP_COLUMNS).dropDuplicates()


def late_trip_records(
    trips: DataFrame,
    start: dt.datetime = SERVICE_MONTH_START,
    end: dt.datetime = SERVICE_MONTH_END,
) -> DataFrame:
    """Trips whose pickup lies outside [start, end); the test reaches the scan."""
    p = F.col("tpep_pickup_datetime")
    return trips.where((p < _ntz(start)) | (p >= _ntz(end))).select(*TRIP_COLUMNS)


def trip_null_profile(trips: DataFrame) -> DataFrame:
    """Null and NaN counts of every column in one pass over the table."""
    dtypes = dict(trips.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in trips.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if dtypes[c] in ("double", "float"):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"{c}__nan"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__nan"))
    counts = trips.agg(*aggs)
    stack = ", ".join(f"'{c}', `_rows`, `{c}__null`, `{c}__nan`" for c in trips.columns)
    return counts.selectExpr(
        f"stack({len(trips.columns)}, {stack}) as (column_name, rows, null_count, nan_count)"
    )


def amount_parts() -> Column:
    """Sum of the money parts of total_amount, null parts taken as 0."""
    expr = None
    for c in AMOUNT_PART_COLUMNS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        expr = term if expr is None else expr + term
    return expr


def amount_mismatch_trips(trips: DataFrame, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Trips whose total differs from the sum of its parts by more than the tolerance."""
    total = F.col("total_amount")
    difference = total - amount_parts()
    part_is_nan = None
    for c in AMOUNT_PART_COLUMNS:
        t = F.coalesce(F.isnan(F.col(c)), F.lit(False))
        part_is_nan = t if part_is_nan is None else part_is_nan | t
    mismatch = (
        total.isNull()
        | F.isnan(total)
        | part_is_nan
        | F.coalesce(F.abs(difference) > tolerance, F.lit(False))
    )
    return trips.withColumn("difference", difference).where(mismatch).select(*TRIP_COLUMNS, "difference")
