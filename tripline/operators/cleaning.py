"""Trip features and the cleaning step that turns enriched trips into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import trips as fx
from tripline.operators.enrich import attach_zones, broadcast_if_small, clean_zone_lookup
from tripline.schemas import SILVER_COLUMNS, TRIP_COLUMNS


def add_features(trips: DataFrame) -> DataFrame:
    """Adds duration, speed, tip percentage and time of day.

    Features are computed before filtering, with speed derived from the
    duration column so that both use the same value at the 100 mph edge.
    """
    with_minutes = trips.withColumn("trip_duration_minutes", fx.trip_duration_minutes())
    return with_minutes.withColumns(
        {
            "average_speed_mph": fx.average_speed_mph(),
            "tip_percentage": fx.tip_percentage(),
            "time_of_day": fx.time_of_day(fx.pickup_hour()),
        }
    )


def trip_features(trips: DataFrame) -> DataFrame:
    """Per raw trip: all columns plus the derived features and the pickup hour."""
    return add_features(trips).select(
        *TRIP_COLUMNS,
        "trip_duration_minutes",
        "average_speed_mph",
        "tip_percentage",
        fx.pickup_hour().alias("pickup_hour"),
        "time_of_day",
    )


def clean_trips(featured: DataFrame) -> DataFrame:
    """Keeps trips passing all four cleaning rules; a null or NaN fails a rule."""
    return featured.where(fx.keep_condition())


def silver_trips(trips: DataFrame, zones_raw: DataFrame) -> DataFrame:
    """Raw trips to silver: zone joins, features, cleaning, fixed column order."""
    enriched = attach_zones(trips, clean_zone_lookup(zones_raw))
    return clean_trips(add_features(enriched)).select(*SILVER_COLUMNS)


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Trips the cleaning step drops, each with the first rule it fails."""
    checked = add_features(trips).withColumn("reject_reason", fx.first_failed_rule())
    return checked.where(F.col("reject_reason").isNotNull()).select(
        *TRIP_COLUMNS, "trip_duration_minutes", "average_speed_mph", "reject_reason"
    )


def cleaning_rule_counts(trips: DataFrame) -> DataFrame:
    """Failing rows per rule, each rule counted on its own, plus rows failing any.

    One pass with conditional counts; the result is a single partial aggregate
    per task and a five-row stack.
    """
    checks = fx.rule_checks()
    featured = add_features(trips)
    counts = featured.agg(
        *[F.count_if(~ok).alias(name) for name, ok in checks.items()],
        F.count_if(fx.first_failed_rule().isNotNull()).alias("any"),
    )
    names = list(checks) + ["any"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (rule, failing_rows)")


def quality_by_date(trips: DataFrame, zones_raw: DataFrame) -> DataFrame:
    """Per pickup date: raw rows, silver rows and rows failing each cleaning rule.

    One pass over the raw trips. Instead of joining zone attributes, each trip
    is joined to the number of lookup rows of its pickup and dropoff zone (1
    when unmatched), which is how many silver rows it yields when it is kept.
    """
    per_id = zones_raw.groupBy(F.col("LocationID").cast("long").alias("_zid")).agg(
        F.count(F.lit(1)).alias("_m")
    )
    per_id = broadcast_if_small(per_id)
    featured = add_features(trips).withColumn("pickup_date", fx.pickup_date())
    pu = per_id.select(F.col("_zid").alias("_pu"), F.col("_m").alias("_m_pu"))
    do = per_id.select(F.col("_zid").alias("_do"), F.col("_m").alias("_m_do"))
    joined = featured.join(pu, featured["PULocationID"] == pu["_pu"], "left").join(
        do, featured["DOLocationID"] == do["_do"], "left"
    )
    fanout = F.coalesce(F.col("_m_pu"), F.lit(1)) * F.coalesce(F.col("_m_do"), F.lit(1))
    checks = fx.rule_checks()
    kept = None
    for ok in checks.values():
        kept = ok if kept is None else kept & ok
    return joined.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(F.when(kept, fanout).otherwise(F.lit(0))).cast("long").alias("silver_rows"),
        *[F.count_if(~ok).alias(f"{name}_failures") for name, ok in checks.items()],
    )
