"""Summaries over silver trips: the three gold tables and further reports.

Every summary is a single grouped aggregate. Spark computes it as a partial
aggregate inside the scan stage, so each task sends at most one row per group
to the shuffle; a hot key (one airport zone holds a large share of trips) is
combined map-side and never lands in one task as raw rows.

Counting rules used throughout: "trips" counts rows with a non-null VendorID
unless stated otherwise; means and sums skip null and NaN values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions import trips as fx

# Accuracy of the approximate aggregates. percentile_approx keeps ranks within
# 1/accuracy of the group's row count: 1,000 gives 0.1 %, ten times inside the
# 1 % the quantile reports promise, while each task's per-group sketch, which
# is what the shuffle carries, stays small. approx_count_distinct has a relative
# standard deviation of rsd: 1 % keeps a 5 % bound five deviations away (its
# dense sketch is about 12 KB per group and task).
QUANTILE_ACCURACY = 1_000
DISTINCT_RSD = 0.01

AIRPORT_SERVICE_ZONE = "Airports"
DISTANCE_BAND_CAP = 30
TIP_BIN_WIDTH = 5.0
TIP_BIN_CAP = 100.0


def trips_count() -> Column:
    """Trips as counted throughout: rows with a non-null VendorID."""
    return F.count("VendorID")


def mean(c: str) -> Column:
    """Mean skipping null and NaN; null if nothing remains."""
    return F.avg(fx.nan_to_null(c))


def total(c: str) -> Column:
    """Sum skipping null and NaN; null if nothing remains."""
    return F.sum(fx.nan_to_null(c))


def _with_hour(silver: DataFrame) -> DataFrame:
    return silver.withColumn("hour_of_day", fx.pickup_hour())


# Gold layer.

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("average_fare", T.DoubleType()),
        T.StructField("average_duration_mins", T.DoubleType()),
    ]
)
BOROUGH_SCHEMA = T.StructType(
    [
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("number_of_trips", T.LongType()),
        T.StructField("average_fare", T.DoubleType()),
    ]
)
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_name", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("average_tip_percentage", T.DoubleType()),
    ]
)


def gold_hourly_summary(silver: DataFrame) -> DataFrame:
    """Per pickup hour of day, all dates pooled, in hour order."""
    return (
        _with_hour(silver)
        .groupBy("hour_of_day")
        .agg(
            trips_count().alias("total_trips"),
            mean("fare_amount").alias("average_fare"),
            mean("trip_duration_minutes").alias("average_duration_mins"),
        )
        .orderBy("hour_of_day")
    )


def gold_borough_summary(silver: DataFrame) -> DataFrame:
    """Per directed (pickup, dropoff) borough pair with both known; busiest first."""
    return (
        silver.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(trips_count().alias("number_of_trips"), mean("fare_amount").alias("average_fare"))
        .orderBy(F.desc("number_of_trips"), "pickup_borough", "dropoff_borough")
    )


def gold_payment_summary(silver: DataFrame) -> DataFrame:
    """Per named payment type: trips and mean per-trip tip percentage."""
    return (
        silver.withColumn("payment_type_name", fx.payment_type_name())
        .where(F.col("payment_type_name").isNotNull())
        .groupBy("payment_type_name")
        .agg(trips_count().alias("total_trips"), mean("tip_percentage").alias("average_tip_percentage"))
        .orderBy("payment_type_name")
    )


GOLD_SUMMARIES = {
    "hourly": gold_hourly_summary,
    "borough": gold_borough_summary,
    "payment": gold_payment_summary,
}


def gold_summary(silver: DataFrame, name: str) -> DataFrame:
    """One gold summary by name; an unknown name raises ValueError."""
    if name not in GOLD_SUMMARIES:
        raise ValueError(f"unknown summary {name!r}; expected one of {sorted(GOLD_SUMMARIES)}")
    return GOLD_SUMMARIES[name](silver)


GOLD_KEYS = {
    "hourly": ["hour_of_day"],
    "borough": ["pickup_borough", "dropoff_borough"],
    "payment": ["payment_type_name"],
}


def check_summary_names(names) -> None:
    """Raises ValueError for any name that is not a gold summary."""
    unknown = [n for n in names if n not in GOLD_SUMMARIES]
    if unknown:
        raise ValueError(f"unknown summary names {unknown}; expected {sorted(GOLD_SUMMARIES)}")


def gold_summaries_long(silver: DataFrame, names=("hourly", "borough", "payment")) -> DataFrame:
    """The requested gold summaries as one long table, from a single pass over silver.

    Grouping sets turn each silver row into one row per summary (an Expand) in
    the scan stage, followed by one partial aggregate and one small shuffle,
    instead of one scan of silver per summary. ``grouping()`` tells the
    summaries apart, so a genuinely missing key (a null borough or payment
    name) is dropped as each summary requires. Names are checked first.
    """
    names = list(names)
    check_summary_names(names)
    keys = ["hour_of_day", "pickup_borough", "dropoff_borough", "payment_type_name"]
    prepared = silver.select(
        fx.pickup_hour().alias("hour_of_day"),
        "pickup_borough",
        "dropoff_borough",
        fx.payment_type_name().alias("payment_type_name"),
        "VendorID",
        "fare_amount",
        "trip_duration_minutes",
        "tip_percentage",
    )
    grouped = prepared.groupingSets([GOLD_KEYS[n] for n in names], *keys).agg(
        F.grouping("hour_of_day").alias("_not_hourly"),
        F.grouping("pickup_borough").alias("_not_borough"),
        trips_count().alias("trips"),
        mean("fare_amount").alias("_fare"),
        mean("trip_duration_minutes").alias("_minutes"),
        mean("tip_percentage").alias("_tip"),
    )
    summary = (
        F.when(F.col("_not_hourly") == 0, F.lit("hourly"))
        .when(F.col("_not_borough") == 0, F.lit("borough"))
        .otherwise(F.lit("payment"))
    )
    tagged = grouped.withColumn("summary", summary)
    is_ = {n: F.col("summary") == n for n in GOLD_SUMMARIES}
    keep = (
        is_["hourly"]
        | (is_["borough"] & F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
        | (is_["payment"] & F.col("payment_type_name").isNotNull())
    )
    return tagged.where(keep).select(
        "summary",
        F.col("hour_of_day").cast("int"),
        "pickup_borough",
        "dropoff_borough",
        "payment_type_name",
        "trips",
        F.when(is_["hourly"] | is_["borough"], F.col("_fare")).alias("average_fare"),
        F.when(is_["hourly"], F.col("_minutes")).alias("average_duration_mins"),
        F.when(is_["payment"], F.col("_tip")).alias("average_tip_percentage"),
    )


def from_long(long: DataFrame, name: str) -> DataFrame:
    """One gold summary, in its own columns and order, cut from the long table."""
    check_summary_names([name])
    part = long.where(F.col("summary") == name)
    if name == "hourly":
        return part.select(
            "hour_of_day", F.col("trips").alias("total_trips"), "average_fare", "average_duration_mins"
        ).orderBy("hour_of_day")
    if name == "borough":
        return part.select(
            "pickup_borough", "dropoff_borough", F.col("trips").alias("number_of_trips"), "average_fare"
        ).orderBy(F.desc("number_of_trips"), "pickup_borough", "dropoff_borough")
    return part.select(
        "payment_type_name", F.col("trips").alias("total_trips"), "average_tip_percentage"
    ).orderBy("payment_type_name")


# Further reports over silver.


def time_of_day_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per time-of-day period."""
    return silver.groupBy("time_of_day").agg(
        trips_count().alias("trips"),
        mean("fare_amount").alias("average_fare"),
        mean("trip_duration_minutes").alias("average_duration_mins"),
    )


def daily_hour_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per pickup date and hour."""
    return (
        silver.withColumns({"pickup_date": fx.pickup_date(), "hour_of_day": fx.pickup_hour()})
        .groupBy("pickup_date", "hour_of_day")
        .agg(
            trips_count().alias("trips"),
            mean("fare_amount").alias("average_fare"),
            mean("trip_duration_minutes").alias("average_duration_mins"),
        )
    )


def zone_pair_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per (pickup, dropoff) zone id pair; null ids group together."""
    return silver.groupBy("PULocationID", "DOLocationID").agg(
        trips_count().alias("trips"),
        mean("fare_amount").alias("average_fare"),
        mean("trip_duration_minutes").alias("average_duration_mins"),
    )


def top_pickup_zones(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n pickup zones with most trips, ties to the smaller id; rank 1..n.

    The per-zone counts are a partial aggregate; the top n is taken per task and
    merged (a bounded sort), and only those n rows are ranked.
    """
    per_zone = (
        silver.where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID")
        .agg(trips_count().alias("trips"))
    )
    top = per_zone.orderBy(F.desc("trips"), F.asc("PULocationID")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("PULocationID")))
    return top.select(rank.cast("int").alias("rank"), "PULocationID", "trips")


def vendor_daily_fares(silver: DataFrame) -> DataFrame:
    """Trips and fare and tip totals per vendor and pickup date (rows with a vendor)."""
    return (
        silver.where(F.col("VendorID").isNotNull())
        .withColumn("pickup_date", fx.pickup_date())
        .groupBy("VendorID", "pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            total("fare_amount").alias("fare_total"),
            total("tip_amount").alias("tip_total"),
        )
    )


def payment_by_time_of_day(silver: DataFrame) -> DataFrame:
    """Trips and mean tip percentage per time-of-day period and named payment type."""
    return (
        silver.withColumn("payment_type_name", fx.payment_type_name())
        .where(F.col("payment_type_name").isNotNull())
        .groupBy("time_of_day", "payment_type_name")
        .agg(trips_count().alias("trips"), mean("tip_percentage").alias("average_tip_percentage"))
    )


def borough_tip_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean tip percentage per known pickup borough."""
    return (
        silver.where(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough")
        .agg(
            trips_count().alias("trips"),
            mean("fare_amount").alias("average_fare"),
            mean("tip_percentage").alias("average_tip_percentage"),
        )
    )


def hourly_speed_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean speed and mean distance per pickup hour of day."""
    return (
        _with_hour(silver)
        .groupBy("hour_of_day")
        .agg(
            trips_count().alias("trips"),
            mean("average_speed_mph").alias("average_speed_mph"),
            mean("trip_distance").alias("average_distance"),
        )
    )


def distance_band(distance: Column | str = "trip_distance") -> Column:
    """floor(miles) below the cap, the cap for longer trips, -1 for negative ones."""
    d = fx.col(distance)
    return (
        F.when(d < 0, F.lit(-1))
        .when(d >= DISTANCE_BAND_CAP, F.lit(DISTANCE_BAND_CAP))
        .otherwise(F.floor(d))
        .cast("int")
    )


def distance_band_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per one-mile distance band."""
    return (
        silver.withColumn("band", distance_band())
        .groupBy("band")
        .agg(
            trips_count().alias("trips"),
            mean("fare_amount").alias("average_fare"),
            mean("trip_duration_minutes").alias("average_duration_mins"),
        )
    )


def airport_trips_summary(silver: DataFrame) -> DataFrame:
    """Trips starting or ending in an airport zone, per direction and pickup hour.

    A trip between two airports counts under both directions; the directions
    are generated per row, so the table is scanned once.
    """
    directions = F.array_compact(
        F.array(
            F.when(F.col("pickup_service_zone") == AIRPORT_SERVICE_ZONE, F.lit("pickup")),
            F.when(F.col("dropoff_service_zone") == AIRPORT_SERVICE_ZONE, F.lit("dropoff")),
        )
    )
    return (
        _with_hour(silver)
        .select("hour_of_day", "VendorID", "fare_amount", F.explode(directions).alias("direction"))
        .groupBy("direction", "hour_of_day")
        .agg(trips_count().alias("trips"), mean("fare_amount").alias("average_fare"))
    )


def borough_pair_by_time_of_day(silver: DataFrame) -> DataFrame:
    """Trips and mean fare per directed borough pair and time-of-day period."""
    return (
        silver.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
        .groupBy("pickup_borough", "dropoff_borough", "time_of_day")
        .agg(trips_count().alias("trips"), mean("fare_amount").alias("average_fare"))
    )


def vendor_hourly_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per vendor and pickup hour."""
    return (
        _with_hour(silver)
        .where(F.col("VendorID").isNotNull())
        .groupBy("VendorID", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean("fare_amount").alias("average_fare"),
            mean("trip_duration_minutes").alias("average_duration_mins"),
        )
    )


def revenue_by_borough(silver: DataFrame) -> DataFrame:
    """Trips and totals of charged amount and fare per known pickup borough."""
    return (
        silver.where(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough")
        .agg(
            trips_count().alias("trips"),
            total("total_amount").alias("amount_total"),
            total("fare_amount").alias("fare_total"),
        )
    )


def weekday_hour_summary(silver: DataFrame) -> DataFrame:
    """Trips and mean fare per day of week (1 = Monday) and pickup hour."""
    return (
        silver.withColumns({"day_of_week": fx.day_of_week(), "hour_of_day": fx.pickup_hour()})
        .groupBy("day_of_week", "hour_of_day")
        .agg(trips_count().alias("trips"), mean("fare_amount").alias("average_fare"))
    )


def zone_hour_summary(silver: DataFrame) -> DataFrame:
    """Per pickup zone and hour; the hot zone is pre-aggregated in every task."""
    return (
        _with_hour(silver)
        .groupBy("PULocationID", "hour_of_day")
        .agg(trips_count().alias("trips"), mean("fare_amount").alias("average_fare"))
    )


def approx_fare_quantiles_by_hour(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trips per hour with approximate median and 90th-percentile fare.

    percentile_approx keeps a mergeable sketch per group, so it aggregates
    partially like the exact summaries and never sorts a whole group.
    """
    fare = fx.nan_to_null("fare_amount")
    return (
        _with_hour(silver)
        .groupBy("hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx(fare, 0.5, accuracy).alias("p50_fare"),
            F.percentile_approx(fare, 0.9, accuracy).alias("p90_fare"),
        )
    )


def approx_distinct_zone_pairs_by_hour(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct (pickup, dropoff) id pairs per hour."""
    pair = F.struct("PULocationID", "DOLocationID")
    return (
        _with_hour(silver)
        .groupBy("hour_of_day")
        .agg(F.approx_count_distinct(pair, rsd).cast("double").alias("approx_zone_pairs"))
    )


def approx_median_duration_by_borough_pair(
    silver: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact trips and approximate median duration per directed borough pair."""
    return (
        silver.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("trip_duration_minutes", 0.5, accuracy).alias("median_minutes"),
        )
    )


def tip_percentage_histogram(silver: DataFrame) -> DataFrame:
    """Card-paid trips with a tip percentage, in 5-point bins; 100 and above in bin 100."""
    tp = F.col("tip_percentage")
    bin_start = F.when(tp >= TIP_BIN_CAP, F.lit(TIP_BIN_CAP)).otherwise(
        F.floor(tp / TIP_BIN_WIDTH) * TIP_BIN_WIDTH
    )
    return (
        silver.where((F.col("payment_type") == 1) & tp.isNotNull() & ~F.isnan(tp))
        .groupBy(bin_start.cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def top_zones_by_hour(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k pickup zones with the most trips in each pickup hour, ties to the smaller id.

    Trips are first aggregated per (hour, zone), so the ranking window runs over
    at most 24 x zones rows rather than over trips.
    """
    per_zone = (
        _with_hour(silver)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("hour_of_day", "PULocationID")
        .agg(trips_count().alias("trips"))
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_of_day").orderBy(F.desc("trips"), F.asc("PULocationID"))
    )
    return (
        per_zone.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("hour_of_day", "rank", "PULocationID", "trips")
    )
