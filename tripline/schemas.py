"""Declared schemas of the tables the jobs read and write.

Nothing is inferred at run time: every reader passes one of these schemas, so a
malformed upload fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw meter records, one row per trip, as uploaded by the vendors.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Money columns that make up total_amount.
AMOUNT_PART_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

# Zone dimension as stored in Parquet.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Zone dimension as read from CSV: every field is text until the missing-value
# tokens are nulled, then LocationID is cast.

# Attributes of the cleaned zone dimension, added per role to each trip.
ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]
ZONE_ROLES = (("pickup", "PULocationID"), ("dropoff", "DOLocationID"))

ENRICHED_COLUMNS = TRIP_COLUMNS + [
    f"{role}_{attr}" for role, _ in ZONE_ROLES for attr in ZONE_ATTRIBUTES
]
FEATURE_COLUMNS = [
    "trip_duration_minutes",
    "average_speed_mph",
    "tip_percentage",
    "time_of_day",
]
SILVER_COLUMNS = ENRICHED_COLUMNS + FEATURE_COLUMNS

# The trip topic as a consumer reads it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# A topic of several partitions, each with offsets of its own.
PARTITIONED_MESSAGE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("partition_id", T.IntegerType())])

# Log of the uploads that vendors send.
UPLOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
    ]
)

# Files to land in the raw area.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("period", T.StringType()),
    ]
)


def silver_schema() -> T.StructType:
    """Schema of the silver table: trips, zone attributes per role, features."""
    fields = list(TRIP_SCHEMA.fields)
    for role, _ in ZONE_ROLES:
        fields += [T.StructField(f"{role}_{a}", T.StringType()) for a in ZONE_ATTRIBUTES]
    fields += [
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("average_speed_mph", T.DoubleType()),
        T.StructField("tip_percentage", T.DoubleType()),
        T.StructField("time_of_day", T.StringType()),
    ]
    return T.StructType(fields)
