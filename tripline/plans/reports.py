"""Reports over silver and data-quality reports over the raw tables.

Each function takes a folder with the input tables and returns a DataFrame;
silver is computed in the same plan, so column pruning and the pushed fare and
passenger filters reach the trip scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import cleaning, enrich, fleet, patterns, profiling, summaries
from tripline.plans import batch
from tripline.schemas import AMOUNT_PART_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from tripline.sources import landing
from tripline.sources.tables import TripTables


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return cleaning.silver_trips(t.trips(), t.zones())


def _over_silver(op):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(_silver(spark, tables_dir))

    run.__name__ = op.__name__
    run.__doc__ = op.__doc__
    return run


time_of_day_summary = _over_silver(summaries.time_of_day_summary)
daily_hour_summary = _over_silver(summaries.daily_hour_summary)
zone_pair_summary = _over_silver(summaries.zone_pair_summary)
top_pickup_zones = _over_silver(summaries.top_pickup_zones)
vendor_daily_fares = _over_silver(summaries.vendor_daily_fares)
payment_by_time_of_day = _over_silver(summaries.payment_by_time_of_day)
borough_tip_summary = _over_silver(summaries.borough_tip_summary)
hourly_speed_summary = _over_silver(summaries.hourly_speed_summary)
distance_band_summary = _over_silver(summaries.distance_band_summary)
airport_trips_summary = _over_silver(summaries.airport_trips_summary)
borough_pair_by_time_of_day = _over_silver(summaries.borough_pair_by_time_of_day)
vendor_hourly_summary = _over_silver(summaries.vendor_hourly_summary)
revenue_by_borough = _over_silver(summaries.revenue_by_borough)
weekday_hour_summary = _over_silver(summaries.weekday_hour_summary)
zone_hour_summary = _over_silver(summaries.zone_hour_summary)
approx_fare_quantiles_by_hour = _over_silver(summaries.approx_fare_quantiles_by_hour)
approx_distinct_zone_pairs_by_hour = _over_silver(summaries.approx_distinct_zone_pairs_by_hour)
approx_median_duration_by_borough_pair = _over_silver(summaries.approx_median_duration_by_borough_pair)
tip_percentage_histogram = _over_silver(summaries.tip_percentage_histogram)
top_zones_by_hour = _over_silver(summaries.top_zones_by_hour)


# Raw-table reports.


def _over_trips(op):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(TripTables(spark, tables_dir).trips())

    run.__name__ = op.__name__
    run.__doc__ = op.__doc__
    return run


vendor_idle_gaps = _over_trips(fleet.vendor_idle_gaps)
vendor_peak_trips = _over_trips(fleet.vendor_peak_trips)
expected_fares = _over_trips(fleet.expected_fares)
zone_demand_forecast = _over_trips(fleet.zone_demand_forecast)
zone_pair_travel_times = _over_trips(patterns.zone_pair_travel_times)
shareable_trips = _over_trips(patterns.shareable_trips)


def zone_lookup_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension as the joins read it: renamed, missing-value tokens nulled."""
    return enrich.clean_zone_lookup(TripTables(spark, tables_dir).zones())


def trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with pickup and dropoff zone attributes, before features or filters."""
    t = TripTables(spark, tables_dir)
    return enrich.trips_with_zones(t.trips(), t.zones())


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with duration, speed, tip percentage, pickup hour and time of day."""
    return cleaning.trip_features(TripTables(spark, tables_dir).trips())


def cleaning_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips failing each cleaning rule, and failing any."""
    return cleaning.cleaning_rule_counts(TripTables(spark, tables_dir).trips())


def payment_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips per payment code with the code's name."""
    return profiling.payment_code_counts(TripTables(spark, tables_dir).trips())


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff ids without a lookup row, with their trip counts."""
    t = TripTables(spark, tables_dir)
    return profiling.unmatched_zone_ids(t.trips(), t.zones())


def zone_lookup_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ids, missing names and untrimmed text in the zone lookup."""
    return profiling.zone_lookup_defects(TripTables(spark, tables_dir).zones())


def raw_trip_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records occurring more than once, with their number of copies."""
    return profiling.raw_trip_duplicates(TripTables(spark, tables_dir).trips())


def distinct_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with exact repeats removed."""
    return profiling.distinct_trip_records(TripTables(spark, tables_dir).trips())


def late_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips picked up outside the January 2023 service month."""
    return profiling.late_trip_records(TripTables(spark, tables_dir).trips())


def trip_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and NaN counts of every raw trip column."""
    return profiling.trip_null_profile(TripTables(spark, tables_dir).trips())


def amount_mismatch_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips whose total differs from the sum of its parts by more than a cent."""
    return profiling.amount_mismatch_trips(TripTables(spark, tables_dir).trips())


# Expected results as DuckDB SQL, stating each report independently of Spark.

_S = f"({batch.SILVER_TRIPS_SQL})"
_nn = batch.sql_nan_to_null
_is_nan = batch.sql_is_nan
_HOUR = "CAST(hour(tpep_pickup_datetime) AS INTEGER)"
_DATE = "CAST(tpep_pickup_datetime AS DATE)"
_BOTH_BOROUGHS = "pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL"

TIME_OF_DAY_SUMMARY_SQL = f"""
SELECT time_of_day, count(VendorID) AS trips, avg({_nn('fare_amount')}) AS average_fare,
       avg({_nn('trip_duration_minutes')}) AS average_duration_mins
FROM {_S} GROUP BY 1
"""

DAILY_HOUR_SUMMARY_SQL = f"""
SELECT {_DATE} AS pickup_date, {_HOUR} AS hour_of_day, count(VendorID) AS trips,
       avg({_nn('fare_amount')}) AS average_fare,
       avg({_nn('trip_duration_minutes')}) AS average_duration_mins
FROM {_S} GROUP BY 1, 2
"""

ZONE_PAIR_SUMMARY_SQL = f"""
SELECT PULocationID, DOLocationID, count(VendorID) AS trips,
       avg({_nn('fare_amount')}) AS average_fare,
       avg({_nn('trip_duration_minutes')}) AS average_duration_mins
FROM {_S} GROUP BY 1, 2
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank,
       PULocationID, trips
FROM (SELECT PULocationID, count(VendorID) AS trips FROM {_S}
      WHERE PULocationID IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
"""

VENDOR_DAILY_FARES_SQL = f"""
SELECT VendorID, {_DATE} AS pickup_date, count(*) AS trips,
       sum({_nn('fare_amount')}) AS fare_total, sum({_nn('tip_amount')}) AS tip_total
FROM {_S} WHERE VendorID IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_BY_TIME_OF_DAY_SQL = f"""
SELECT time_of_day, payment_type_name, count(VendorID) AS trips,
       avg({_nn('tip_percentage')}) AS average_tip_percentage
FROM (SELECT *, {batch.SQL_PAYMENT_NAME} AS payment_type_name FROM {_S})
WHERE payment_type_name IS NOT NULL GROUP BY 1, 2
"""

BOROUGH_TIP_SUMMARY_SQL = f"""
SELECT pickup_borough, count(VendorID) AS trips, avg({_nn('fare_amount')}) AS average_fare,
       avg({_nn('tip_percentage')}) AS average_tip_percentage
FROM {_S} WHERE pickup_borough IS NOT NULL GROUP BY 1
"""

HOURLY_SPEED_SUMMARY_SQL = f"""
SELECT {_HOUR} AS hour_of_day, count(VendorID) AS trips,
       avg({_nn('average_speed_mph')}) AS average_speed_mph,
       avg({_nn('trip_distance')}) AS average_distance
FROM {_S} GROUP BY 1
"""

DISTANCE_BAND_SUMMARY_SQL = f"""
SELECT CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance >= 30 THEN 30
                 ELSE floor(trip_distance) END AS INTEGER) AS band,
       count(VendorID) AS trips, avg({_nn('fare_amount')}) AS average_fare,
       avg({_nn('trip_duration_minutes')}) AS average_duration_mins
FROM {_S} GROUP BY 1
"""

AIRPORT_TRIPS_SUMMARY_SQL = f"""
SELECT direction, {_HOUR} AS hour_of_day, count(VendorID) AS trips,
       avg({_nn('fare_amount')}) AS average_fare
FROM (SELECT 'pickup' AS direction, * FROM {_S} WHERE pickup_service_zone = 'Airports'
      UNION ALL
      SELECT 'dropoff' AS direction, * FROM {_S} WHERE dropoff_service_zone = 'Airports')
GROUP BY 1, 2
"""

BOROUGH_PAIR_BY_TIME_OF_DAY_SQL = f"""
SELECT pickup_borough, dropoff_borough, time_of_day, count(VendorID) AS trips,
       avg({_nn('fare_amount')}) AS average_fare
FROM {_S} WHERE {_BOTH_BOROUGHS} GROUP BY 1, 2, 3
"""

VENDOR_HOURLY_SUMMARY_SQL = f"""
SELECT VendorID, {_HOUR} AS hour_of_day, count(*) AS trips,
       avg({_nn('fare_amount')}) AS average_fare,
       avg({_nn('trip_duration_minutes')}) AS average_duration_mins
FROM {_S} WHERE VendorID IS NOT NULL GROUP BY 1, 2
"""

REVENUE_BY_BOROUGH_SQL = f"""
SELECT pickup_borough, count(VendorID) AS trips, sum({_nn('total_amount')}) AS amount_total,
       sum({_nn('fare_amount')}) AS fare_total
FROM {_S} WHERE pickup_borough IS NOT NULL GROUP BY 1
"""

WEEKDAY_HOUR_SUMMARY_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week, {_HOUR} AS hour_of_day,
       count(VendorID) AS trips, avg({_nn('fare_amount')}) AS average_fare
FROM {_S} GROUP BY 1, 2
"""

ZONE_HOUR_SUMMARY_SQL = f"""
SELECT PULocationID, {_HOUR} AS hour_of_day, count(VendorID) AS trips,
       avg({_nn('fare_amount')}) AS average_fare
FROM {_S} GROUP BY 1, 2
"""

TIP_PERCENTAGE_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN tip_percentage >= 100 THEN 100 ELSE floor(tip_percentage / 5) * 5 END
            AS DOUBLE) AS bin_start,
       count(*) AS trips
FROM {_S}
WHERE payment_type = 1 AND tip_percentage IS NOT NULL AND NOT {_is_nan('tip_percentage')}
GROUP BY 1
"""

ZONE_LOOKUP_CLEAN_SQL = batch.ZONE_LOOKUP_CLEAN_SQL
TRIPS_WITH_ZONES_SQL = batch.TRIPS_WITH_ZONES_SQL

_TRIP_SELECT = ", ".join(f'"{c}"' for c in TRIP_COLUMNS)

TRIP_FEATURES_SQL = f"""
SELECT {_TRIP_SELECT}, trip_duration_minutes, average_speed_mph, tip_percentage,
       pickup_hour, time_of_day
FROM ({batch.features_sql('SELECT * FROM trip_records')})
"""

CLEANING_RULE_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS rule, count(*) FILTER (WHERE NOT {ok}) AS failing_rows "
        f"FROM ({batch.features_sql('SELECT * FROM trip_records')})"
        for name, ok in batch.SQL_RULE_PASSES.items()
    ]
    + [
        "SELECT 'any', count(*) FILTER (WHERE NOT ("
        + " AND ".join(batch.SQL_RULE_PASSES.values())
        + f")) FROM ({batch.features_sql('SELECT * FROM trip_records')})"
    ]
)

PAYMENT_CODE_COUNTS_SQL = f"""
SELECT payment_type, {batch.SQL_PAYMENT_NAME} AS payment_type_name, count(*) AS trips
FROM trip_records GROUP BY 1
"""

UNMATCHED_ZONE_IDS_SQL = """
SELECT role, location_id, count(*) AS trips
FROM (SELECT 'pickup' AS role, PULocationID AS location_id FROM trip_records
      UNION ALL SELECT 'dropoff', DOLocationID FROM trip_records) u
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE CAST(z.LocationID AS BIGINT) = u.location_id)
GROUP BY 1, 2
"""

_ZONE_TOKENS = ", ".join("'" + t + "'" for t in profiling.DEFECT_MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_ZONE_TOKENS}))"


def _untrimmed(c: str) -> str:
    return rf"coalesce(regexp_matches({c}, '^\s|\s$'), false)"


ZONE_LOOKUP_DEFECTS_SQL = f"""
WITH z AS (SELECT *, count(*) OVER (PARTITION BY LocationID) AS n FROM zone_lookup)
SELECT LocationID, issue, rows FROM (
  SELECT LocationID, 'duplicate_id' AS issue, count(*) FILTER (WHERE n > 1) AS rows FROM z GROUP BY 1
  UNION ALL SELECT LocationID, 'missing_borough', count(*) FILTER (WHERE {_missing('Borough')}) FROM z GROUP BY 1
  UNION ALL SELECT LocationID, 'missing_zone', count(*) FILTER (WHERE {_missing('Zone')}) FROM z GROUP BY 1
  UNION ALL SELECT LocationID, 'missing_service_zone', count(*) FILTER (WHERE {_missing('service_zone')})
            FROM z GROUP BY 1
  UNION ALL SELECT LocationID, 'untrimmed_text', count(*) FILTER (WHERE {_untrimmed('Borough')}
            OR {_untrimmed('Zone')} OR {_untrimmed('service_zone')}) FROM z GROUP BY 1
) WHERE rows > 0
"""

RAW_TRIP_DUPLICATES_SQL = f"""
SELECT {_TRIP_SELECT}, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) > 1
"""

DISTINCT_TRIP_RECORDS_SQL = f"SELECT DISTINCT {_TRIP_SELECT} FROM trip_records"

LATE_TRIP_RECORDS_SQL = f"""
SELECT {_TRIP_SELECT} FROM trip_records
WHERE tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
   OR tpep_pickup_datetime >= TIMESTAMP '2023-02-01 00:00:00'
"""

_DOUBLE_TRIP_COLUMNS = {f.name for f in TRIP_SCHEMA.fields if f.dataType.typeName() == "double"}

TRIP_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count(\"{c}\") AS null_count, "
    + (
        f"count(*) FILTER (WHERE {_is_nan(chr(34) + c + chr(34))}) AS nan_count"
        if c in _DOUBLE_TRIP_COLUMNS
        else "CAST(0 AS BIGINT) AS nan_count"
    )
    + " FROM trip_records"
    for c in TRIP_COLUMNS
)

_PARTS = " + ".join(f"coalesce({c}, 0)" for c in AMOUNT_PART_COLUMNS)
_ANY_PART_NAN = " OR ".join(f"coalesce({_is_nan(c)}, false)" for c in AMOUNT_PART_COLUMNS)

AMOUNT_MISMATCH_TRIPS_SQL = f"""
SELECT {_TRIP_SELECT}, total_amount - ({_PARTS}) AS difference
FROM trip_records
WHERE total_amount IS NULL OR {_is_nan('total_amount')} OR {_ANY_PART_NAN}
   OR coalesce(abs(total_amount - ({_PARTS})) > 0.01, false)
"""


def silver_quality_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, silver rows and failures per cleaning rule for each pickup date."""
    t = TripTables(spark, tables_dir)
    return cleaning.quality_by_date(t.trips(), t.zones())


def manifest_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest file names listed with several URLs or periods."""
    return landing.manifest_conflicts(TripTables(spark, tables_dir).manifest())


_FEATURES_RAW = batch.features_sql("SELECT * FROM trip_records")

SILVER_QUALITY_BY_DATE_SQL = f"""
WITH raw AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS raw_rows,
         {', '.join(f"count(*) FILTER (WHERE NOT {ok}) AS {name}_failures" for name, ok in batch.SQL_RULE_PASSES.items())}
  FROM ({_FEATURES_RAW}) GROUP BY 1
), kept AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS silver_rows
  FROM {_S} GROUP BY 1
)
SELECT raw.pickup_date, raw_rows, coalesce(silver_rows, 0) AS silver_rows,
       duration_failures, fare_failures, passengers_failures, speed_failures
FROM raw LEFT JOIN kept USING (pickup_date)
"""

MANIFEST_CONFLICTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY file_name
      ORDER BY split_part(regexp_extract(url, '^[a-z]+://[^/]*(/[^?#]*)', 1), '/', -1) <> file_name,
               length(regexp_extract(url, '^[a-z]+://[^/]*(/[^?#]*)', 1)), url) AS pref
  FROM landing_manifest
)
SELECT file_name, count(*) AS listings, count(DISTINCT url) AS urls,
       count(DISTINCT coalesce(period, chr(0))) AS periods,
       max(url) FILTER (WHERE pref = 1) AS preferred_url
FROM ranked GROUP BY 1
HAVING count(DISTINCT url) > 1 OR count(DISTINCT coalesce(period, chr(0))) > 1
"""

TOP_ZONES_BY_HOUR_SQL = f"""
SELECT hour_of_day, rank, PULocationID, trips FROM (
  SELECT hour_of_day, PULocationID, trips,
         CAST(row_number() OVER (PARTITION BY hour_of_day ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank
  FROM (SELECT {_HOUR} AS hour_of_day, PULocationID, count(VendorID) AS trips
        FROM {_S} WHERE PULocationID IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


def vendor_upload_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the service month in which a vendor's uploads stopped."""
    return patterns.vendor_upload_gaps(TripTables(spark, tables_dir).uploads())


_SERVED = f"""(SELECT * FROM ({batch.features_sql(f"SELECT DISTINCT {_TRIP_SELECT} FROM trip_records")})
  WHERE {' AND '.join(batch.SQL_RULE_PASSES.values())})"""

ZONE_PAIR_TRAVEL_TIMES_SQL = f"""
WITH served AS (SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day FROM {_SERVED})
SELECT PULocationID, DOLocationID, hour_of_day, count(*) AS trips, median(trip_duration_minutes) AS median_minutes,
       any_value(pair_trips) AS pair_trips, any_value(pair_median_minutes) AS pair_median_minutes
FROM served JOIN (
  SELECT PULocationID, DOLocationID, count(*) AS pair_trips, median(trip_duration_minutes) AS pair_median_minutes
  FROM served GROUP BY 1, 2) USING (PULocationID, DOLocationID)
GROUP BY 1, 2, 3
"""

SHAREABLE_TRIPS_SQL = f"""
WITH small AS (
  SELECT *, CASE WHEN tpep_pickup_datetime <= lag(tpep_pickup_datetime) OVER pair + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new
  FROM {_SERVED}
  WHERE passenger_count <= 2 AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)
  WINDOW pair AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
), numbered AS (
  SELECT PULocationID, DOLocationID,
         sum(new) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime ROWS UNBOUNDED PRECEDING) AS run
  FROM small
), runs AS (SELECT PULocationID, DOLocationID, run, count(*) AS n FROM numbered GROUP BY 1, 2, 3)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_cars
FROM runs GROUP BY 1, 2
"""

VENDOR_UPLOAD_GAPS_SQL = """
WITH hours AS (
  SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-02-01', INTERVAL 1 HOUR)) AS moment
), counted AS (
  SELECT v.VendorID, moment, count(u.upload_id) AS n
  FROM (SELECT DISTINCT VendorID FROM vendor_uploads WHERE VendorID IS NOT NULL) v CROSS JOIN hours
  LEFT JOIN vendor_uploads u ON u.VendorID = v.VendorID AND date_trunc('hour', u.received_at) = moment
  GROUP BY 1, 2
), usual AS (
  SELECT VendorID, hour(moment) AS hour_of_day, median(n) AS usual FROM counted GROUP BY 1, 2
), runs AS (
  SELECT c.*, usual, count(*) FILTER (WHERE n > 0) OVER (PARTITION BY c.VendorID ORDER BY moment) AS seen
  FROM counted c JOIN usual u ON u.VendorID = c.VendorID AND u.hour_of_day = hour(c.moment)
)
SELECT VendorID, min(moment) AS gap_start, max(moment) + INTERVAL 1 HOUR AS gap_end, count(*) AS hours,
       CAST(sum(usual) AS BIGINT) AS missed_uploads
FROM runs WHERE n = 0 GROUP BY VendorID, seen HAVING sum(usual) >= 10
"""
