"""Column expressions for trip features and cleaning rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same in batch and streaming plans. None depends on
the session time zone: timestamps are wall-clock values without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the zone reader treats as a missing value (the default missing-value
# tokens of common CSV readers). "Unknown" is an ordinary value.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Names of the payment codes; any other code has no name.
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Time-of-day periods by pickup hour, inclusive bounds; other hours are Night.
TIME_OF_DAY_PERIODS = [
    ("Morning", 5, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 20),
]
NIGHT = "Night"

# Cleaning thresholds.
MAX_TRIP_MINUTES = 1440.0
MIN_PASSENGERS = 1.0
MAX_PASSENGERS = 6.0
MAX_SPEED_MPH = 100.0

def col(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def null_if_missing_token(c: Column | str) -> Column:
    """Null when the text equals a missing-value token; other text kept exactly."""
    c = col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """Turns NaN into null so that aggregates skip it like a missing value."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def trip_duration_minutes(
    pickup: Column | str = "tpep_pickup_datetime",
    dropoff: Column | str = "tpep_dropoff_datetime",
) -> Column:
    """Signed duration in minutes with fractions of a second kept.

    The interval is cast through a decimal of seconds, which is exact and does
    not depend on the session time zone (unlike unit-based differences).
    """
    seconds = (col(dropoff) - col(pickup)).cast("decimal(24,6)").cast("double")
    return seconds / 60.0


def average_speed_mph(
    distance: Column | str = "trip_distance",
    minutes: Column | str = "trip_duration_minutes",
) -> Column:
    """Miles per hour; null when the duration is zero."""
    return F.try_divide(col(distance), col(minutes) / 60.0)


def tip_percentage(tip: Column | str = "tip_amount", fare: Column | str = "fare_amount") -> Column:
    """Tip as a percentage of the fare; null at a zero fare, not capped."""
    return F.try_divide(col(tip), col(fare)) * 100.0


def pickup_hour(pickup: Column | str = "tpep_pickup_datetime") -> Column:
    """Wall-clock hour 0-23 of the pickup."""
    return F.hour(col(pickup))


def pickup_date(pickup: Column | str = "tpep_pickup_datetime") -> Column:
    """Wall-clock date of the pickup."""
    return F.to_date(col(pickup))


def wall_clock_instant(ts: Column | str) -> Column:
    """A wall-clock timestamp as the instant it names in UTC (a TIMESTAMP).

    Event-time operators (watermarks, windows) need a TIMESTAMP; reading the
    wall clock as UTC keeps hour boundaries on wall-clock hours in any session
    time zone.
    """
    since_epoch = col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = (since_epoch.cast("decimal(24,6)") * 1_000_000).cast("long")
    return F.timestamp_micros(micros)


def hour_start(ts: Column | str) -> Column:
    """The wall-clock timestamp cut to the start of its hour, without the session time zone."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_of_week(pickup: Column | str = "tpep_pickup_datetime") -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(col(pickup)) + 1


def time_of_day(hour: Column | str) -> Column:
    """Morning, Afternoon or Evening by hour; anything else, a null hour included, Night."""
    h = col(hour)
    expr = None
    for name, lo, hi in TIME_OF_DAY_PERIODS:
        cond = (h >= lo) & (h <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(NIGHT)


def payment_type_name(code: Column | str = "payment_type") -> Column:
    """Name of a payment code; null for other codes and null."""
    c = col(code)
    expr = None
    for k, name in PAYMENT_TYPE_NAMES.items():
        expr = F.when(c == k, name) if expr is None else expr.when(c == k, name)
    return expr.otherwise(F.lit(None).cast("string"))


# Cleaning rules. Each "passes_*" is a null-safe boolean: a null or NaN input
# fails. "keep_condition" is the same test written on bare columns so that the
# fare and passenger bounds reach the Parquet scan as pushed filters.

def passes_duration(minutes: Column | str = "trip_duration_minutes") -> Column:
    """0 < minutes < 1440; null fails."""
    m = col(minutes)
    return F.coalesce((m > 0) & (m < MAX_TRIP_MINUTES), F.lit(False))


def passes_fare(fare: Column | str = "fare_amount") -> Column:
    """fare_amount > 0; null and NaN fail."""
    f = col(fare)
    return F.coalesce((f > 0) & ~F.isnan(f), F.lit(False))


def passes_passengers(passengers: Column | str = "passenger_count") -> Column:
    """1 <= passenger_count <= 6; null and NaN fail."""
    p = col(passengers)
    return F.coalesce((p >= MIN_PASSENGERS) & (p <= MAX_PASSENGERS) & ~F.isnan(p), F.lit(False))


def passes_speed(speed: Column | str = "average_speed_mph") -> Column:
    """average_speed_mph < 100; null (zero duration) and NaN fail."""
    s = col(speed)
    return F.coalesce((s < MAX_SPEED_MPH) & ~F.isnan(s), F.lit(False))


def rule_checks() -> dict[str, Column]:
    """Rule name to pass test, in the order rules are checked."""
    return {
        "duration": passes_duration(),
        "fare": passes_fare(),
        "passengers": passes_passengers(),
        "speed": passes_speed(),
    }


def keep_condition() -> Column:
    """True for trips that pass every cleaning rule (null counts as failing)."""
    m = F.col("trip_duration_minutes")
    fare = F.col("fare_amount")
    pc = F.col("passenger_count")
    speed = F.col("average_speed_mph")
    return (
        (m > 0)
        & (m < MAX_TRIP_MINUTES)
        & (fare > 0)
        & ~F.isnan(fare)
        & (pc >= MIN_PASSENGERS)
        & (pc <= MAX_PASSENGERS)
        & ~F.isnan(pc)
        & (speed < MAX_SPEED_MPH)
        & ~F.isnan(speed)
    )


def first_failed_rule() -> Column:
    """Name of the first cleaning rule a trip fails, or null if it passes all."""
    expr = None
    for name, ok in rule_checks().items():
        expr = F.when(~ok, name) if expr is None else expr.when(~ok, name)
    return expr.otherwise(F.lit(None).cast("string"))
