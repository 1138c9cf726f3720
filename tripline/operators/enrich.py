"""Zone enrichment: the zone dimension joined to trips in the pickup and dropoff roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.trips import null_if_missing_token
from tripline.schemas import TRIP_COLUMNS, ZONE_ATTRIBUTES, ZONE_ROLES

# A dimension is broadcast only after its row count has been checked against
# this bound (a zone row is well under 1 KB, so the broadcast stays below about
# 100 MB); above it the join falls back to a shuffle join, where adaptive
# execution splits skewed keys.
BROADCAST_MAX_ROWS = 100_000


def clean_zone_lookup(zones: DataFrame) -> DataFrame:
    """zone_id, borough, zone, service_zone with missing-value tokens nulled.

    Repeated ids and repeated rows are kept, as the join must see them.
    """
    return zones.select(
        F.col("LocationID").cast("long").alias("zone_id"),
        null_if_missing_token("Borough").alias("borough"),
        null_if_missing_token("Zone").alias("zone"),
        null_if_missing_token("service_zone").alias("service_zone"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, keys: DataFrame | None = None) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the input turns out to be large. If ``df`` takes long to build, ``keys`` can
    be counted instead: at least as many rows, found with less work.
    """
    if (df if keys is None else keys).limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_zones(
    trips: DataFrame,
    zones: DataFrame,
    roles=ZONE_ROLES,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-joins the cleaned zone dimension once per role.

    Adds ``<role>_borough``, ``<role>_zone`` and ``<role>_service_zone``; an
    unmatched id gives nulls and a repeated zone id repeats the trip. With a
    broadcast dimension both joins run inside the scan stage, without a shuffle
    of the trips, so the hot airport zone causes no skew.
    """
    dim = broadcast_if_small(zones, broadcast_max_rows)
    out = trips
    for role, key in roles:
        side = dim.select(
            F.col("zone_id").alias(f"_{role}_zone_id"),
            *[F.col(a).alias(f"{role}_{a}") for a in ZONE_ATTRIBUTES],
        )
        out = out.join(side, out[key] == side[f"_{role}_zone_id"], "left").drop(f"_{role}_zone_id")
    return out


def trips_with_zones(trips: DataFrame, zones_raw: DataFrame) -> DataFrame:
    """Raw trips with pickup and dropoff zone attributes, before features or filters."""
    enriched = attach_zones(trips, clean_zone_lookup(zones_raw))
    cols = TRIP_COLUMNS + [f"{r}_{a}" for r, _ in ZONE_ROLES for a in ZONE_ATTRIBUTES]
    return enriched.select(*cols)
