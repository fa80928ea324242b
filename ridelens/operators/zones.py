"""Joining trip keys to the zone lookup.

The lookup is a small dimension (one row per zone), which Spark broadcasts as long
as its size in bytes is below the session's threshold. Trip tables are aggregated to
one row per zone id (or id pair) before the join wherever the result allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_ZONE = "Unknown"


def zone_names(zones: DataFrame) -> DataFrame:
    """The lookup reduced to (LocationID, Zone, Borough), ready to join."""
    return zones.select("LocationID", "Zone", "Borough")


def with_zone_names(df: DataFrame, zones: DataFrame, id_col: str, zone_col: str = "Zone",
                    borough_col: str | None = "Borough") -> DataFrame:
    """Left-join zone and borough names onto ``df`` by ``id_col``.

    An unmatched id or a NULL Zone gives Zone ``Unknown``; Borough is kept as
    found (NULL when unmatched). Names are taken as stored.
    """
    z = zone_names(zones).select(
        F.col("LocationID").alias("__zone_id"),
        F.col("Zone").alias("__zone"),
        F.col("Borough").alias("__borough"),
    )
    joined = df.join(z, F.col(id_col) == F.col("__zone_id"), "left")
    cols = {zone_col: F.coalesce(F.col("__zone"), F.lit(UNKNOWN_ZONE))}
    if borough_col is not None:
        cols[borough_col] = F.col("__borough")
    return joined.withColumns(cols).drop("__zone_id", "__zone", "__borough")


def with_borough(df: DataFrame, zones: DataFrame, id_col: str, borough_col: str) -> DataFrame:
    """Left-join the Borough as stored (NULL when unmatched or missing)."""
    z = zone_names(zones).select(F.col("LocationID").alias("__zone_id"),
                                 F.col("Borough").alias(borough_col))
    return df.join(z, F.col(id_col) == F.col("__zone_id"), "left").drop("__zone_id")


def unnamed_zone_ids(trips: DataFrame, zones: DataFrame, missing_marker: str = "N/A") -> DataFrame:
    """Zone ids used by trips (pickup or dropoff) that the lookup cannot name.

    A lookup row names an id when its Zone is neither NULL nor ``missing_marker``.
    Trips are first reduced to one row per (pickup, dropoff) pair, which the
    id domain keeps small, and only then split per side and joined.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.col("n").alias("pickups"),
                 F.lit(0).cast("bigint").alias("dropoffs")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).cast("bigint").alias("pickups"),
                 F.col("n").alias("dropoffs")),
    )))
    per_id = (sides.filter(F.col("location_id").isNotNull())
              .groupBy("location_id")
              .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")))
    named = (zones.groupBy(F.col("LocationID").alias("__zone_id"))
             .agg(F.lit(True).alias("__in_lookup"),
                  F.max(F.col("Zone").isNotNull() & (F.col("Zone") != F.lit(missing_marker))).alias("__named")))
    joined = per_id.join(named, F.col("location_id") == F.col("__zone_id"), "left")
    return (joined.filter(~F.coalesce(F.col("__named"), F.lit(False)))
            .select(F.col("location_id").cast("int").alias("location_id"),
                    F.coalesce(F.col("__in_lookup"), F.lit(False)).alias("in_lookup"),
                    "pickups", "dropoffs"))
