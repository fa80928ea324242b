"""One-pass summary of clean trips from which the report's seven analyses follow.

The cube holds, per (pickup hour, weekday, payment label) and separately per
pickup zone, for each value of any extra grouping keys, the trip count and the
sums and counts that means need. Both grouping sets come from one aggregation
over one scan; the result is bounded by the key domains (24 x 7 x 8 plus the
zones), not by the number of trips, so seven passes over the trips become one
and every report afterwards works on a few thousand rows. Means are exact: sum
over sum of counts, the same as averaging the trips directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.numeric import percent, round_half_up
from ridelens.functions.trips import (
    PAYMENT_LABELS,
    WEEKDAYS,
    CARD_PAYMENT_CODE,
    payment_label,
    pickup_hour,
    tip_pct,
    weekday_index,
)
from ridelens.operators.zones import with_zone_names

TRIPS = "trips"
CARD_LABEL = PAYMENT_LABELS[CARD_PAYMENT_CODE]


def trip_cube(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts and sums of clean trips for two grouping sets in one aggregation:
    (by..., hour, weekday, payment) and (by..., pickup zone).

    ``_zone_set`` is 1 on rows of the zone set. One scan feeds both sets, and
    the result stays bounded by 24 x 7 x 8 plus the number of zones per group.
    """
    tp = tip_pct()
    keyed = clean.select(
        *by, pickup_hour().alias("pickup_hour"), weekday_index().alias("_d"),
        payment_label().alias("payment"), F.col("PULocationID"),
        F.col("fare_amount"), F.col("trip_distance"), tp.alias("_tip_pct"),
    )
    time_set = [*by, "pickup_hour", "_d", "payment"]
    zone_set = [*by, "PULocationID"]
    return keyed.groupingSets([time_set, zone_set], *by, "pickup_hour", "_d", "payment", "PULocationID").agg(
        F.count(F.lit(1)).alias(TRIPS),
        F.sum("fare_amount").alias("fare_sum"), F.count("fare_amount").alias("fare_n"),
        F.sum("trip_distance").alias("dist_sum"), F.count("trip_distance").alias("dist_n"),
        F.sum("_tip_pct").alias("tip_sum"), F.count("_tip_pct").alias("tip_n"),
        (1 - F.grouping("PULocationID")).alias("_zone_set"),
    )


def _mean(total: str, n: str) -> F.Column:
    return round_half_up(F.try_divide(F.sum(total), F.sum(n)))


def reports_from_cube(cube: DataFrame, zones: DataFrame, top_n: int = 10,
                      by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The seven trip analyses of the report, each led by the ``by`` columns."""
    day_name = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("_d") + 1)
    total = F.sum(TRIPS)
    zone_rows = cube.filter(F.col("_zone_set") == 1)
    cube = cube.filter(F.col("_zone_set") == 0)
    out = {}
    out["trips_by_hour"] = (cube.groupBy(*by, "pickup_hour").agg(total.alias(TRIPS))
                            .orderBy(*by, "pickup_hour"))
    out["trips_by_day"] = (cube.groupBy(*by, "_d").agg(total.alias(TRIPS)).orderBy(*by, "_d")
                           .select(*by, day_name.alias("pickup_day"), TRIPS))
    per_zone = zone_rows.groupBy(*by, "PULocationID").agg(total.alias(TRIPS))
    rank = Window.partitionBy(*by).orderBy(F.desc(TRIPS), "PULocationID")
    top = per_zone.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= top_n).drop("_r")
    out["top_pickup_zones"] = (with_zone_names(top, zones, "PULocationID")
                               .select(*by, "PULocationID", "Zone", "Borough", TRIPS)
                               .orderBy(*by, F.desc(TRIPS), "PULocationID"))
    out["avg_fare_distance_by_hour"] = (cube.groupBy(*by, "pickup_hour")
                                        .agg(_mean("fare_sum", "fare_n").alias("avg_fare"),
                                             _mean("dist_sum", "dist_n").alias("avg_distance"))
                                        .orderBy(*by, "pickup_hour"))
    per_label = cube.groupBy(*by, "payment").agg(total.alias(TRIPS), _mean("tip_sum", "tip_n").alias("avg_tip_pct"))
    share = percent(F.col(TRIPS), F.sum(TRIPS).over(Window.partitionBy(*by)))
    out["payment_distribution"] = (per_label.select(*by, "payment", TRIPS, share.alias("pct"))
                                   .orderBy(*by, F.desc(TRIPS), "payment"))
    out["tip_pct_by_payment"] = (per_label.select(*by, "payment", "avg_tip_pct", TRIPS)
                                 .orderBy(*by, F.desc(TRIPS), "payment"))
    out["tip_pct_by_hour"] = (cube.filter(F.col("payment") == F.lit(CARD_LABEL))
                              .groupBy(*by, "pickup_hour").agg(_mean("tip_sum", "tip_n").alias("avg_tip_pct"))
                              .orderBy(*by, "pickup_hour"))
    return out
