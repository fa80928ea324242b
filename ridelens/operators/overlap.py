"""Trips in time: how many are underway at once, and which could have shared a taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.numeric import percent
from ridelens.functions.trips import DROPOFF, PICKUP, pickup_hour, wall_clock_micros
from ridelens.sources.workspace import scratch_table


def peak_trips_underway(trips: DataFrame) -> DataFrame:
    """Per day, the most trips underway at one moment and the earliest such moment.

    A trip is underway from its pickup to just before its dropoff. Pickups and
    dropoffs are first summed to one change per moment, so later steps grow with
    the seconds of the period, not with the trips. Each day starts with the trips
    carried over from the days before and is swept on its own. Days on which no
    trip is underway are left out.
    """
    ends = F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change")))
    changes = (trips.select(F.explode(ends).alias("end")).groupBy("end.at")
               .agg(F.sum("end.change").alias("change")).withColumn("day", F.to_date("at")))
    changes = scratch_table(trips.sparkSession, changes, "trips-underway")
    # One row per day with a pickup or dropoff: few enough for a single window.
    days = Window.orderBy("day")
    daily = changes.groupBy("day").agg(F.sum("change").alias("net")).select(
        "day", F.sum("net").over(days).alias("after"), "net", F.lead("day").over(days).alias("next"))
    starts = daily.select("day", (F.col("after") - F.col("net")).alias("change"))
    quiet = daily.filter((F.col("after") > 0) & (F.col("next") > F.date_add("day", 1))).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), F.col("after").alias("change"))
    midnights = starts.unionByName(quiet).withColumn("at", F.col("day").cast("timestamp_ntz"))
    underway = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (changes.unionByName(midnights).withColumn("underway", underway).groupBy("day")
            .agg(F.max("underway").alias("peak"),
                 F.min_by("at", F.struct(-F.col("underway"), F.col("at"))).alias("peak_at"))
            .filter(F.col("peak") > 0))


def shareable_trips_by_hour(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Per pickup hour: trips, and those with another trip between the same zones
    picked up at most ``minutes`` before or after.

    Trips are summed to slots of that length. Trips that share a slot are
    shareable; a lone one is compared with the nearest pickups of the slots beside
    it. So a busy pair of zones costs one row per slot, however many trips it has.
    """
    width = minutes * 60_000_000
    at = wall_clock_micros(PICKUP)
    slots = (trips.groupBy("PULocationID", "DOLocationID", F.floor(at / F.lit(width)).alias("slot"),
                           pickup_hour().alias("pickup_hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last")))
    order = Window.partitionBy("PULocationID", "DOLocationID").orderBy("first")
    near = ((F.col("n") > 1) | (F.col("first") - F.lag("last").over(order) <= width)
            | (F.lead("first").over(order) - F.col("last") <= width))
    counted = slots.withColumn("near", F.coalesce(near, F.lit(False))).groupBy("pickup_hour").agg(
        F.sum("n").alias("trips"), F.sum(F.when(F.col("near"), F.col("n")).otherwise(F.lit(0))).alias("shareable"))
    return counted.withColumn("shareable_pct", percent(F.col("shareable"), F.col("trips")))
