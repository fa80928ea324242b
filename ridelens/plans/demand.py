"""Demand forecast: next week's hourly pickups of every zone.

A zone's pickups in an hour of the week are estimated by their mean over past
weeks, recent ones counting more. Quiet zones have few pickups to go by, so the
mean is drawn towards what the zone's weekly total and the whole city's daily
rhythm suggest; the more weeks a zone has behind it, the less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.trips import PICKUP, wall_clock_micros
from ridelens.operators.sampling import period_filter
from ridelens.sources.workspace import scratch_table

WEEK = 168
ZONE = "PULocationID"


def _at(start: str, hours) -> F.Column:
    return F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=hours)


def hourly_pickups(clean: DataFrame, start: str, weeks: int) -> DataFrame:
    """Pickups per zone and ``hour``, counted from ``start``, from ``weeks`` before it to a week after it."""
    first, last = (clean.sparkSession.range(1).select(_at(start, F.lit(h)).cast("string")).first()[0] for h in (-weeks * WEEK, WEEK))
    hour = F.floor((wall_clock_micros(PICKUP) - wall_clock_micros(F.lit(start).cast("timestamp_ntz"))) / F.lit(3_600_000_000))
    return period_filter(clean, first, last).groupBy(ZONE, hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def fit_demand(pickups: DataFrame, decay: float = 0.95, prior_weeks: float = 3.0) -> DataFrame:
    """Expected pickups per zone and hour of the week, from hours before the start alone.

    A week counts ``decay`` times as much as the one after it; ``prior_weeks`` is how
    many weeks the city's rhythm counts as. Zones without pickups are left out.
    """
    week = -F.floor(F.col("hour") / WEEK)
    past = pickups.filter(F.col("hour") < 0).select(
        ZONE, F.pmod("hour", F.lit(WEEK)).cast("int").alias("hour_of_week"), "trips", F.pow(F.lit(decay), week - 1).alias("weight"))
    weeks = past.select("weight").distinct().agg(F.sum("weight")).first()[0] or 1.0
    own = past.groupBy(ZONE, "hour_of_week").agg(F.sum(F.col("trips") * F.col("weight")).alias("own"))
    totals = own.groupBy(ZONE).agg(F.sum("own").alias("zone_trips"))
    city = own.groupBy("hour_of_week").agg(F.sum("own").alias("city_trips"))
    everything = own.agg(F.sum("own")).first()[0] or 1.0
    grid = totals.select(ZONE, "zone_trips", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("hour_of_week"))
    usual = F.col("zone_trips") * F.coalesce("city_trips", F.lit(0.0)) / F.lit(everything) / F.lit(weeks)
    predicted = (F.coalesce("own", F.lit(0.0)) + F.lit(prior_weeks) * usual) / F.lit(weeks + prior_weeks)
    return (grid.join(city, "hour_of_week", "left").join(own, [ZONE, "hour_of_week"], "left")
            .select(ZONE, "hour_of_week", predicted.alias("predicted")))


def forecast_demand(spark: SparkSession, clean: DataFrame, zones: DataFrame, out_dir: str,
                    start: str = "2025-12-01 00:00:00", weeks: int = 52) -> DataFrame:
    """Save the model to ``out_dir/model`` and next week's forecast to ``out_dir/forecast``
    (both replaced); return the forecast with what happened in each hour and a week earlier.

    Every zone of the lookup has a row for each of the 168 hours from ``start``.
    """
    pickups = scratch_table(spark, hourly_pickups(clean, start, weeks), "hourly-pickups")
    fit_demand(pickups).write.mode("overwrite").parquet(f"{out_dir}/model")
    hours = zones.select(F.col("LocationID").alias(ZONE), F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("hour_of_week"))
    forecast = hours.join(spark.read.parquet(f"{out_dir}/model"), [ZONE, "hour_of_week"], "left").select(
        ZONE, _at(start, F.col("hour_of_week")).alias("hour_start"), "hour_of_week",
        F.coalesce("predicted", F.lit(0.0)).alias("predicted"))
    forecast.write.mode("overwrite").parquet(f"{out_dir}/forecast")
    near = pickups.filter(F.col("hour") >= -WEEK).groupBy(ZONE, F.pmod("hour", F.lit(WEEK)).cast("int").alias("hour_of_week")).agg(
        F.sum(F.when(F.col("hour") >= 0, F.col("trips"))).alias("trips"),
        F.sum(F.when(F.col("hour") < 0, F.col("trips"))).alias("last_week"))
    none = F.lit(0).cast("bigint")
    return spark.read.parquet(f"{out_dir}/forecast").join(near, [ZONE, "hour_of_week"], "left").select(
        ZONE, "hour_start", F.coalesce("trips", none).alias("trips"), F.coalesce("last_week", none).alias("last_week"), "predicted")
