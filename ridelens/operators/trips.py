"""Trip analyses over clean trips: demand by time and zone, fares, payments and tips.

Inputs are trip DataFrames that have already passed :func:`ridelens.operators.quality.clean`
unless a function says otherwise. Each analysis is a single grouped aggregate, so
Spark combines partial counts and sums inside every input partition before the
shuffle; a hot zone or hour therefore moves one partial row per partition.
Names are attached only after aggregation, to at most one row per zone id.
Percent-of-total windows run over the aggregated rows (a handful of labels or
one row per zone), never over trips.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.numeric import percent, round_half_up
from ridelens.functions.trips import (
    CARD_PAYMENT_CODE,
    PICKUP,
    WEEKDAYS,
    all_rules_pass,
    duration_minutes,
    payment_label,
    pickup_hour,
    pickup_month,
    tip_pct,
    wall_clock_micros,
    weekday_index,
    weekday_name,
)
from ridelens.operators.zones import with_borough, with_zone_names

TRIPS = "trips"


def _count() -> F.Column:
    return F.count(F.lit(1)).alias(TRIPS)


def _day_name(idx: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), idx + 1)


# Row-level features ---------------------------------------------------------

def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``pickup_hour`` (0-23) and ``pickup_day`` (Mon..Sun) of the stored pickup time."""
    return df.withColumns({"pickup_hour": pickup_hour(), "pickup_day": weekday_name()})


def with_payment_label(df: DataFrame, col: str = "payment") -> DataFrame:
    """Add the payment label of ``payment_type``."""
    return df.withColumn(col, payment_label())


def with_tip_pct(df: DataFrame, col: str = "tip_pct") -> DataFrame:
    """Add tip / fare * 100, unrounded; NULL for a NULL operand or zero fare."""
    return df.withColumn(col, tip_pct())


# Demand by time -------------------------------------------------------------

def trips_by_hour(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean trips per pickup hour, in hour order.

    ``by`` names extra grouping columns (for example a month) that lead the
    result; the reports of every group are then computed in one pass.
    """
    return (clean.groupBy(*by, pickup_hour().alias("pickup_hour")).agg(_count())
            .orderBy(*by, "pickup_hour"))


def trips_by_day(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean trips per weekday (raw totals), Monday first."""
    per_day = clean.groupBy(*by, weekday_index().alias("_d")).agg(_count())
    return per_day.orderBy(*by, "_d").select(*by, _day_name(F.col("_d")).alias("pickup_day"), TRIPS)


def trips_by_day_hour(clean: DataFrame) -> DataFrame:
    """Clean trips per (weekday, hour), Monday first then hour."""
    g = clean.groupBy(weekday_index().alias("_d"), pickup_hour().alias("pickup_hour")).agg(_count())
    return g.orderBy("_d", "pickup_hour").select(_day_name(F.col("_d")).alias("pickup_day"),
                                                 "pickup_hour", TRIPS)


def daily_trip_counts(clean: DataFrame) -> DataFrame:
    """Clean trips per calendar date of pickup, with the weekday name, in date order."""
    g = clean.groupBy(F.to_date(F.col(PICKUP)).alias("pickup_date")).agg(_count())
    return g.orderBy("pickup_date").select(
        "pickup_date", _day_name(F.weekday(F.col("pickup_date"))).alias("pickup_day"), TRIPS)


def avg_fare_distance_by_hour(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean fare and distance per pickup hour, rounded to 2 decimals after averaging."""
    return (clean.groupBy(*by, pickup_hour().alias("pickup_hour"))
            .agg(round_half_up(F.avg("fare_amount")).alias("avg_fare"),
                 round_half_up(F.avg("trip_distance")).alias("avg_distance"))
            .orderBy(*by, "pickup_hour"))


def trip_duration_by_hour(clean: DataFrame) -> DataFrame:
    """Mean (rounded) and longest (unrounded) duration in minutes per pickup hour."""
    minutes = duration_minutes()
    return (clean.groupBy(pickup_hour().alias("pickup_hour"))
            .agg(round_half_up(F.avg(minutes)).alias("avg_minutes"),
                 F.max(minutes).alias("max_minutes"), _count())
            .orderBy("pickup_hour"))


def fare_quantiles_by_hour(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count plus approximate median and 90th-percentile fare per pickup hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition; with the
    default accuracy the rank error is at most 1/10,000 of each hour's trips, and
    every returned value is an actual fare.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (clean.groupBy(pickup_hour().alias("pickup_hour"))
            .agg(_count(), q.alias("_q"))
            .select("pickup_hour", TRIPS, F.col("_q")[0].alias("p50_fare"), F.col("_q")[1].alias("p90_fare"))
            .orderBy("pickup_hour"))


# Payments and tips ----------------------------------------------------------

def payment_distribution(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean trips per payment label and their share of all clean trips (2 decimals).

    Largest first, ties by label. The share's window runs over the (at most
    eight) label rows of each group.
    """
    per_label = clean.groupBy(*by, payment_label().alias("payment")).agg(_count())
    total = F.sum(TRIPS).over(Window.partitionBy(*by))
    return (per_label.select(*by, "payment", TRIPS, percent(F.col(TRIPS), total).alias("pct"))
            .orderBy(*by, F.desc(TRIPS), "payment"))


def tip_pct_by_payment(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean per-trip tip % (NULL tips left out) and all trips per payment label.

    Largest trip count first, ties by label.
    """
    return (clean.groupBy(*by, payment_label().alias("payment"))
            .agg(round_half_up(F.avg(tip_pct())).alias("avg_tip_pct"), _count())
            .orderBy(*by, F.desc(TRIPS), "payment"))


def tip_pct_by_hour(clean: DataFrame, by: Sequence[str] = (),
                    card_code: int = CARD_PAYMENT_CODE) -> DataFrame:
    """Mean per-trip tip % per pickup hour over card payments only."""
    return (clean.filter(F.col("payment_type") == F.lit(card_code))
            .groupBy(*by, pickup_hour().alias("pickup_hour"))
            .agg(round_half_up(F.avg(tip_pct())).alias("avg_tip_pct"))
            .orderBy(*by, "pickup_hour"))


# Zones ----------------------------------------------------------------------

def _top_n(df: DataFrame, n: int, *order) -> DataFrame:
    return df.orderBy(*order).limit(n)


def top_pickup_zones(clean: DataFrame, zones: DataFrame, n: int = 10,
                     by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` busiest pickup ids (ties by id) with Zone and Borough names.

    Counting happens before the join. Without ``by`` the top-n is taken inside
    each partition before any row reaches a single task; with ``by`` a ranking
    window runs over the per-(group, id) counts.
    """
    per_id = clean.groupBy(*by, "PULocationID").agg(_count())
    if by:
        w = Window.partitionBy(*by).orderBy(F.desc(TRIPS), "PULocationID")
        top = per_id.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
    else:
        top = _top_n(per_id, n, F.desc(TRIPS), "PULocationID")
    named = with_zone_names(top, zones, "PULocationID")
    return (named.select(*by, "PULocationID", "Zone", "Borough", TRIPS)
            .orderBy(*by, F.desc(TRIPS), "PULocationID"))


def top_dropoff_zones(clean: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest dropoff ids (ties by id) with Zone and Borough names."""
    per_id = clean.groupBy("DOLocationID").agg(_count())
    top = _top_n(per_id, n, F.desc(TRIPS), "DOLocationID")
    named = with_zone_names(top, zones, "DOLocationID")
    return named.select("DOLocationID", "Zone", "Borough", TRIPS).orderBy(F.desc(TRIPS), "DOLocationID")


def zone_lookup(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Every clean trip's pickup id with its Zone (``Unknown`` if unnamed) and Borough."""
    return with_zone_names(clean.select("PULocationID"), zones, "PULocationID")


def trips_by_zone_hour(clean: DataFrame) -> DataFrame:
    """Clean trips per (pickup id, pickup hour)."""
    return clean.groupBy("PULocationID", pickup_hour().alias("pickup_hour")).agg(_count())


def busiest_hour_per_zone(clean: DataFrame) -> DataFrame:
    """Per pickup id: the hour with most pickups (earliest on ties), its count and the zone total.

    Two small aggregates and no window: the peak is the maximum of
    (count, -hour) over the zone's at most 24 hourly rows.
    """
    hourly = trips_by_zone_hour(clean)
    peak = F.max(F.struct(F.col(TRIPS).alias("c"), (-F.col("pickup_hour")).alias("h")))
    return (hourly.groupBy("PULocationID")
            .agg(peak.alias("_p"), F.sum(TRIPS).alias("zone_trips"))
            .select("PULocationID", (-F.col("_p.h")).cast("int").alias("peak_hour"),
                    F.col("_p.c").alias("peak_trips"), "zone_trips"))


def dropoff_zone_flows(clean: DataFrame) -> DataFrame:
    """Clean trips and mean fare (2 decimals) per (pickup id, dropoff id) pair."""
    return (clean.groupBy("PULocationID", "DOLocationID")
            .agg(_count(), round_half_up(F.avg("fare_amount")).alias("avg_fare")))


def top_od_pairs(clean: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most travelled (pickup, dropoff) pairs with both zone names."""
    pairs = clean.groupBy("PULocationID", "DOLocationID").agg(_count())
    top = _top_n(pairs, n, F.desc(TRIPS), "PULocationID", "DOLocationID")
    named = with_zone_names(top, zones, "PULocationID", zone_col="pu_zone", borough_col=None)
    named = with_zone_names(named, zones, "DOLocationID", zone_col="do_zone", borough_col=None)
    return (named.select("PULocationID", "pu_zone", "DOLocationID", "do_zone", TRIPS)
            .orderBy(F.desc(TRIPS), "PULocationID", "DOLocationID"))


def borough_flows(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips and summed total_amount per (pickup borough, dropoff borough).

    Trips are first reduced to one row per id pair; an unmatched id or NULL
    Borough forms its own NULL group.
    """
    pairs = (clean.groupBy("PULocationID", "DOLocationID")
             .agg(_count(), F.sum("total_amount").alias("_total")))
    named = with_borough(pairs, zones, "PULocationID", "pu_borough")
    named = with_borough(named, zones, "DOLocationID", "do_borough")
    return (named.groupBy("pu_borough", "do_borough")
            .agg(F.sum(TRIPS).alias(TRIPS), F.sum("_total").alias("total_amount_sum")))


def revenue_by_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough: clean trips and sums of fare, tip and total (NULLs left out)."""
    per_id = (clean.groupBy("PULocationID")
              .agg(_count(), F.sum("fare_amount").alias("_fare"), F.sum("tip_amount").alias("_tip"),
                   F.sum("total_amount").alias("_total")))
    named = with_borough(per_id, zones, "PULocationID", "Borough")
    return (named.groupBy("Borough")
            .agg(F.sum(TRIPS).alias(TRIPS), F.sum("_fare").alias("fare_sum"),
                 F.sum("_tip").alias("tip_sum"), F.sum("_total").alias("total_sum")))


def zone_profile(clean: DataFrame, zones: DataFrame, card_code: int = CARD_PAYMENT_CODE) -> DataFrame:
    """Per pickup id: Zone, trips, share of all clean trips, mean fare and distance,
    card tip % and card share, all percentages and means to 2 decimals."""
    card = F.col("payment_type") == F.lit(card_code)
    per_id = (clean.groupBy("PULocationID")
              .agg(_count(),
                   F.avg("fare_amount").alias("_fare"),
                   F.avg("trip_distance").alias("_dist"),
                   F.avg(F.when(card, tip_pct())).alias("_tip"),
                   F.count_if(card).alias("_card")))
    total = F.sum(TRIPS).over(Window.partitionBy())
    named = with_zone_names(per_id, zones, "PULocationID", borough_col=None)
    return named.select(
        "PULocationID", "Zone", TRIPS,
        percent(F.col(TRIPS), total).alias("share_pct"),
        round_half_up(F.col("_fare")).alias("avg_fare"),
        round_half_up(F.col("_dist")).alias("avg_distance"),
        round_half_up(F.col("_tip")).alias("card_tip_pct"),
        percent(F.col("_card"), F.col(TRIPS)).alias("card_share_pct"),
    )


# Months ---------------------------------------------------------------------

def top_zones_by_month(clean: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """Per pickup month, the ``n`` busiest pickup ids ranked 1..n (ties by id) with Zone.

    The ranking window runs over (month, zone) counts, at most one row per zone
    per month.
    """
    per = clean.groupBy(pickup_month().alias("month"), "PULocationID").agg(_count())
    w = Window.partitionBy("month").orderBy(F.desc(TRIPS), "PULocationID")
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    named = with_zone_names(top, zones, "PULocationID", borough_col=None)
    return named.select("month", F.col("rank").cast("int").alias("rank"), "PULocationID", "Zone", TRIPS)


def payment_mix_by_month(clean: DataFrame) -> DataFrame:
    """Per pickup month and payment label: clean trips and share of the month (2 decimals)."""
    per = clean.groupBy(pickup_month().alias("month"), payment_label().alias("payment")).agg(_count())
    month_total = F.sum(TRIPS).over(Window.partitionBy("month"))
    return per.select("month", "payment", TRIPS, percent(F.col(TRIPS), month_total).alias("pct"))


def monthly_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month, over all rows (not only clean ones): trips, clean trips, and the
    clean trips' mean fare, distance and tip % (2 decimals; NULL without clean trips).

    One aggregate over one scan; the cleaning rules act as conditions inside it.
    """
    ok = F.coalesce(all_rules_pass(), F.lit(False))
    return (trips.groupBy(pickup_month().alias("month"))
            .agg(_count(), F.count_if(ok).alias("clean_trips"),
                 round_half_up(F.avg(F.when(ok, F.col("fare_amount")))).alias("avg_fare"),
                 round_half_up(F.avg(F.when(ok, F.col("trip_distance")))).alias("avg_distance"),
                 round_half_up(F.avg(F.when(ok, tip_pct()))).alias("avg_tip_pct")))



# Further analyses -----------------------------------------------------------

def trip_speed_by_hour(clean: DataFrame) -> DataFrame:
    """Per pickup hour, over clean trips with a positive duration: trips, the mean
    of per-trip speeds and the overall speed (total miles / total hours), in mph."""
    hours = duration_minutes() / F.lit(60.0)
    timed = clean.filter(F.col("tpep_dropoff_datetime") > F.col(PICKUP))
    return (timed.groupBy(pickup_hour().alias("pickup_hour"))
            .agg(_count(),
                 round_half_up(F.avg(F.col("trip_distance") / hours)).alias("avg_mph"),
                 round_half_up(F.try_divide(F.sum("trip_distance"), F.sum(hours))).alias("overall_mph"))
            .orderBy("pickup_hour"))


def airport_trip_summary(clean: DataFrame, zones: DataFrame, airport_service_zone: str = "Airports") -> DataFrame:
    """Per pickup month, clean trips starting or ending in an airport zone: trips,
    pickups there, mean fare, mean tip % (NULL tips left out) and the share of
    flat-rate trips (RatecodeID 2), means and shares to 2 decimals.

    Airport ids come from the lookup's service zone. Spark broadcasts them while they
    are below the session's threshold, and joins by shuffle beyond it.
    """
    airports = (zones.filter(F.col("service_zone") == F.lit(airport_service_zone))
                .select(F.col("LocationID").alias("_airport")).distinct())
    pu = clean.join(airports.withColumnRenamed("_airport", "_pu"), F.col("PULocationID") == F.col("_pu"), "left")
    both = pu.join(airports.withColumnRenamed("_airport", "_do"), F.col("DOLocationID") == F.col("_do"), "left")
    at_airport = both.filter(F.col("_pu").isNotNull() | F.col("_do").isNotNull())
    return (at_airport.groupBy(pickup_month().alias("month"))
            .agg(_count(), F.count("_pu").alias("airport_pickups"),
                 round_half_up(F.avg("fare_amount")).alias("avg_fare"),
                 round_half_up(F.avg(tip_pct())).alias("avg_tip_pct"),
                 percent(F.count_if(F.col("RatecodeID") == F.lit(2)), F.count(F.lit(1))).alias("flat_rate_pct"))
            .orderBy("month"))


AMOUNT_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee")


def refund_reversals(trips: DataFrame) -> DataFrame:
    """Per pickup month: reversal records (payment 3 or 4 with a negative total),
    how many of them match an original record of the same trip, and the fare
    they reverse.

    A trip is identified by vendor, pickup and dropoff times, zones and the
    absolute amounts. Reversals are few, so they are counted first and only trips
    that share a key with one are counted as well; a record with a negative or
    missing total is no original. min(originals, reversals) of a trip are matched,
    so no pairs are formed and a repeated record cannot multiply the matches.
    """
    keys = ["VendorID", PICKUP, "tpep_dropoff_datetime", "PULocationID", "DOLocationID", *[f"_abs_{c}" for c in AMOUNT_COLUMNS]]
    keyed = trips.withColumns({f"_abs_{c}": F.abs(F.col(c)) for c in AMOUNT_COLUMNS})
    negated = (F.col("total_amount") < 0) & F.col("payment_type").isin(3, 4)
    reversals = keyed.filter(negated).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rev"))
    same = reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    originals = keyed.filter(F.col("total_amount") >= 0).select(*keys).alias("o").join(reversals.alias("r"), same, "left_semi")
    per_trip = (originals.withColumns({"_orig": F.lit(1), "_rev": F.lit(0)})
                .unionByName(reversals.withColumn("_orig", F.lit(0)))
                .groupBy(*keys).agg(F.sum("_orig").alias("_orig"), F.sum("_rev").alias("_rev")))
    return (per_trip.groupBy(pickup_month().alias("month"))
            .agg(F.sum("_rev").cast("bigint").alias("reversals"),
                 F.sum(F.least("_orig", "_rev")).cast("bigint").alias("matched"),
                 F.sum(F.col("_rev") * F.col("_abs_fare_amount")).alias("reversed_fare"))
            .orderBy("month"))


def fare_per_mile_outliers(clean: DataFrame, k: float = 3.0, accuracy: int = 1_000) -> DataFrame:
    """Clean trips whose fare per mile lies outside [Q1 - k*IQR, Q3 + k*IQR] of their
    pickup zone and hour, a sign of a meter fault or a mistyped distance.

    Quartiles are approximate (``percentile_approx``, rank error at most
    1/``accuracy`` of the group). The bounds table has at most one row per zone
    and hour; it is written once to the shared folder and joins back to the
    trips, which are not shuffled for it: two scans.
    """
    from ridelens.sources.workspace import scratch_table
    per_mile = clean.withColumns({"pickup_hour": pickup_hour(),
                                  "fare_per_mile": F.try_divide(F.col("fare_amount"), F.col("trip_distance"))})
    quartiles = (per_mile.groupBy("PULocationID", "pickup_hour")
                 .agg(F.percentile_approx("fare_per_mile", [0.25, 0.75], accuracy).alias("_q")))
    spread = F.col("_q")[1] - F.col("_q")[0]
    bounds = quartiles.select(
        F.col("PULocationID").alias("_zone"), F.col("pickup_hour").alias("_hour"),
        (F.col("_q")[0] - F.lit(k) * spread).alias("low_per_mile"),
        (F.col("_q")[1] + F.lit(k) * spread).alias("high_per_mile"))
    # Written once, so that Spark knows how small the table is when it plans the join.
    bounds = scratch_table(clean.sparkSession, bounds, "fare_per_mile_bounds")
    joined = per_mile.join(bounds,
                           (F.col("PULocationID") == F.col("_zone")) & (F.col("pickup_hour") == F.col("_hour")))
    outside = (F.col("fare_per_mile") < F.col("low_per_mile")) | (F.col("fare_per_mile") > F.col("high_per_mile"))
    return joined.filter(outside).drop("_zone", "_hour")


def late_arrival_profile(arrivals: DataFrame) -> DataFrame:
    """Per pickup month: records by whole days from pickup to arrival, rounded down.

    ``covered_pct`` is the share of the month's records with a known arrival that
    came in that many days or fewer. Records without an arrival time are counted
    in a row with NULL days.
    """
    late = wall_clock_micros("arrived_at") - wall_clock_micros("tpep_pickup_datetime")
    days = F.floor(late / F.lit(86_400_000_000)).cast("int")
    counts = arrivals.groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month"), days.alias("days_late")).agg(
        F.count(F.lit(1)).alias("records"))
    month = Window.partitionBy("month", F.col("days_late").isNull())
    upto = month.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.when(F.col("days_late").isNotNull(), F.lit(100.0) * F.sum("records").over(upto) / F.sum("records").over(month))
    return counts.withColumn("covered_pct", covered)
