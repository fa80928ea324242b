"""Trip analyses on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelens.functions.numeric import round_half_up
from ridelens.functions.trips import payment_label, tip_pct
from ridelens.operators import trips

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, "
          "DOLocationID int, payment_type bigint, fare_amount double, tip_amount double, "
          "trip_distance double, total_amount double")
ZONES = "LocationID int, Borough string, Zone string, service_zone string"


def _t(h, m=0, day=6):
    return dt.datetime(2025, 1, day, h, m)


def test_payment_labels(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (5.0,), (9.0,), (None,), (1e30,)], "code double")
    got = [r.p for r in df.select(payment_label("code").alias("p")).collect()]
    assert got == ["Flex fare", "Credit card", "Other", "Unknown", "Other", "Other", "Other"]


def test_tip_pct_is_mean_of_ratios(spark):
    rows = [(_t(8), _t(9), 1, 2, 1, 10.0, 1.0, 1.0, 11.0), (_t(8), _t(9), 1, 2, 1, 20.0, 10.0, 1.0, 30.0),
            (_t(8), _t(9), 1, 2, 1, 5.0, None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = trips.tip_pct_by_payment(df).first()
    assert (r.payment, r.avg_tip_pct, r.trips) == ("Credit card", 30.0, 3)
    zero = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (-1.0, 2.0)], "tip_amount double, fare_amount double")
    assert [r.p for r in zero.select(tip_pct().alias("p")).collect()] == [None, None, -50.0]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (float("nan"),), (float("inf"),)], "x double")
    assert [r.r for r in df.select(round_half_up("x").alias("r")).collect()] == [1.01, -1.01, 2.68, None, None]


def test_time_buckets_and_order(spark):
    rows = [(_t(23, 59, day=5), _t(23, 59, day=5), 1, 1, 2, 5.0, 0.0, 1.0, 5.0),   # Sunday
            (_t(0, 0, day=6), _t(0, 1, day=6), 1, 1, 2, 5.0, 0.0, 1.0, 5.0),       # Monday
            (_t(0, 30, day=6), _t(1, 0, day=6), 1, 1, 2, 7.0, 0.0, 3.0, 7.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [(r.pickup_day, r.trips) for r in trips.trips_by_day(df).collect()] == [("Mon", 2), ("Sun", 1)]
    assert [(r.pickup_hour, r.trips) for r in trips.trips_by_hour(df).collect()] == [(0, 2), (23, 1)]
    dur = trips.trip_duration_by_hour(df).first()
    assert (dur.pickup_hour, dur.avg_minutes, dur.max_minutes, dur.trips) == (0, 15.5, 30.0, 2)
    feats = trips.with_time_features(df).select("pickup_hour", "pickup_day").collect()
    assert [tuple(r) for r in feats] == [(23, "Sun"), (0, "Mon"), (0, "Mon")]


def test_zone_names_and_ties(spark):
    zones = spark.createDataFrame([(1, "Q", "A", "x"), (2, "Q", None, "x"), (3, None, "C", "y"), (4, "Q", "A", "x")], ZONES)
    rows = ([(_t(8), _t(9), 1, 2, 1, 10.0, 1.0, 1.0, 11.0)] * 2 + [(_t(8), _t(9), 2, 9, 1, 10.0, 1.0, 1.0, 11.0)] * 2
            + [(_t(8), _t(9), 9, 1, 1, 10.0, 1.0, 1.0, 11.0)] * 2 + [(_t(8), _t(9), 4, 1, 1, 10.0, 1.0, 1.0, 11.0)])
    df = spark.createDataFrame(rows, SCHEMA)
    top = [tuple(r) for r in trips.top_pickup_zones(df, zones, n=3).collect()]
    assert top == [(1, "A", "Q", 2), (2, "Unknown", "Q", 2), (9, "Unknown", None, 2)]
    flows = {(r.pu_borough, r.do_borough): (r.trips, r.total_amount_sum) for r in trips.borough_flows(df, zones).collect()}
    assert flows == {("Q", "Q"): (3, 33.0), ("Q", None): (2, 22.0), (None, "Q"): (2, 22.0)}
    assert sorted(r.Zone for r in trips.zone_lookup(df, zones).collect()) == ["A", "A", "A", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_busiest_hour_prefers_earliest_on_ties(spark):
    rows = [(_t(9), _t(9), 1, 1, 1, 1.0, 0.0, 1.0, 1.0), (_t(7), _t(7), 1, 1, 1, 1.0, 0.0, 1.0, 1.0),
            (_t(12), _t(12), 2, 1, 1, 1.0, 0.0, 1.0, 1.0)]
    got = {r.PULocationID: tuple(r)[1:] for r in trips.busiest_hour_per_zone(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (7, 1, 2), 2: (12, 1, 1)}


def test_percentages_of_total(spark):
    rows = [(_t(8), _t(9), 1, 1, code, 10.0, 1.0, 1.0, 1.0) for code in (1, 1, 2)]
    dist = [tuple(r) for r in trips.payment_distribution(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert dist == [("Credit card", 2, 66.67), ("Cash", 1, 33.33)]
    mix = trips.payment_mix_by_month(spark.createDataFrame(rows, SCHEMA)).orderBy("payment").collect()
    assert [(r.month, r.payment, r.pct) for r in mix] == [("2025-01", "Cash", 33.33), ("2025-01", "Credit card", 66.67)]
    assert trips.trips_by_zone_hour(spark.createDataFrame(rows, SCHEMA)).agg(F.sum("trips")).first()[0] == 3


def test_cube_reports_equal_direct_analyses(spark, odd):
    from ridelens.operators import quality
    from ridelens.operators.trip_cube import reports_from_cube, trip_cube
    from ridelens.sources import tables
    clean = quality.clean(tables.read_trips(spark, odd))
    zones = tables.read_zones(spark, odd)
    derived = reports_from_cube(trip_cube(clean), zones, top_n=10)
    direct = {
        "trips_by_hour": trips.trips_by_hour(clean), "trips_by_day": trips.trips_by_day(clean),
        "top_pickup_zones": trips.top_pickup_zones(clean, zones, n=10),
        "avg_fare_distance_by_hour": trips.avg_fare_distance_by_hour(clean),
        "payment_distribution": trips.payment_distribution(clean),
        "tip_pct_by_payment": trips.tip_pct_by_payment(clean), "tip_pct_by_hour": trips.tip_pct_by_hour(clean),
    }
    for name, df in direct.items():
        assert derived[name].columns == df.columns, name
        assert [tuple(r) for r in derived[name].collect()] == [tuple(r) for r in df.collect()], name


def test_reversals_match_without_pairing(spark, sf0001):
    from ridelens.sources import tables
    base = tables.read_trips(spark, sf0001).filter("payment_type = 1 and total_amount > 0").limit(3).cache()
    amounts = list(trips.AMOUNT_COLUMNS)
    reversal = base.select(*[(-F.col(c)).alias(c) if c in amounts else
                             (F.lit(4).cast("bigint").alias(c) if c == "payment_type" else F.col(c))
                             for c in base.columns])
    # One trip has two originals and two reversals; an extra reversal has no original.
    lonely = reversal.limit(1).withColumn("tpep_pickup_datetime", F.lit("2030-06-01 00:00:00").cast("timestamp_ntz"))
    df = base.unionByName(base.limit(1)).unionByName(reversal).unionByName(reversal.limit(1)).unionByName(lonely)
    got = {r.month: (r.reversals, r.matched) for r in trips.refund_reversals(df).collect()}
    assert sum(v[0] for v in got.values()) == 5
    assert sum(v[1] for v in got.values()) == 4
    assert got["2030-06"] == (1, 0)


def test_durations_ignore_the_session_time_zone(spark):
    from ridelens.functions.trips import duration_minutes, utc_as_wall_clock, wall_clock_as_utc
    # 02:03 does not exist in New York on 2025-03-09; stored wall-clock times still differ by 20 minutes.
    df = spark.createDataFrame([("2025-03-09 01:43:01.250", "2025-03-09 02:03:48"),
                                ("1969-12-31 23:59:59", "1970-01-01 00:00:01")], "a string, b string") \
        .selectExpr("cast(a as timestamp_ntz) as tpep_pickup_datetime", "cast(b as timestamp_ntz) as tpep_dropoff_datetime")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(duration_minutes().alias("m"),
                        utc_as_wall_clock(wall_clock_as_utc("tpep_pickup_datetime")).alias("back"),
                        F.col("tpep_pickup_datetime")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert abs(got[0].m - (20 * 60 + 46.75) / 60) < 1e-9
    assert abs(got[1].m - 2 / 60) < 1e-9
    assert all(r.back == r.tpep_pickup_datetime for r in got)
