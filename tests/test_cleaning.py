"""Cleaning rules, the cleaning report and profiling on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelens.operators import quality
from ridelens.sources import tables

SCHEMA = ("fare_amount double, trip_distance double, passenger_count bigint, "
          "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
START = dt.datetime(2025, 11, 19, 17, 42, 10)
END = START + dt.timedelta(minutes=23)


def _report(df):
    return [(r.step_no, r.step, r.rows, r.null_rows) for r in quality.cleaning_report(df).collect()]


def test_each_rule_counts_its_own_failures(spark):
    noon = dt.datetime(2025, 6, 3, 12)
    rides = {"valid": (7.25, 1.4, 2, 9), "fare": (-3.5, 0.0, 0, -5), "distance": (18.0, -0.1, 0, -5),
             "passengers": (31.75, 6.2, 0, -5), "times": (12.5, 3.3, 4, -5)}
    times_seen = {"valid": 6, "fare": 1, "distance": 4, "passengers": 2, "times": 3}
    rows = [(fare, miles, people, noon, noon + dt.timedelta(minutes=minutes))
            for kind, (fare, miles, people, minutes) in rides.items() for _ in range(times_seen[kind])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert quality.clean(df).count() == 6
    assert [r[2] for r in _report(df)] == [16, 1, 4, 2, 3, 6]


def test_null_outcomes_are_counted_apart(spark):
    df = spark.createDataFrame([
        (None, 4.7, 3, START, END),          # fare NULL: rule 1, null_rows
        (-8.25, -1.0, None, START, END),     # fails rule 1 first, counted once
        (22.4, 5.1, None, START, END),       # passengers NULL: rule 3, null_rows
        (16.6, 3.9, 2, START, None),         # dropoff NULL: rule 4, null_rows
        (6.1, 0.3, 4, END, END),             # equal times are valid
        (float("nan"), 7.7, 5, START, END),  # NaN passes > 0
    ], SCHEMA)
    report = _report(df)
    assert report == [
        (0, "rows_before", 6, 0),
        (1, "fare_amount <= 0 (or null)", 1, 1),
        (2, "trip_distance <= 0 (or null)", 0, 0),
        (3, "passenger_count <= 0 (or null)", 0, 1),
        (4, "dropoff earlier than pickup (or null times)", 0, 1),
        (5, "rows_after", 2, 0),
    ]
    assert quality.clean(df).count() == 2


def test_empty_input_gives_six_zero_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert [(r[0], r[2], r[3]) for r in _report(df)] == [(k, 0, 0) for k in range(6)]
    s = quality.cleaning_summary(df).first()
    assert (s.rows_before, s.rows_after, s.rows_removed, s.removed_pct) == (0, 0, 0, None)


def test_report_reconciles_and_matches_tags(spark, odd):
    trips = tables.read_trips(spark, odd)
    report = {r.step_no: r for r in quality.cleaning_report(trips).collect()}
    dropped = sum(report[k].rows + report[k].null_rows for k in range(1, 5))
    assert report[0].rows - dropped == report[5].rows
    tags = (quality.tag_failed_rule(trips).groupBy("failed_rule", "failed_on_null").count().collect())
    by_tag = {(r.failed_rule, r.failed_on_null): r["count"] for r in tags}
    for k in range(1, 5):
        assert by_tag.get((k, False), 0) == report[k].rows
        assert by_tag.get((k, True), 0) == report[k].null_rows
    assert by_tag.get((None, None), 0) == quality.clean(trips).count() == report[5].rows


def test_summary_rounds_to_one_decimal(spark):
    rows = [(27.3, 8.8, 2, START, END)] * 4 + [(27.3, 8.8, 0, START, END)] * 3
    s = quality.cleaning_summary(spark.createDataFrame(rows, SCHEMA)).first()
    assert (s.rows_before, s.rows_after, s.rows_removed, s.removed_pct) == (7, 4, 3, 42.9)


def test_profile_and_null_counts(spark):
    df = spark.createDataFrame([(1.0, None, None, START, START), (float("nan"), 1.0, None, START, None)], SCHEMA)
    prof = quality.table_profile(df).collect()
    assert [(r.position, r.column, r.type, r.rows) for r in prof][:3] == [
        (1, "fare_amount", "double", 2), (2, "trip_distance", "double", 2), (3, "passenger_count", "bigint", 2)]
    nulls = {r.column: r.nulls for r in quality.null_counts(df).collect()}
    assert nulls == {"fare_amount": 0, "trip_distance": 1, "passenger_count": 2,
                     "tpep_pickup_datetime": 0, "tpep_dropoff_datetime": 1}
    empty = spark.createDataFrame([], SCHEMA)
    assert [r.rows for r in quality.table_profile(empty).collect()] == [0] * 5
    assert [r.nulls for r in quality.null_counts(empty).collect()] == [0] * 5


def test_duplicates_and_dedup(spark):
    rows = [(1.0, 2.0, 1, START, END)] * 3 + [(float("nan"), None, 1, START, END)] * 2 + [(5.0, 2.0, 1, START, END)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    dups = sorted(r.copies for r in quality.duplicate_rows(df).collect())
    assert dups == [2, 3]
    assert quality.deduplicate(df).count() == 3
    assert quality.deduplicate(df).filter(F.isnan("fare_amount")).count() == 1
