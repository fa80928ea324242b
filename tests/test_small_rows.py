"""Queries without an exact SQL statement, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math
import random

from ridelens.operators import text, trips

SCHEMA = "tpep_pickup_datetime timestamp_ntz, fare_amount double"


def _exact_quantile(values, q):
    vals = sorted(values, key=lambda v: (math.isnan(v), v))
    return vals[max(0, math.ceil(q * len(vals)) - 1)]


def test_fare_quantiles_on_built_rows(spark):
    rng = random.Random(3)
    rows = []
    for hour in (0, 7, 23):
        fares = [round(rng.lognormvariate(2.5, 0.6), 2) for _ in range(400)] + [10.0] * 50 + [float("nan")]
        rows += [(dt.datetime(2025, 5, 1, hour, 5), f) for f in fares]
    rows.append((dt.datetime(2025, 5, 1, 12, 0), 7.5))  # an hour with a single trip
    got = {r.pickup_hour: r for r in trips.fare_quantiles_by_hour(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[12].trips, got[12].p50_fare, got[12].p90_fare) == (1, 7.5, 7.5)
    for hour in (0, 7, 23):
        fares = [f for t, f in rows if t.hour == hour]
        assert got[hour].trips == len(fares)
        for q, v in ((0.5, got[hour].p50_fare), (0.9, got[hour].p90_fare)):
            assert any(v == f for f in fares)
            lo, hi = _exact_quantile(fares, q - 0.01), _exact_quantile(fares, q + 0.01)
            assert lo <= v <= hi


def test_approx_distinct_on_built_rows(spark):
    # Made-up text: 3,000 distinct invented words, some repeated, plus separators and digits.
    words = [f"w{chr(97 + i % 26)}{chr(97 + (i // 26) % 26)}{chr(97 + (i // 676) % 26)}" for i in range(3000)]
    docs = spark.createDataFrame([(1, " ".join(words) + " 123 " + " ".join(words[:500])), (2, ""), (3, "a1a")],
                                 "book_id bigint, text string")
    got = text.approx_corpus_totals(docs).first()
    assert got.total_words == 3000 + 500 + 2
    assert abs(got.distinct_words - 3001) <= 0.05 * 3001


def test_fare_per_mile_outliers_against_brute_force(spark):
    rng = random.Random(8)
    schema = ("tpep_pickup_datetime timestamp_ntz, PULocationID int, fare_amount double, trip_distance double")
    rows = []
    for zone in (1, 2):
        for _ in range(200):
            d = round(rng.uniform(0.5, 8.0), 2)
            rows.append((dt.datetime(2025, 6, 2, 9, 10), zone, round(d * rng.uniform(2.8, 3.4), 2), d))
    rows.append((dt.datetime(2025, 6, 2, 9, 20), 1, 300.0, 1.0))    # 300 per mile: a meter fault
    rows.append((dt.datetime(2025, 6, 2, 9, 30), 2, 5.0, 2000.0))   # absurd distance
    rows.append((dt.datetime(2025, 6, 2, 14, 0), 3, 50.0, 1.0))     # alone in its group: never an outlier
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.PULocationID, r.fare_amount) for r in trips.fare_per_mile_outliers(df).collect())
    expected = []
    for zone in (1, 2, 3):
        group = [(f, d) for t, z, f, d in rows if z == zone and t.hour == (14 if zone == 3 else 9)]
        per_mile = sorted(f / d for f, d in group)
        q1, q3 = _exact_quantile(per_mile, 0.25), _exact_quantile(per_mile, 0.75)
        lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        expected += [(zone, f) for f, d in group if f / d < lo or f / d > hi]
    assert got == sorted(expected)
    assert (1, 300.0) in got and (2, 5.0) in got
