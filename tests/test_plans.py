"""Physical plans: filters reach the scan, the lookup is broadcast, no Python in trip queries."""

from __future__ import annotations

import contextlib
import io
import re

from ridelens.plans import catalog


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(catalog.trips_by_hour(spark, sf001))
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance)" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "payment_type" not in scan and "tpep_pickup_datetime" in scan


def test_zone_names_use_a_broadcast_join(spark, sf001):
    plan = _plan(catalog.zone_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_reports_are_one_scan_and_stay_in_the_jvm(spark, sf001):
    for name in ("cleaning_report", "null_counts", "monthly_trip_summary", "payment_distribution",
                 "top_pickup_zones", "word_count", "book_totals"):
        df = getattr(catalog, name)(spark, sf001)
        plan = _plan(df)
        scans = [line for line in plan.splitlines()
                 if line.startswith("Location:") and re.search(r"(taxi_trips|book_texts)\.parquet", line)]
        assert len(scans) == 1, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
