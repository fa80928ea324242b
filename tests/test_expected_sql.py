"""Every exact query against its DuckDB statement, on regular and on awkward tables."""

from __future__ import annotations

import pytest

from ridelens.plans import catalog
from ridelens.plans.expected_sql import all_expected_sql
from tests.conftest import assert_same_rows, duckdb_result, spark_rows

SQL = all_expected_sql()
ORDERED = {"trips_by_hour", "trips_by_day", "avg_fare_distance_by_hour", "payment_distribution",
           "tip_pct_by_payment", "tip_pct_by_hour", "top_pickup_zones", "top_dropoff_zones",
           "daily_trip_counts", "trips_by_day_hour", "top_od_pairs", "top_words", "table_profile",
           "null_counts", "cleaning_report", "trip_duration_by_hour"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(catalog, name)(spark, folder)
    names, expected = duckdb_result(SQL[name], folder)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
