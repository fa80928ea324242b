"""The clustered trip store and the store of daily summaries."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest

from ridelens.plans import clustered_store
from ridelens.sources.tables import read_trips
from tests.conftest import spark_rows


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_clustered_store_keeps_rows_and_look_ups_read_few_files(spark, request, folder_fixture, tmp_path):
    folder, out = request.getfixturevalue(folder_fixture), str(tmp_path / "store")
    trips = read_trips(spark, folder)
    clustered_store.write_clustered(trips.limit(50), out)
    clustered_store.write_clustered(trips, out)
    rows = spark_rows(trips)
    assert Counter(map(repr, spark_rows(spark.read.parquet(f"{out}/trips").select(trips.columns)))) == Counter(map(repr, rows))
    per_file = spark.read.parquet(f"{out}/trips").groupBy("_metadata.file_path").count().collect()
    assert max(r["count"] for r in per_file) <= max(1, len(rows) / 100)
    found, at = clustered_store.look_ups(spark, out).collect(), trips.columns.index("PULocationID")
    counts = Counter()
    for r in rows:
        counts.update([(r[at], None), (None, r[1].date()), (r[at], r[1].date())])
    assert {(r.PULocationID, r.day): r.trips for r in found} == counts and len(found) == len(counts)
    assert {r.store_files for r in found} == {len(per_file)}
    for r in found:
        extra = r.files / r.store_files - r.trips / len(rows)
        assert extra <= (0.3 if r.PULocationID is None or r.day is None else 0.1)
    zone, day = next((r.PULocationID, r.day) for r in found if r.PULocationID and r.day)
    for own in ({"zone": zone}, {"day": str(day)}, {"zone": zone, "day": str(day)}):
        kept = clustered_store.find_trips(spark, out, **own)
        assert kept.count() == counts[own.get("zone"), day if "day" in own else None] and kept.columns == trips.columns
    assert clustered_store.find_trips(spark, out, zone=-1).count() == 0
