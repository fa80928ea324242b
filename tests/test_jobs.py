"""End-to-end jobs: reports, resumable monthly reports, quarantine, extracts, fare model."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.functions import trips as trip_functions
from ridelens.operators import quality, text, trips
from ridelens.plans import demand, extracts, trip_report, word_report
from ridelens.sources import files, tables, workspace


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="ridelens-job-")


def _zones_csv(spark, folder) -> str:
    out = os.path.join(_tmp(), "zones")
    files.write_csv(tables.read_zones(spark, folder), out)
    return out


def test_trip_report_writes_nine_matching_reports(spark, odd):
    out = _tmp()
    trips_path = tables.table_path(odd, tables.TRIPS)
    zones = _zones_csv(spark, odd)
    first = {r.report: r.rows for r in trip_report.run_trip_report(spark, trips_path, zones, out).collect()}
    again = {r.report: r.rows for r in trip_report.run_trip_report(spark, trips_path, zones, out).collect()}
    assert first == again and set(first) == set(trip_report.REPORTS)
    raw = tables.read_trips(spark, odd)
    clean = quality.clean(raw)
    assert first["null_counts"] == 19 and first["cleaning_report"] == 6
    assert first["trips_by_hour"] == trips.trips_by_hour(clean).count()
    back = files.read_csv(spark, f"{out}/payment_distribution",
                          schema="payment string, trips bigint, pct double").collect()
    expected = trips.payment_distribution(clean).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, expected))
    total = sum(r.trips for r in files.read_csv(spark, f"{out}/trips_by_day", schema="d string, trips bigint").collect())
    assert total == clean.count()


def test_monthly_report_resumes_after_a_stop(spark, sf001):
    trips_path = tables.table_path(sf001, tables.TRIPS)
    zones = _zones_csv(spark, sf001)
    whole = _tmp()
    one_go = trip_report.run_monthly_trip_report(spark, trips_path, zones, whole, "2025-01", "2025-04").collect()
    resumed = _tmp()
    trip_report.run_monthly_trip_report(spark, trips_path, zones, resumed, "2025-01", "2025-02")
    assert trip_report.is_month_complete(spark, resumed, "2025-02")
    assert not trip_report.is_month_complete(spark, resumed, "2025-03")
    after = trip_report.run_monthly_trip_report(spark, trips_path, zones, resumed, "2025-01", "2025-04").collect()
    assert sorted(map(tuple, after)) == sorted(map(tuple, one_go))
    assert len(one_go) == 4 * 9
    jan = files.read_csv(spark, f"{whole}/month=2025-01/report=trips_by_hour", schema="h int, trips bigint")
    clean_jan = quality.clean(tables.read_trips(spark, sf001)).filter(
        "tpep_pickup_datetime >= '2025-01-01' and tpep_pickup_datetime < '2025-02-01'")
    assert jan.groupBy().sum("trips").first()[0] == clean_jan.count()


def test_a_stopped_monthly_report_goes_on_without_a_scan_unless_the_rules_change(spark, sf0001, monkeypatch):
    out = _tmp()
    job = (spark, tables.table_path(sf0001, tables.TRIPS), _zones_csv(spark, sf0001), out, "2025-01", "2025-01")
    scratch = os.path.join(workspace.shared_root(spark).removeprefix("file:"), "ridelens", "scratch")
    cubes = lambda: {name for name in os.listdir(scratch) if name.startswith("monthly_trip_cube")}

    def stop(*args):
        raise RuntimeError("stopped")

    def stopped_run():
        with monkeypatch.context() as m:
            m.setattr(trip_report, "_csv_lines", stop)
            with pytest.raises(RuntimeError):
                trip_report.run_monthly_trip_report(*job)

    stopped_run()
    known = cubes()
    stopped_run()
    assert cubes() == known
    monkeypatch.setattr(trip_functions, "cleaning_rules", lambda: [("fare_amount <= 20", F.col("fare_amount") > 20)])
    trip_report.run_monthly_trip_report(*job)
    assert len(cubes() - known) == 1
    by_hour = files.read_csv(spark, f"{out}/month=2025-01/report=trips_by_hour", schema="h int, trips bigint")
    dear = tables.read_trips(spark, sf0001).filter("fare_amount > 20 and date_format(tpep_pickup_datetime, 'yyyy-MM') = '2025-01'")
    assert by_hour.groupBy().sum("trips").first()[0] == dear.count() > 0


def test_empty_month_still_gets_reports(spark, sf0001):
    out = _tmp()
    rows = trip_report.run_monthly_trip_report(spark, tables.table_path(sf0001, tables.TRIPS),
                                               _zones_csv(spark, sf0001), out, "2030-01", "2030-01").collect()
    got = {r.report: r.rows for r in rows}
    assert got["null_counts"] == 19 and got["cleaning_report"] == 6 and got["trips_by_hour"] == 0
    zeros = files.read_csv(spark, f"{out}/month=2030-01/report=cleaning_report",
                           schema="step_no int, step string, rows bigint, null_rows bigint").collect()
    assert [(r.step_no, r.rows) for r in zeros] == [(k, 0) for k in range(6)]


def test_quarantine_split_loses_and_repeats_nothing(spark, odd):
    out = _tmp()
    raw = tables.read_trips(spark, odd)
    tagged = extracts.quarantine_split(spark, raw, out)
    assert tagged.count() == raw.count()
    assert extracts.clean_table(spark, out).count() == quality.clean(raw).count()
    assert extracts.quarantine_table(spark, out).filter("failed_rule is null").count() == 0
    assert extracts.quarantine_table(spark, out).count() + extracts.clean_table(spark, out).count() == raw.count()


def test_few_partitions_are_written_side_by_side(spark):
    out, before = _tmp(), spark.conf.get(files.OPEN_FILES_KEY)
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "cast(id % 2 as int) part")
    files.write_parquet(rows, out, ["part"], open_files=2)
    assert sorted(map(tuple, files.read_parquet(spark, out).collect())) == [(i, i % 2) for i in range(100)]
    assert spark.conf.get(files.OPEN_FILES_KEY) == before


def test_word_report_and_sample_extract(spark, sf001):
    out = _tmp()
    books = tables.read_books(spark, sf001)
    top = [tuple(r) for r in word_report.run_word_report(spark, books, out).collect()]
    expected = [tuple(r) for r in text.top_words(text.word_count(text.strip_boilerplate(books))).collect()]
    assert top == expected
    totals = files.read_csv(spark, f"{out}/corpus_totals", schema="d bigint, t bigint").first()
    assert totals.t == text.words(text.strip_boilerplate(books)).count()
    ext = _tmp()
    sample = extracts.sample_extract(spark, tables.read_trips(spark, sf001), tables.read_zones(spark, sf001),
                                     ext, "2025-01-01 00:00:00", "2025-02-01 00:00:00", n=300, seed=42)
    assert sample.count() == 300
    assert sample.filter("tpep_pickup_datetime < '2025-01-01' or tpep_pickup_datetime >= '2025-02-01'").count() == 0
    zones_back = files.read_csv(spark, f"{ext}/zones")
    assert zones_back.filter("Zone = 'N/A' or Borough = 'N/A' or service_zone = 'N/A'").count() == 0


def test_trip_reports_without_writing(spark, sf0001):
    raw = tables.read_trips(spark, sf0001)
    frames = trip_report.trip_reports(raw, tables.read_zones(spark, sf0001))
    assert list(frames) == list(trip_report.REPORTS)
    assert sum(r.trips for r in frames["trips_by_hour"].collect()) == quality.clean(raw).count()


def test_monthly_files_hold_the_month_reports_in_order(spark, odd):
    out = _tmp()
    trip_report.run_monthly_trip_report(spark, tables.table_path(odd, tables.TRIPS), _zones_csv(spark, odd),
                                        out, "2025-03", "2025-04")
    march = quality.clean(tables.read_trips(spark, odd)).filter(
        "tpep_pickup_datetime >= '2025-03-01' and tpep_pickup_datetime < '2025-04-01'")
    for name, expected in (("payment_distribution", trips.payment_distribution(march)),
                           ("trips_by_hour", trips.trips_by_hour(march)),
                           ("top_pickup_zones", trips.top_pickup_zones(march, tables.read_zones(spark, odd)))):
        back = files.read_csv(spark, f"{out}/month=2025-03/report={name}", schema=expected.schema).collect()
        assert [tuple(r) for r in back] == [tuple(r) for r in expected.collect()], name


def test_stopped_forced_month_is_done_again(spark, sf0001, monkeypatch):
    job = (spark, tables.table_path(sf0001, tables.TRIPS), _zones_csv(spark, sf0001), _tmp(), "2025-01", "2025-02")
    before = sorted(map(tuple, trip_report.run_monthly_trip_report(*job).collect()))
    mark = trip_report._mark

    def stop_after(months, out_dir, complete):
        mark(months, out_dir, complete)
        raise KeyboardInterrupt

    monkeypatch.setattr(trip_report, "_mark", stop_after)
    with pytest.raises(KeyboardInterrupt):
        trip_report.run_monthly_trip_report(*job, force=True)
    monkeypatch.undo()
    assert trip_report.completed_months(spark, job[3]) == set()
    assert sorted(map(tuple, trip_report.run_monthly_trip_report(*job).collect())) == before
    assert trip_report.completed_months(spark, job[3]) == {"2025-01", "2025-02"}


def test_kept_table_is_computed_once_per_key(spark):
    key = _tmp()
    kept = [workspace.kept_table(spark, spark.range(n), "kept-test", key, fresh=fresh).count()
            for n, fresh in ((3, False), (4, False), (5, True), (6, False))]
    assert kept == [3, 3, 5, 5]


def test_forecast_uses_only_the_past_and_covers_every_hour(spark, sf001):
    clean, zones, start = quality.clean(tables.read_trips(spark, sf001)), tables.read_zones(spark, sf001), "2025-12-01 00:00:00"
    rows = demand.forecast_demand(spark, clean, zones, _tmp()).collect()
    assert len({(r.PULocationID, r.hour_start) for r in rows}) == len(rows) == zones.count() * 168
    error = lambda c: sum((r[c] - r.trips) ** 2 for r in rows)
    assert error("predicted") <= 0.85 ** 2 * error("last_week")
    past = demand.forecast_demand(spark, clean.filter(f"tpep_pickup_datetime < '{start}'"), zones, _tmp()).collect()
    assert {r[:2]: round(r.predicted, 9) for r in past} == {r[:2]: round(r.predicted, 9) for r in rows}
    assert max(r.hour_start for r in rows) == datetime.datetime(2025, 12, 7, 23)
