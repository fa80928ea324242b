"""Streaming reports survive a restart: no row lost or counted twice."""

from __future__ import annotations

import datetime
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.operators import quality, trips
from ridelens.sources import tables
from ridelens.sources.schema import TRIP_FILE_SCHEMA
from ridelens.streaming import running, trip_store
from ridelens.streaming import trips as st
from ridelens.streaming import words


def test_restart_counts_every_row_once(spark, sf0001):
    run = tempfile.mkdtemp(prefix="ridelens-stream-")
    source, out, ckpt, clean_out = f"{run}/in", f"{run}/out", f"{run}/ckpt", f"{run}/clean"
    raw = tables.read_trips(spark, sf0001)
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.mode("append").parquet(source)
    st.start_trips_by_hour(st.trip_file_stream(spark, source, max_files_per_trigger=1), out, ckpt).awaitTermination()
    st.start_cleaning(st.trip_file_stream(spark, source), clean_out, f"{run}/ckpt2").awaitTermination()
    # A second run with no new files must change nothing.
    st.start_trips_by_hour(st.trip_file_stream(spark, source), out, ckpt).awaitTermination()
    halves[1].write.mode("append").parquet(source)
    st.start_trips_by_hour(st.trip_file_stream(spark, source), out, ckpt).awaitTermination()
    st.start_cleaning(st.trip_file_stream(spark, source), clean_out, f"{run}/ckpt2").awaitTermination()
    got = [tuple(r) for r in st.trips_by_hour_result(spark, out).collect()]
    expected = [tuple(r) for r in trips.trips_by_hour(quality.clean(raw)).collect()]
    assert got == expected
    report = [tuple(r) for r in st.cleaning_report_result(spark, clean_out).collect()]
    assert report == [tuple(r) for r in quality.cleaning_report(raw).collect()]
    assert st.clean_rows(spark, clean_out).count() == quality.clean(raw).count()
    assert st.quarantined_rows(spark, clean_out).count() == raw.count() - quality.clean(raw).count()


def test_cleaning_report_before_any_batch(spark):
    run = tempfile.mkdtemp(prefix="ridelens-stream-")
    rows = [(r.step_no, r.rows, r.null_rows) for r in st.cleaning_report_result(spark, f"{run}/none").collect()]
    assert rows == [(k, 0, 0) for k in range(6)]


def _trips(spark, rows):
    """Made-up trips (pickup, zone, fare); the other columns are plain."""
    made = {"VendorID": 1, "passenger_count": 1, "trip_distance": 2.0, "RatecodeID": 1, "payment_type": 1}
    out = [tuple({**made, "tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + datetime.timedelta(minutes=9),
                  "PULocationID": zone, "fare_amount": fare}.get(f.name) for f in TRIP_FILE_SCHEMA) for at, zone, fare in rows]
    return spark.createDataFrame(out, TRIP_FILE_SCHEMA)


def test_written_sums_change_no_result(spark):
    counts = running.Counts("k string", "n bigint")
    plain, summed = tempfile.mkdtemp(), tempfile.mkdtemp()
    for batch in [0, 1, 2, 3, 3, 4]:  # batch 3 is repeated, as after a failure
        rows = spark.createDataFrame([("a", batch), (None, 1)], "k string, n bigint")
        running.record_counts(rows, batch, plain, counts, sum_every=100)
        running.record_counts(rows, batch, summed, counts, sum_every=2)
    for out in (plain, summed):
        assert {tuple(r) for r in running.current_counts(spark, out, counts).collect()} == {("a", 10), (None, 5)}


def test_unreadable_results_are_errors(spark):
    counts, out = running.Counts("k string", "n bigint"), tempfile.mkdtemp()
    assert running.current_counts(spark, out, counts).count() == 0
    spark.createDataFrame([("a", "many")], "k string, n string").write.parquet(f"{out}/batches/batch_id=0")
    with pytest.raises(Exception):
        running.current_counts(spark, out, counts).collect()


def test_late_records_count_in_their_window(spark):
    run = tempfile.mkdtemp()
    day = datetime.datetime(2025, 6, 30, 12, 30)
    for late in (0, 29, 150):
        _trips(spark, [(day - datetime.timedelta(days=late), 7, 10.0)] * 2).write.mode("append").parquet(f"{run}/in")
        st.start_zone_window_counts(st.trip_file_stream(spark, f"{run}/in"), f"{run}/out", f"{run}/ckpt").awaitTermination()
    got = {r.window_start: r.trips for r in st.zone_window_counts_result(spark, f"{run}/out").collect()}
    assert got == {day.replace(minute=0) - datetime.timedelta(days=late): 2 for late in (0, 29, 150)}


def test_store_adds_each_record_once(spark):
    store = tempfile.mkdtemp()
    may, june = datetime.datetime(2025, 5, 3), datetime.datetime(2025, 6, 3)
    load = trip_store.load_batch(store)
    load(_trips(spark, [(may, 1, 5.0), (may, 1, 5.0), (june, 1, -5.0)]), 0)
    # A record sent again, a late one, and one that differs only by a missing fare.
    second = _trips(spark, [(may, 1, 5.0), (may, 2, 5.0), (june, 1, None)])
    load(second, 1)
    load(second, 1)  # repeated, as after a failure
    expected = {("2025-05", 4, 2, 0, 2), ("2025-06", 2, 0, 2, 0)}
    assert {tuple(r) for r in trip_store.store_summary(spark, store).collect()} == expected
    # What a stopped batch left behind without its note is not read.
    spark.read.parquet(f"{store}/records/batch_id=1").write.partitionBy("status", "month").parquet(f"{store}/records/batch_id=2")
    assert {tuple(r) for r in trip_store.store_summary(spark, store).collect()} == expected
    assert trip_store.stored_trips(spark, store).filter(F.col("month") == "2025-05").count() == 2


def test_small_text_files_share_a_batch(spark):
    run = pathlib.Path(tempfile.mkdtemp())
    (run / "in").mkdir()
    for i in range(6):
        (run / "in" / f"{i}.txt").write_text("one two two")  # 11 bytes
    files = words.text_file_stream(spark, f"{run}/in", max_bytes_per_trigger=33)
    words.start_word_count(files, f"{run}/out", f"{run}/ckpt").awaitTermination()
    assert {tuple(r) for r in words.word_count_result(spark, f"{run}/out").collect()} == {("one", 6), ("two", 12)}
    assert len(list((run / "out" / "batches").glob("batch_id=*"))) == 2
