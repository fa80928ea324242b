"""Readers, writers and schema validation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.sources import files, schema, tables
from ridelens.sources.lookup import normalize_missing


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="ridelens-test-")


def test_csv_round_trip_keeps_blanks_quotes_and_nulls(spark):
    rows = [(1, " lead", "trail ", 'say "hi"'), (2, None, "N/A", "a,b"), (3, "x", "multi\nline", "")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    out = os.path.join(_tmp(), "r")
    files.write_csv(df, out)
    files.write_csv(df, out)  # a second write replaces the first
    back = files.read_csv(spark, out, schema=df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back[:2]] == [(1, " lead", "trail ", 'say "hi"'), (2, None, "N/A", "a,b")]
    inferred = files.read_csv(spark, out)
    assert dict(inferred.dtypes)["id"] == "int"


def test_parquet_round_trip_keeps_repeats_and_wall_clock(spark):
    ts = dt.datetime(2025, 3, 9, 2, 30)  # a wall-clock time that does not exist in some zones
    df = spark.createDataFrame([(ts, 1), (ts, 1), (None, None)], "t timestamp_ntz, v int")
    out = os.path.join(_tmp(), "p")
    files.write_parquet(df, out)
    back = files.read_parquet(spark, out)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_text_files_one_row_each_without_bom(spark):
    folder = _tmp()
    texts = {7: "﻿first\r\nline\x0cpage end\n", 12: "no mark\r", 30: ""}
    for k, v in texts.items():
        with open(os.path.join(folder, f"{k}.txt"), "wb") as fh:
            fh.write(v.encode("utf-8"))
    got = {r.book_id: r.text for r in files.read_text_files(spark, folder).collect()}
    # Zero-byte files are skipped by Spark's file scan.
    assert got == {7: texts[7][1:], 12: texts[12]}


def test_validate_coerces_and_names_missing_columns(spark, sf0001):
    trips = tables.read_trips(spark, sf0001)
    odd_types = trips.withColumn("VendorID", F.col("VendorID").cast("double")) \
        .withColumn("payment_type", F.lit(1.5)).withColumn("extra_col", F.lit(1))
    out = schema.validate_trips(odd_types)
    assert out.schema == schema.VALIDATED_TRIP_SCHEMA
    assert out.filter(F.col("payment_type").isNotNull()).count() == 0
    assert out.filter(F.col("VendorID").isNull()).count() == trips.filter(F.col("VendorID").isNull()).count()
    with pytest.raises(schema.TripSchemaError, match="RatecodeID"):
        schema.validate_trips(trips.drop("RatecodeID"))


def test_normalize_missing_markers(spark):
    df = spark.createDataFrame([(1, "N/A", "", "Unknown"), (2, "n/a ", "NaN", None)], "id int, a string, b string, c string")
    got = [tuple(r) for r in normalize_missing(df).orderBy("id").collect()]
    assert got == [(1, None, None, "Unknown"), (2, "n/a ", None, None)]


def test_validate_zoned_times_and_float_codes(spark):
    names = schema.TRIP_COLUMNS
    row = {c: None for c in names}
    row.update({"VendorID": 2.0, "passenger_count": 1.5, "PULocationID": 1e30, "payment_type": 1.0,
                "tpep_pickup_datetime": dt.datetime(2025, 7, 1, 8, 30), "tpep_dropoff_datetime": None,
                "fare_amount": 12.5})
    types = {c: "double" for c in names}
    types.update({"tpep_pickup_datetime": "timestamp", "tpep_dropoff_datetime": "timestamp",
                  "store_and_fwd_flag": "string"})
    df = spark.createDataFrame([tuple(row[c] for c in names)], ", ".join(f"{c} {types[c]}" for c in names))
    got = schema.validate_trips(df).first()
    assert (got.VendorID, got.passenger_count, got.PULocationID, got.payment_type) == (2, None, None, 1)
    # A zoned instant keeps the wall-clock reading it shows in the session.
    assert got.tpep_pickup_datetime == dt.datetime(2025, 7, 1, 8, 30)
    assert got.fare_amount == 12.5 and got.tpep_dropoff_datetime is None
