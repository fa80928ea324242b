"""Shared Spark session, table folders and result comparison helpers."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("ridelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (1, "nan")
        return (2, float(v))
    if isinstance(v, datetime.datetime):
        return (4, v.isoformat())
    if isinstance(v, datetime.date):
        return (4, datetime.datetime(v.year, v.month, v.day).isoformat())
    return (3, str(v))


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """Compare two lists of row tuples as multisets (or in order), numbers within ``rel``."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), (ra, re_)
        for ca, ce in zip(ra, re_):
            if ca[0] == 2 and ce[0] == 2:
                assert math.isclose(ca[1], ce[1], rel_tol=rel, abs_tol=1e-6), (i, ra, re_)
            else:
                assert ca == ce, (i, ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_result(sql: str, folder: str):
    """(column names, rows) of ``sql`` over the folder's tables registered as views."""
    import duckdb
    con = duckdb.connect()
    for name in ("taxi_trips", "taxi_zones", "trip_arrivals", "book_texts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
