"""Access to a folder of Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "taxi_trips"
ZONES = "taxi_zones"
BOOKS = "book_texts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its stored schema; filters and projections applied later
    are pushed into this scan by the optimizer."""
    return spark.read.parquet(table_path(folder, name))


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIPS)


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZONES)


def read_books(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BOOKS)
