"""Jobs that write tables: the sample extract, the quarantine split and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import quality, sampling
from ridelens.sources import files
from ridelens.sources.lookup import normalize_missing

CLEAN_STATUS = "clean"
QUARANTINE_STATUS = "quarantine"


def sample_extract(spark: SparkSession, trips: DataFrame, zones: DataFrame, out_dir: str,
                   start: str, end: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Write a repeatable exact-size sample of the trips picked up in [start, end) as
    Parquet (``out_dir/trips``) and the zone lookup, missing-value markers turned into
    empty fields, as CSV (``out_dir/zones``); return the sample read back.
    """
    candidates = sampling.period_filter(trips, start, end)
    sample = sampling.seeded_sample(candidates, n, seed)
    files.write_parquet(sample.coalesce(1), f"{out_dir}/trips")
    files.write_csv(normalize_missing(zones), f"{out_dir}/zones")
    return files.read_parquet(spark, f"{out_dir}/trips")


def quarantine_split(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Split trips in one pass into a clean table and a quarantine table.

    Every row is tagged with the first rule it fails and written once, under
    ``out_dir/status=clean`` or ``out_dir/status=quarantine``, by a single write
    job (so a failed attempt leaves no half of the split behind). Returns all
    rows read back with ``failed_rule`` and ``failed_on_null``.
    """
    tagged = quality.tag_failed_rule(trips)
    status = F.when(F.col("failed_rule").isNull(), F.lit(CLEAN_STATUS)).otherwise(F.lit(QUARANTINE_STATUS))
    files.write_parquet(tagged.withColumn("status", status), out_dir, partition_by=["status"], open_files=2)
    return files.read_parquet(spark, out_dir).select(*tagged.columns)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean rows written by :func:`quarantine_split`."""
    return files.read_parquet(spark, f"{out_dir}/status={CLEAN_STATUS}").drop("failed_rule", "failed_on_null")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The failed rows written by :func:`quarantine_split`, with their rule."""
    return files.read_parquet(spark, f"{out_dir}/status={QUARANTINE_STATUS}")


def write_deduplicated(spark: SparkSession, trips: DataFrame, out_path: str) -> DataFrame:
    """Write each distinct trip record once, replacing earlier output; rerunning gives
    the same table. Returns the written table."""
    files.write_parquet(quality.deduplicate(trips), out_path)
    return files.read_parquet(spark, out_path)
