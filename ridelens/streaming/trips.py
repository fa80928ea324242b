"""Running trip reports over trip files arriving in a folder.

Each ``start_*`` function starts a Structured Streaming query over Parquet trip
files and returns the query; a matching ``*_result`` function reads the current
result. Results after a restart equal those of one uninterrupted run (see
:mod:`ridelens.streaming.running`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelens.functions.numeric import percent
from ridelens.functions.trips import (
    PICKUP,
    all_rules_pass,
    payment_label,
    pickup_hour,
    utc_as_wall_clock,
    wall_clock_as_utc,
)
from ridelens.operators import quality
from ridelens.operators.sampling import period_filter
from ridelens.sources.files import read_parquet_if_present
from ridelens.sources.schema import TRIP_FILE_SCHEMA
from ridelens.streaming.running import (
    BATCH_ID,
    Counts,
    current_counts,
    record_counts,
    start_batches,
    start_counting,
)

BY_HOUR = Counts("pickup_hour int", "trips bigint")
BY_PAYMENT = Counts("payment string", "trips bigint")
BY_ZONE_WINDOW = Counts("PULocationID int, window_start timestamp_ntz", "trips bigint")
CLEANING = Counts("step_no int, step string", "rows bigint, null_rows bigint")


def trip_file_stream(spark: SparkSession, source_dir: str, schema: StructType = TRIP_FILE_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records from Parquet files as they land in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _clean_trips_by(*keys: F.Column):
    return lambda batch: batch.filter(all_rules_pass()).groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))


# Clean trips per pickup hour ------------------------------------------------

def start_trips_by_hour(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    count = _clean_trips_by(pickup_hour().alias("pickup_hour"))
    return start_counting(stream, count, BY_HOUR, out_dir, checkpoint_dir, available_now)


def trips_by_hour_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir, BY_HOUR).orderBy("pickup_hour")


# Payment mix ----------------------------------------------------------------

def start_payment_distribution(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    count = _clean_trips_by(payment_label().alias("payment"))
    return start_counting(stream, count, BY_PAYMENT, out_dir, checkpoint_dir, available_now)


def payment_distribution_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current trips per label with each label's share (2 decimals), largest first."""
    current = current_counts(spark, out_dir, BY_PAYMENT)
    total = F.sum("trips").over(Window.partitionBy())
    return (current.select("payment", "trips", percent(F.col("trips"), total).alias("pct"))
            .orderBy(F.desc("trips"), "payment"))


# Pickups per zone and event-time hour ---------------------------------------

def start_zone_window_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             period_start: str = "2025-01-01 00:00:00", period_end: str = "2026-01-01 00:00:00",
                             available_now: bool = True) -> StreamingQuery:
    """Clean pickups in the period per zone and one-hour window of pickup time.

    A record counts in its own window however late it arrives.
    """
    window = F.window(wall_clock_as_utc(PICKUP), "1 hour")
    count = _clean_trips_by("PULocationID", window.alias("w"))

    def count_batch(batch: DataFrame) -> DataFrame:
        return count(period_filter(batch, period_start, period_end)).select(
            "PULocationID", utc_as_wall_clock(F.col("w.start")).alias("window_start"), "trips")
    return start_counting(stream, count_batch, BY_ZONE_WINDOW, out_dir, checkpoint_dir, available_now)


def zone_window_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir, BY_ZONE_WINDOW)


# Continuous cleaning --------------------------------------------------------

def cleaning_batch_sink(out_dir: str):
    """foreachBatch function: split a batch into clean and quarantined rows and
    record the batch's cleaning report, each under ``batch_id=<n>`` (replayable)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = quality.tag_failed_rule(batch).persist()
        try:
            part = f"{BATCH_ID}={batch_id}"
            (tagged.filter(F.col("failed_rule").isNull()).drop("failed_rule", "failed_on_null")
             .write.mode("overwrite").parquet(f"{out_dir}/clean/{part}"))
            (tagged.filter(F.col("failed_rule").isNotNull())
             .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}"))
            record_counts(quality.cleaning_report(tagged), batch_id, f"{out_dir}/report", CLEANING)
        finally:
            tagged.unpersist()
    return sink


def start_cleaning(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Clean arriving trips continuously: clean rows go to ``out_dir/clean``, failed
    rows with their rule to ``out_dir/quarantine``, and each batch's report to
    ``out_dir/report``; every row lands exactly once even across restarts."""
    return start_batches(stream, cleaning_batch_sink(out_dir), checkpoint_dir, available_now)


def cleaning_report_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running cleaning report: per-batch reports summed step by step."""
    # The report of no rows (six steps of zeros) keeps all steps present before the first batch.
    zeros = quality.cleaning_report(spark.createDataFrame([], TRIP_FILE_SCHEMA))
    return CLEANING.add_up(current_counts(spark, f"{out_dir}/report", CLEANING).unionByName(zeros)).orderBy("step_no")


def _rows(spark: SparkSession, path: str, more: str = "") -> DataFrame:
    schema = StructType([*TRIP_FILE_SCHEMA, *StructType.fromDDL(f"{more}{BATCH_ID} bigint")])
    return read_parquet_if_present(spark, path, schema).drop(BATCH_ID)


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _rows(spark, f"{out_dir}/clean")


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _rows(spark, f"{out_dir}/quarantine", "failed_rule int, failed_on_null boolean, ")
