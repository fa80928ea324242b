"""Named queries over a folder of tables.

Each function takes a SparkSession and the folder holding ``taxi_trips.parquet``,
``taxi_zones.parquet`` and ``book_texts.parquet``, and returns a lazy DataFrame.
Queries that write files put them under the shared checkpoint folder
(see :mod:`ridelens.sources.workspace`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import arrivals, change, overlap, quality, sampling, text, trips, waiting
from ridelens.sources import files, schema, tables
from ridelens.sources.lookup import normalize_missing
from ridelens.sources.workspace import job_dir

# Default analysis period of the trip tables (naive wall-clock bounds).
YEAR_START = "2025-01-01 00:00:00"
YEAR_END = "2026-01-01 00:00:00"
SAMPLE_START = "2025-01-01 00:00:00"
SAMPLE_END = "2025-02-01 00:00:00"
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return quality.clean(tables.read_trips(spark, folder))


def _stripped(spark: SparkSession, folder: str) -> DataFrame:
    return text.strip_boilerplate(tables.read_books(spark, folder))


# Sources and sinks ----------------------------------------------------------

def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    return files.read_parquet(spark, tables.table_path(folder, tables.TRIPS))


def write_trips_parquet(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "trips_parquet", folder)
    files.write_parquet(tables.read_trips(spark, folder), out)
    return files.read_parquet(spark, out)


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    report = trips.trips_by_hour(_clean(spark, folder))
    out = job_dir(spark, "trips_by_hour_csv", folder)
    files.write_csv(report, out)
    return files.read_csv(spark, out, schema="pickup_hour int, trips bigint")


def validate_trip_schema(spark: SparkSession, folder: str) -> DataFrame:
    return schema.validate_trips(tables.read_trips(spark, folder))


def normalize_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_missing(tables.read_zones(spark, folder))


# Profiling and cleaning -----------------------------------------------------

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_profile(tables.read_trips(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(tables.read_trips(spark, folder))


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_report(tables.read_trips(spark, folder))


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_summary(tables.read_trips(spark, folder))


def duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(tables.read_trips(spark, folder))


def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.extracts import write_deduplicated
    return write_deduplicated(spark, tables.read_trips(spark, folder), job_dir(spark, "dedup_trips", folder))


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_period_by_month(tables.read_trips(spark, folder), YEAR_START, YEAR_END)


def unmatched_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.operators.zones import unnamed_zone_ids
    return unnamed_zone_ids(tables.read_trips(spark, folder), tables.read_zones(spark, folder))


# Row-level features ---------------------------------------------------------

def time_features(spark: SparkSession, folder: str) -> DataFrame:
    return trips.with_time_features(tables.read_trips(spark, folder))


def payment_label(spark: SparkSession, folder: str) -> DataFrame:
    return trips.with_payment_label(tables.read_trips(spark, folder))


def tip_pct(spark: SparkSession, folder: str) -> DataFrame:
    return trips.with_tip_pct(tables.read_trips(spark, folder))


def period_filter(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.period_filter(tables.read_trips(spark, folder), SAMPLE_START, SAMPLE_END)


def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.seeded_sample(tables.read_trips(spark, folder), SAMPLE_SIZE, SAMPLE_SEED)


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return trips.zone_lookup(_clean(spark, folder), tables.read_zones(spark, folder))


# Trip analyses --------------------------------------------------------------

def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trips_by_hour(_clean(spark, folder))


def trips_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trips_by_day(_clean(spark, folder))


def avg_fare_distance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.avg_fare_distance_by_hour(_clean(spark, folder))


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return trips.payment_distribution(_clean(spark, folder))


def tip_pct_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return trips.tip_pct_by_payment(_clean(spark, folder))


def tip_pct_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.tip_pct_by_hour(_clean(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return trips.top_pickup_zones(_clean(spark, folder), tables.read_zones(spark, folder), n=10)


def top_dropoff_zones(spark: SparkSession, folder: str) -> DataFrame:
    return trips.top_dropoff_zones(_clean(spark, folder), tables.read_zones(spark, folder), n=10)


def monthly_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trips.monthly_trip_summary(tables.read_trips(spark, folder))


def daily_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trips.daily_trip_counts(_clean(spark, folder))


def trips_by_day_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trips_by_day_hour(_clean(spark, folder))


def trips_by_zone_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trips_by_zone_hour(_clean(spark, folder))


def busiest_hour_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return trips.busiest_hour_per_zone(_clean(spark, folder))


def dropoff_zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    return trips.dropoff_zone_flows(_clean(spark, folder))


def top_od_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return trips.top_od_pairs(_clean(spark, folder), tables.read_zones(spark, folder), n=20)


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    return trips.borough_flows(_clean(spark, folder), tables.read_zones(spark, folder))


def top_zones_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trips.top_zones_by_month(_clean(spark, folder), tables.read_zones(spark, folder), n=10)


def zone_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trips.zone_profile(_clean(spark, folder), tables.read_zones(spark, folder))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trips.payment_mix_by_month(_clean(spark, folder))


def trip_duration_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_duration_by_hour(_clean(spark, folder))


def revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return trips.revenue_by_borough(_clean(spark, folder), tables.read_zones(spark, folder))


def fare_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.fare_quantiles_by_hour(_clean(spark, folder))


# Text -----------------------------------------------------------------------

def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    return _stripped(spark, folder)


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.split_lines(_stripped(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(_stripped(spark, folder))


def drop_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.drop_stop_words(text.tokenize(_stripped(spark, folder)))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(_stripped(spark, folder))


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    return text.corpus_totals(text.word_count(_stripped(spark, folder)))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words(text.word_count(_stripped(spark, folder)), n=20)


def word_count_by_book(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count_by_book(_stripped(spark, folder))


def top_words_by_book(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words_by_book(text.word_count_by_book(_stripped(spark, folder)), n=10)


def distinctive_words_by_book(spark: SparkSession, folder: str) -> DataFrame:
    return text.distinctive_words_by_book(text.word_count_by_book(_stripped(spark, folder)), n=10)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trips.late_arrival_profile(tables.read_table(spark, folder, "trip_arrivals"))


def book_totals(spark: SparkSession, folder: str) -> DataFrame:
    return text.book_totals(_stripped(spark, folder))


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_document_frequency(text.word_count_by_book(_stripped(spark, folder)))


def book_marker_audit(spark: SparkSession, folder: str) -> DataFrame:
    return text.book_marker_audit(tables.read_books(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.approx_corpus_totals(_stripped(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.operators.heavy_hitters import approx_top_words as top
    return top(_stripped(spark, folder), n=20)


# Jobs -----------------------------------------------------------------------

def quarantine_invalid_trips(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.extracts import quarantine_split
    return quarantine_split(spark, tables.read_trips(spark, folder), job_dir(spark, "quarantine", folder))


def word_report(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.word_report import run_word_report
    return run_word_report(spark, tables.read_books(spark, folder), job_dir(spark, "word_report", folder))


def sample_extract(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.extracts import sample_extract as extract
    return extract(spark, tables.read_trips(spark, folder), tables.read_zones(spark, folder),
                   job_dir(spark, "sample_extract", folder), SAMPLE_START, SAMPLE_END,
                   SAMPLE_SIZE, SAMPLE_SEED)


def fare_prediction(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.fare_model import train_and_score
    out = job_dir(spark, "fare_prediction", folder)
    return train_and_score(spark, _clean(spark, folder), f"{out}/model", f"{out}/test_predictions",
                           YEAR_START, "2025-11-01 00:00:00", YEAR_END)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.demand import forecast_demand
    return forecast_demand(spark, _clean(spark, folder), tables.read_zones(spark, folder), job_dir(spark, "demand_forecast", folder))


def book_search_index(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.book_index import write_index
    return write_index(spark, text.tokenize(_stripped(spark, folder)), job_dir(spark, "book_search_index", folder))


# Further analyses -----------------------------------------------------------

def trip_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_speed_by_hour(_clean(spark, folder))


def airport_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trips.airport_trip_summary(_clean(spark, folder), tables.read_zones(spark, folder))


def refund_reversals(spark: SparkSession, folder: str) -> DataFrame:
    return trips.refund_reversals(tables.read_trips(spark, folder))


def fare_per_mile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return trips.fare_per_mile_outliers(_clean(spark, folder))


def peak_trips_underway(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.peak_trips_underway(quality.deduplicate(_clean(spark, folder)))


def shareable_trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.shareable_trips_by_hour(quality.deduplicate(_clean(spark, folder)), minutes=5)


def taxi_shortage_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return waiting.taxi_shortage(quality.deduplicate(_clean(spark, folder)), minutes=30)


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.month_completeness(tables.read_table(spark, folder, "trip_arrivals"), YEAR_START[:10], YEAR_END[:10])


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return change.demand_shifts(_clean(spark, folder), "2025-01-01", "2025-12-31")


def monthly_feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    return change.monthly_feed_drift(tables.read_trips(spark, folder))


def book_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return text.phrases(_stripped(spark, folder))


def clustered_trip_store(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.clustered_store import look_ups, write_clustered
    out = job_dir(spark, "clustered_trip_store", folder)
    write_clustered(tables.read_trips(spark, folder), out)
    return look_ups(spark, out)


def trip_sketch_store(spark: SparkSession, folder: str) -> DataFrame:
    from ridelens.plans.sketch_store import recent_periods, write_summaries
    out = job_dir(spark, "trip_sketch_store", folder)
    write_summaries(_clean(spark, folder), out, replace_all=True)
    return recent_periods(spark, out, days=28)
