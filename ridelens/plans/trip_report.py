"""The trip report: profile, clean and summarise trips, written as nine CSV reports.

One cleaning of the input feeds every analysis: a single pass reduces the clean
trips to a small cube of counts and sums (see :mod:`ridelens.operators.trip_cube`),
from which the seven analyses are derived; a second pass counts NULLs and
cleaning outcomes for the profile and the cleaning report together. Both
results are bounded by their key domains and are written once to the shared
folder, so every report reads them without recomputation and they outlive
lost executors.

The monthly variant computes all requested months in the same passes, with
the month as a leading grouping key, and writes one folder per month (one
sub-folder per report) in a single job that replaces only the months it
writes. A month is finished when its completion marker exists; a rerun skips
finished months and rewrites the others, so a stopped run resumes without
redoing work and no month counts as written until all nine of its reports are.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.functions.trips import PICKUP, pickup_month
from ridelens.operators import quality
from ridelens.operators.trip_cube import reports_from_cube, trip_cube
from ridelens.sources import files
from ridelens.sources.files import CSV_ROUND_TRIP_OPTIONS
from ridelens.sources.workspace import definition, files_version, kept_table, scratch_table

# Options for formatting report rows as CSV lines the way the CSV writer does.
CSV_LINE_OPTIONS = {k: v for k, v in CSV_ROUND_TRIP_OPTIONS.items() if k != "header"}

REPORTS = (
    "null_counts", "cleaning_report", "trips_by_hour", "trips_by_day", "top_pickup_zones",
    "avg_fare_distance_by_hour", "payment_distribution", "tip_pct_by_payment", "tip_pct_by_hour",
)
COMPLETE_DIR = "_complete"
MONTH = "month"
REPORT = "report"


def profile_totals(raw: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """NULL counts and cleaning counts of the raw trips in one aggregate (one scan)."""
    names, null_aggs = quality.null_count_columns(raw, by)
    return raw.groupBy(*by).agg(*null_aggs, *quality.cleaning_count_columns()), names


def report_frames(raw: DataFrame, cube: DataFrame, zones: DataFrame, top_n: int = 10,
                  by: Sequence[str] = (), totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine reports as lazy DataFrames, each led by the ``by`` columns.

    Profiling and the cleaning report come from one aggregate over the raw
    trips (``totals``, computed here unless given); the seven analyses read the
    trip cube of the clean trips.
    """
    computed, names = profile_totals(raw, by)
    totals = computed if totals is None else totals
    frames = {
        "null_counts": quality.null_counts_from_totals(totals, names, by),
        "cleaning_report": quality.cleaning_report_from_totals(totals, by=by),
    }
    frames.update(reports_from_cube(cube, zones, top_n=top_n, by=by))
    return frames


def trip_reports(raw: DataFrame, zones: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """The nine reports of the trip report as lazy DataFrames, without writing them.

    Each frame evaluates its own pass over the trips; :func:`run_trip_report`
    computes the shared cube and totals once when all nine are needed.
    """
    return report_frames(raw, trip_cube(quality.clean(raw)), zones, top_n=top_n)


def _rows_written(spark: SparkSession, path: str, schema: StructType, report: str) -> DataFrame:
    back = files.read_csv(spark, path, schema=schema)
    return back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(report).alias("report"), "rows")


def run_trip_report(spark: SparkSession, trips_path: str, zones_csv_path: str, out_dir: str,
                    top_n: int = 10) -> DataFrame:
    """Load trips (Parquet) and zones (CSV with header), write the nine reports as CSV
    under ``out_dir/<report>`` (replacing earlier ones), and return (report, rows)
    counted by reading each written file back."""
    raw = files.read_parquet(spark, trips_path)
    zones = files.read_csv(spark, zones_csv_path)
    # The cube and the profile totals are small and bounded; writing them once
    # to the shared folder computes each once, whatever reads them afterwards,
    # and keeps them if executors are lost while the reports are written.
    cube = scratch_table(spark, trip_cube(quality.clean(raw)), "trip_cube")
    totals = scratch_table(spark, profile_totals(raw)[0], "trip_profile")
    frames = report_frames(raw, cube, zones, top_n=top_n, totals=totals)
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        list(pool.map(lambda name: files.write_csv(frames[name], f"{out_dir}/{name}"), REPORTS))
    counts = [_rows_written(spark, f"{out_dir}/{name}", frames[name].schema, name) for name in REPORTS]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def month_range(first: str, last: str) -> list[str]:
    """'YYYY-MM' labels from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    y2, m2 = map(int, last.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _month_start(label: str) -> str:
    return f"{label}-01 00:00:00"


def _next_month_start(label: str) -> str:
    y, m = map(int, label.split("-"))
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01 00:00:00"


def completed_months(spark: SparkSession, out_dir: str) -> set[str]:
    """Months whose completion marker was written (one small read of all markers)."""
    marks = files.read_parquet_if_present(spark, f"{out_dir}/{COMPLETE_DIR}", f"complete boolean, {MONTH} string")
    return {r[MONTH] for r in marks.filter("complete").distinct().collect()}


def _mark(months: DataFrame, out_dir: str, complete: bool) -> None:
    (months.select(F.lit(complete).alias("complete"), MONTH).coalesce(1)
     .write.partitionBy(MONTH).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(f"{out_dir}/{COMPLETE_DIR}"))


def is_month_complete(spark: SparkSession, out_dir: str, month: str) -> bool:
    """Whether the month's completion marker was written."""
    return month in completed_months(spark, out_dir)


def run_monthly_trip_report(spark: SparkSession, trips_path: str, zones_csv_path: str, out_dir: str,
                            first: str = "2025-01", last: str = "2025-12", top_n: int = 10,
                            force: bool = False) -> DataFrame:
    """Write the nine reports of every month from ``first`` to ``last`` as CSV files
    ``out_dir/month=YYYY-MM/report=<name>/`` and return (month, report, rows) read back.

    A trip belongs to the month whose half-open range holds its pickup; trips
    outside the requested months are ignored. Finished months are skipped
    unless ``force``; a month with no trips still gets its reports.
    """
    months = month_range(first, last)
    done = set() if force else completed_months(spark, out_dir)
    pending = [m for m in months if m not in done]
    if pending:
        _write_months(spark, trips_path, zones_csv_path, out_dir, pending, top_n, force)
    return _monthly_rows(spark, out_dir, months)


def _csv_lines(report: DataFrame, name: str, months: DataFrame) -> DataFrame:
    """(month, report, position, line): a header line per month, then the report's
    rows as CSV lines in the report's order."""
    cols = [c for c in report.columns if c != MONTH]
    header = months.select(MONTH, F.lit(name).alias(REPORT), F.lit(-1).cast("bigint").alias("_pos"),
                           F.lit(",".join(cols)).alias("value"))
    line = F.to_csv(F.struct(*[F.col(c) for c in cols]), CSV_LINE_OPTIONS)
    body = report.select(MONTH, F.lit(name).alias(REPORT), F.monotonically_increasing_id().alias("_pos"),
                         line.alias("value"))
    return header.unionByName(body)


def _write_months(spark: SparkSession, trips_path: str, zones_csv_path: str, out_dir: str,
                  pending: list[str], top_n: int, fresh: bool) -> None:
    start, end = _month_start(min(pending)), _next_month_start(max(pending))
    raw_all = files.read_parquet(spark, trips_path)
    ts = F.col(PICKUP)
    in_range = (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    raw = (raw_all.filter(in_range).withColumn(MONTH, pickup_month())
           .filter(F.col(MONTH).isin(pending)))
    zones = files.read_csv(spark, zones_csv_path)
    # Small, bounded intermediate results are written once to the shared folder
    # (see run_trip_report); a run that was stopped after that reads them again.
    keys = (files_version(spark, trips_path), trips_path, out_dir, *pending)
    cube = trip_cube(quality.clean(raw), by=[MONTH])
    cube = kept_table(spark, cube, "monthly_trip_cube", *keys, definition(cube), fresh=fresh)
    month_df = spark.createDataFrame([(m,) for m in pending], f"{MONTH} string")
    # At most one totals row per month; months without trips get zero counts.
    per_month, _ = profile_totals(raw, [MONTH])
    totals = month_df.join(F.broadcast(per_month), MONTH, "left").na.fill(0)
    totals = kept_table(spark, totals, "monthly_trip_profile", *keys, definition(totals), fresh=fresh)
    frames = report_frames(raw, cube, zones, top_n=top_n, by=[MONTH], totals=totals)
    lines = None
    for name in REPORTS:
        part = _csv_lines(frames[name], name, month_df)
        lines = part if lines is None else lines.unionByName(part)
    # Until all their reports are replaced, the months count as unfinished.
    _mark(month_df, out_dir, complete=False)
    # One job writes every report of every pending month: each (month, report)
    # lands in one task as one file, header first, and only the months
    # written are replaced. The job commits all of them together.
    files_out = len(pending) * len(REPORTS)
    (lines.repartition(files_out, MONTH, REPORT).sortWithinPartitions(MONTH, REPORT, "_pos").drop("_pos")
     .write.partitionBy(MONTH, REPORT).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .text(out_dir))
    _mark(month_df, out_dir, complete=True)


def _monthly_rows(spark: SparkSession, out_dir: str, months: list[str]) -> DataFrame:
    """(month, report, rows) of every written report, 0 for an empty one."""
    grid = spark.createDataFrame([(m, r) for m in months for r in REPORTS], "month string, report string")
    back = (spark.read.options(header="true", multiLine="true", escape='"')
            .csv(f"{out_dir}/{MONTH}=*/{REPORT}=*")
            .select(F.col("_metadata.file_path").alias("path")))
    found = (back.select(F.regexp_extract("path", rf"/{MONTH}=([^/]+)/", 1).alias("month"),
                         F.regexp_extract("path", rf"/{REPORT}=([^/]+)/", 1).alias("report"))
             .groupBy("month", "report").agg(F.count(F.lit(1)).alias("rows")))
    return (grid.join(found, ["month", "report"], "left")
            .select("month", "report", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
