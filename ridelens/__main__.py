"""Command line: run a named query or one of the report jobs.

Examples::

    python -m ridelens query trips_by_hour --tables /data/tables --out /out/by_hour
    python -m ridelens trip-report --trips /data/taxi_trips.parquet --zones /data/zones.csv --out /out/report
    python -m ridelens monthly-report --trips ... --zones ... --out ... --first 2025-01 --last 2025-12
    python -m ridelens word-report --files /data/books --out /out/words
    python -m ridelens sample-extract --tables /data/tables --out /out/sample --n 1000 --seed 42

Queries print their first rows unless ``--out`` is given, in which case the
whole result is written as Parquet (or CSV with ``--csv``).
"""

from __future__ import annotations

import argparse
import sys
from inspect import isfunction

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ridelens", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query over a folder of tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding taxi_trips/taxi_zones/book_texts .parquet")
    q.add_argument("--out", help="write the result here instead of printing it")
    q.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    q.add_argument("--rows", type=int, default=50, help="rows to print")

    for name in ("trip-report", "monthly-report"):
        r = sub.add_parser(name, help=f"write the {name.replace('-', ' ')} as CSV files")
        r.add_argument("--trips", required=True, help="trip Parquet file or folder")
        r.add_argument("--zones", required=True, help="zone lookup CSV with a header")
        r.add_argument("--out", required=True)
        r.add_argument("--top", type=int, default=10)
        if name == "monthly-report":
            r.add_argument("--first", default="2025-01")
            r.add_argument("--last", default="2025-12")
            r.add_argument("--force", action="store_true", help="rewrite months already finished")

    w = sub.add_parser("word-report", help="write the top words and corpus totals as CSV")
    books = w.add_mutually_exclusive_group(required=True)
    books.add_argument("--tables", help="folder holding book_texts.parquet")
    books.add_argument("--files", help="text file or folder of text files, one per book")
    w.add_argument("--out", required=True)
    w.add_argument("--n", type=int, default=20)

    s = sub.add_parser("sample-extract", help="write a seeded sample of one period and a cleaned lookup")
    s.add_argument("--tables", required=True)
    s.add_argument("--zones", help="zone lookup CSV with a header, instead of the one in the tables")
    s.add_argument("--out", required=True)
    s.add_argument("--start", default="2025-01-01 00:00:00")
    s.add_argument("--end", default="2025-02-01 00:00:00")
    s.add_argument("--n", type=int, default=1000)
    s.add_argument("--seed", type=int, default=42)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ridelens {args.command}").getOrCreate()
    from ridelens.plans import catalog
    from ridelens.sources import files, tables

    if args.command == "query":
        fn = getattr(catalog, args.name, None)
        if not isfunction(fn) or fn.__module__ != catalog.__name__ or args.name.startswith("_"):
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        df = fn(spark, args.tables)
        if args.out:
            if args.csv:
                files.write_csv(df, args.out, single_file=False)
            else:
                files.write_parquet(df, args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "trip-report":
        from ridelens.plans.trip_report import run_trip_report
        run_trip_report(spark, args.trips, args.zones, args.out, top_n=args.top).show(truncate=False)
    elif args.command == "monthly-report":
        from ridelens.plans.trip_report import run_monthly_trip_report
        run_monthly_trip_report(spark, args.trips, args.zones, args.out, args.first, args.last,
                                top_n=args.top, force=args.force).show(200, truncate=False)
    elif args.command == "word-report":
        from ridelens.plans.word_report import run_word_report
        books = files.read_text_files(spark, args.files) if args.files else tables.read_books(spark, args.tables)
        run_word_report(spark, books, args.out, n=args.n).show(truncate=False)
    elif args.command == "sample-extract":
        from ridelens.plans.extracts import sample_extract
        zones = files.read_csv(spark, args.zones) if args.zones else tables.read_zones(spark, args.tables)
        sample = sample_extract(spark, tables.read_trips(spark, args.tables), zones, args.out, args.start, args.end, n=args.n, seed=args.seed)
        print(f"{sample.count()} rows written to {args.out}/trips")
    return 0


if __name__ == "__main__":
    sys.exit(main())
