"""The command line runs named queries and jobs."""

from __future__ import annotations

import tempfile

from ridelens.__main__ import main
from ridelens.sources import files


def test_query_to_folder_and_unknown_name(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ridelens-cli-") + "/report"
    assert main(["query", "cleaning_report", "--tables", sf0001, "--out", out]) == 0
    assert files.read_parquet(spark, out).count() == 6
    assert main(["query", "no_such_query", "--tables", sf0001]) == 2
    assert main(["query", "trips", "--tables", sf0001]) == 2


def test_sample_extract_command(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ridelens-cli-")
    assert main(["sample-extract", "--tables", sf0001, "--out", out, "--n", "25"]) == 0
    assert files.read_parquet(spark, f"{out}/trips").count() == 25


def test_word_report_over_a_text_file(spark):
    out = tempfile.mkdtemp(prefix="ridelens-cli-")
    with open(f"{out}/alice.txt", "w", encoding="utf-8") as book:
        book.write("Rabbit hole, rabbit!")
    assert main(["word-report", "--files", f"{out}/alice.txt", "--out", f"{out}/words"]) == 0
    assert files.read_csv(spark, f"{out}/words/corpus_totals", schema="d bigint, t bigint").first() == (2, 3)
