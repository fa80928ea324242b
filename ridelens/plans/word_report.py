"""The word report: strip the books, count words over the corpus and write the top words."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import text
from ridelens.sources import files


def run_word_report(spark: SparkSession, books: DataFrame, out_dir: str, n: int = 20) -> DataFrame:
    """Write ``out_dir/top_words`` (the ``n`` most frequent ranked words) and
    ``out_dir/corpus_totals`` (distinct and total words, stop words included) as CSV,
    replacing earlier output, and return the top words read back.

    The corpus counts are computed once and kept while both reports are written.
    """
    counts = text.word_count(text.strip_boilerplate(books)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = text.top_words(counts, n=n)
        files.write_csv(top, f"{out_dir}/top_words")
        files.write_csv(text.corpus_totals(counts), f"{out_dir}/corpus_totals")
    finally:
        counts.unpersist()
    return files.read_csv(spark, f"{out_dir}/top_words", schema=top.schema)
