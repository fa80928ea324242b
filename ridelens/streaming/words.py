"""Running corpus word counts over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions import text as T
from ridelens.operators.text import word_count
from ridelens.streaming.running import Counts, current_counts, start_counting

BY_WORD = Counts("word string", "count bigint")


def text_file_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """One row per arriving file with its whole UTF-8 content (``text``).

    A batch has a fixed cost, so many small files are better limited by bytes than
    by number; give at most one of the two limits.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.text(source_dir, wholetext=True).select(F.col("value").alias("text"))


def start_word_count(files: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Count tokens of the stripped texts (mark removed) per word, stop words included."""
    stripped = files.select(T.strip_boilerplate(T.drop_bom("text")).alias("text"))
    return start_counting(stripped, word_count, BY_WORD, out_dir, checkpoint_dir, available_now)


def word_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir, BY_WORD)
