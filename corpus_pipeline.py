"""Turns raw documents into a training mixture, stage by stage.

Every stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents. Each result is written to the shared folder
and read again, so a stage that is repeated starts from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.llm import decontamination, mixing, personal_data, quality, simhash
from ridelens.sources.tables import read_table
from ridelens.sources.workspace import scratch_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"), n=10)


def private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    return personal_data.mask(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_text),
    ("personal data", private_data),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture made from the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch_table(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
