"""File sources and sinks: Parquet, CSV and folders of text files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.functions.text import drop_bom

# CSV options that make a written file read back unchanged: quotes are escaped
# by doubling, and blanks at either end of a value are kept.
CSV_ROUND_TRIP_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files or a folder of them with their stored schema."""
    return spark.read.parquet(path)


def read_parquet_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet files of a known schema; no rows if nothing was written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, open_files: int = 0) -> None:
    """Write all rows as Parquet, replacing any earlier output at ``path``.

    Each task sorts its rows by partition before it writes them, which takes memory
    for all of them. With few partitions, let ``open_files`` be their number: a task
    then writes up to that many files side by side and sorts nothing.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not open_files:
        writer.parquet(path)
        return
    settings = df.sparkSession.conf
    before = settings.get(OPEN_FILES_KEY)
    settings.set(OPEN_FILES_KEY, str(open_files))
    try:
        writer.parquet(path)
    finally:
        settings.set(OPEN_FILES_KEY, before)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read a CSV with a header. Without a schema, column types are inferred.

    An empty field reads as NULL; marker text such as ``N/A`` stays a string.
    ``multi_line`` allows quoted values with line breaks but reads each file in
    one task; turn it off for large files whose values have no line breaks.
    """
    reader = spark.read.options(**CSV_ROUND_TRIP_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a result as CSV with a header, replacing any earlier output.

    ``single_file`` merges the rows into one file; use it only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_ROUND_TRIP_OPTIONS).csv(path)


def read_text_files(spark: SparkSession, path: str, id_pattern: str = r"^(\d+)",
                    id_col: str = "book_id", name_col: str | None = None) -> DataFrame:
    """One row per file with its whole UTF-8 content, one leading U+FEFF removed.

    ``id_pattern``'s first group, applied to the file name, gives the document id;
    a name without a number has a NULL id. ``name_col`` adds the file name.
    Files are read as bytes and decoded, so line breaks are kept exactly. Each
    file must fit in one row. Spark's file scan skips zero-byte files, so an
    empty file gives no row.
    """
    raw = spark.read.format("binaryFile").load(path)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return raw.select(
        F.regexp_extract(name, id_pattern, 1).try_cast("bigint").alias(id_col),
        *([name.alias(name_col)] if name_col else []),
        drop_bom(F.decode(F.col("content"), "UTF-8")).alias("text"),
    )
