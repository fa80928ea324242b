"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; NULL becomes an empty text."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              fn: Callable[[list[bytes]], list[tuple]]) -> DataFrame:
    """One row per document: its id, then the values ``fn`` gives for its text.

    ``fn`` gets a list of texts and returns one tuple per text; ``schema`` names
    and types those values. Only the id and the text are read from ``docs``.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = picked.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = list(zip(*fn(utf8(batch.column(1)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in columns)],
                                             names=["id", *names])

    names = re.findall(r"(\w+) [^,]+", re.sub("<.*?>+", "", schema))
    return picked.mapInArrow(run, f"id {id_type}, {schema}").withColumnRenamed("id", id_col)
