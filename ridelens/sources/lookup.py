"""Clean-up of small dimension tables read from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Values that common CSV readers treat as missing by default; matched exactly.
MISSING_VALUE_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def normalize_missing(df: DataFrame, markers=MISSING_VALUE_MARKERS) -> DataFrame:
    """Turn missing-value markers in string columns into NULL; other columns are unchanged.

    Matching is exact and case-sensitive with no trimming.
    """
    marks = list(markers)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c.isin(marks), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
