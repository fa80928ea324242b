"""Trip columns are matched by exact name, whatever else a file holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelens.sources import tables
from ridelens.sources.schema import TRIP_COLUMNS, TripSchemaError, validate_trips


def test_names_that_differ_only_in_case(spark, sf0001):
    raw = tables.read_trips(spark, sf0001).limit(5)
    both = raw.toDF(*raw.columns).select("*", F.lit("extra").alias("airport_fee"))
    assert validate_trips(both).columns == list(TRIP_COLUMNS)
    lower = raw.toDF(*[c.lower() if c == "Airport_fee" else c for c in raw.columns])
    with pytest.raises(TripSchemaError, match="Airport_fee"):
        validate_trips(lower)
