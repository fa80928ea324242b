"""The expected trip schema and a validator that coerces incoming files to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 19 trip columns in file order, with the type each is returned as.
COUNT_CODE_COLUMNS = (
    "VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type",
)
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
STRING_COLUMNS = ("store_and_fwd_flag",)
TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
)


def validated_type(name: str):
    if name in COUNT_CODE_COLUMNS:
        return LongType()
    if name in TIME_COLUMNS:
        return TimestampNTZType()
    if name in STRING_COLUMNS:
        return StringType()
    return DoubleType()


VALIDATED_TRIP_SCHEMA = StructType([StructField(c, validated_type(c), True) for c in TRIP_COLUMNS])

# The types trip files are stored with (monthly trip-record files).
STORED_TYPES = {
    "VendorID": IntegerType(), "tpep_pickup_datetime": TimestampNTZType(),
    "tpep_dropoff_datetime": TimestampNTZType(), "passenger_count": LongType(),
    "trip_distance": DoubleType(), "RatecodeID": LongType(), "store_and_fwd_flag": StringType(),
    "PULocationID": IntegerType(), "DOLocationID": IntegerType(), "payment_type": LongType(),
}
TRIP_FILE_SCHEMA = StructType([StructField(c, STORED_TYPES.get(c, DoubleType()), True) for c in TRIP_COLUMNS])


class TripSchemaError(ValueError):
    """Raised when incoming trip data lacks an expected column."""


def _whole_number_as_bigint(col: Column, source_type) -> Column:
    if isinstance(source_type, IntegralType):
        return col.cast("bigint")
    if isinstance(source_type, (DoubleType, FloatType, DecimalType)):
        d = col.cast("double")
        whole = (F.floor(d) == d) & (d >= F.lit(-9.223372036854775e18)) & (d < F.lit(9.223372036854775e18))
        return F.when(whole, d.try_cast("bigint"))
    return col.try_cast("bigint")


def _as_ntz(col: Column, source_type) -> Column:
    if isinstance(source_type, TimestampNTZType):
        return col
    if isinstance(source_type, TimestampType):
        # A zoned instant is shown as the session's wall-clock time, then kept as is.
        return F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return col.try_cast("timestamp_ntz")


def validate_trips(df: DataFrame) -> DataFrame:
    """Match the 19 expected columns by name and return them with one typed schema.

    Counts and codes of any integer or floating type become bigint (a fractional or
    out-of-range value becomes NULL); money and distance become double; pickup and
    dropoff become timestamp without time zone. Extra columns are dropped, and a
    missing column raises :class:`TripSchemaError` naming it.
    """
    # Columns are taken by position, as their names may differ only in case.
    present = {f.name: (f"_{k}", f.dataType) for k, f in enumerate(df.schema.fields)}
    missing = [c for c in TRIP_COLUMNS if c not in present]
    if missing:
        raise TripSchemaError(f"trip data is missing expected column(s): {', '.join(missing)}")
    out = []
    for name in TRIP_COLUMNS:
        position, src = present[name]
        col = F.col(position)
        if name in COUNT_CODE_COLUMNS:
            c = _whole_number_as_bigint(col, src)
        elif name in TIME_COLUMNS:
            c = _as_ntz(col, src)
        elif name in STRING_COLUMNS:
            c = col.cast("string")
        else:
            c = col.try_cast("double")
        out.append(c.alias(name))
    return df.toDF(*(f"_{k}" for k in range(len(df.columns)))).select(*out)
