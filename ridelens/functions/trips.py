"""Column expressions over trip records: validity rules, labels and time buckets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Payment codes of the trip feed and their labels; any other code, or NULL,
# is labelled OTHER_PAYMENT. Code 5 ("Unknown") is a label of its own.
PAYMENT_LABELS = {
    0: "Flex fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT = "Other"
CARD_PAYMENT_CODE = 1

# Short English weekday names, Monday first (the order reports use).
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Labels of the cleaning report's steps, in report order.
ROWS_BEFORE = "rows_before"
ROWS_AFTER = "rows_after"


def cleaning_rules() -> list[tuple[str, Column]]:
    """The four ordered validity rules as (report label, predicate).

    A row passes a rule only when the predicate is TRUE; FALSE and NULL both
    fail it. Equal pickup and dropoff times are valid; NaN passes ``> 0``.
    """
    return [
        ("fare_amount <= 0 (or null)", F.col("fare_amount") > 0),
        ("trip_distance <= 0 (or null)", F.col("trip_distance") > 0),
        ("passenger_count <= 0 (or null)", F.col("passenger_count") > 0),
        ("dropoff earlier than pickup (or null times)", F.col(DROPOFF) >= F.col(PICKUP)),
    ]


def all_rules_pass(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Conjunction of the rules; used directly as a filter so it reaches the scan."""
    preds = [p for _, p in (rules if rules is not None else cleaning_rules())]
    return reduce(lambda a, b: a & b, preds)


def pickup_hour(ts: str = PICKUP) -> Column:
    """Hour 0-23 of the stored wall-clock time (no time-zone shift for timestamp_ntz)."""
    return F.hour(F.col(ts))


def weekday_index(ts: str = PICKUP) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(F.col(ts))


def weekday_name(ts: str = PICKUP) -> Column:
    """Short English weekday name, independent of the JVM locale."""
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return F.element_at(names, weekday_index(ts) + 1)


def pickup_month(ts: str = PICKUP) -> Column:
    """Calendar month of the pickup as 'YYYY-MM'."""
    return F.date_format(F.col(ts), "yyyy-MM")


def payment_label(code: Column | str = "payment_type", labels: dict | None = None,
                  other: str = OTHER_PAYMENT) -> Column:
    """Label of a payment code; a code that is not one of the whole numbers mapped gives ``other``.

    The code is compared as a number, so 1.0 is a card payment while 1.5, NULL
    or an out-of-range value fall through to ``other``.
    """
    c = F.col(code) if isinstance(code, str) else code
    labels = PAYMENT_LABELS if labels is None else labels
    expr = None
    for k, v in labels.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(other))


def tip_pct(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    """Tip as a percentage of the fare; NULL when either is NULL or the fare is 0."""
    return F.try_divide(F.col(tip), F.col(fare)) * F.lit(100.0)


_EPOCH_DATE = "1970-01-01"
_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a naive wall-clock time, counting every
    day as 24 hours.

    Built only from date and clock fields, which are independent of the session
    time zone, so a trip across a daylight-saving change keeps its stored
    length.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit(_EPOCH_DATE).cast("date")).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), c)
    return (days * F.lit(_MICROS_PER_DAY) + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(c).cast("bigint") * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("bigint"))


def duration_minutes(start: str = PICKUP, end: str = DROPOFF) -> Column:
    """Dropoff minus pickup in fractional minutes of stored wall-clock time."""
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(60_000_000.0)


def wall_clock_as_utc(ts: Column | str) -> Column:
    """A naive wall-clock timestamp as the instant with the same clock reading in UTC.

    Exact and independent of the session time zone, for APIs that need an
    instant, such as streaming watermarks.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def utc_as_wall_clock(ts: Column | str) -> Column:
    """Inverse of :func:`wall_clock_as_utc`: the UTC clock reading of an instant, as a naive timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    rest = micros - days.cast("bigint") * F.lit(_MICROS_PER_DAY)
    date = F.date_add(F.lit(_EPOCH_DATE).cast("date"), days)
    hour = (rest / F.lit(3_600_000_000)).cast("int")
    minute = ((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    second = ((rest % F.lit(60_000_000)) / F.lit(1_000_000.0)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, second)
