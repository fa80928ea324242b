"""Freed taxis that wait for the next pickup in their zone, and where either side runs short."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.trips import DROPOFF, PICKUP, wall_clock_micros
from ridelens.sources.workspace import scratch_table

_HOUR = 3_600_000_000
#: State ``q`` is how many taxis of the hour's list are gone. At a moment with ``p`` pickups, ``e`` of
#: them waited too long and ``a`` were freed, so that ``q`` becomes least(greatest(q, e) + p, a).
_AFTER = "least(greatest({q}, c.e) + c.p, c.a)"
_CALLS = "array_append(calls, struct(cast(null as bigint) as at, 0L as p, total - leaving as e, total as a))"


def taxi_shortage(trips: DataFrame, minutes: int = 30) -> DataFrame:
    """Per zone and hour of day: pickups, those without a taxi just freed there, dropoffs,
    and those after which the taxi found no passenger.

    Each dropoff frees a taxi in its zone. Each pickup takes the one that has waited
    longest, freed before it and at most ``minutes`` (up to 60) earlier.

    Trips are first summed per zone and moment. Each hour of a zone is then swept on its
    own: what it does to the number of taxis gone is a shift between two bounds, whatever
    that number was. Only these shifts, one per hour, are put together in order of time;
    with the number gone at its start known, each hour is counted. So a busy zone is one
    task's work only for the hours of the period, not for its trips.
    """
    wait = minutes * 60_000_000
    if not 0 < wait <= _HOUR:
        raise ValueError("minutes must be from 1 to 60")
    ends = F.array(F.struct(F.col("PULocationID").alias("zone"), wall_clock_micros(PICKUP).alias("at"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                   F.struct(F.col("DOLocationID").alias("zone"), wall_clock_micros(DROPOFF).alias("at"), F.lit(0).alias("p"), F.lit(1).alias("d")))
    moments = trips.select(F.explode(ends).alias("end")).groupBy("end.zone", "end.at").agg(F.sum("end.p").alias("p"), F.sum("end.d").alias("d"))
    slot = F.floor(F.col("at") / F.lit(_HOUR)).cast("bigint")
    last = (F.pmod("at", F.lit(_HOUR)) >= _HOUR - wait) & (F.col("d") > 0)
    # Taxis freed late in an hour also stand in the next hour's list, before its own.
    listed = F.filter(F.array(F.struct(slot.alias("slot"), "p", F.lit(True).alias("own")),
                              F.when(last, F.struct((slot + 1).alias("slot"), F.lit(0).cast("bigint").alias("p"), F.lit(False).alias("own")))),
                      lambda x: x.isNotNull())
    rows = moments.select("zone", "at", "d", last.alias("last"), F.explode(listed).alias("in")).select("zone", "at", "d", "last", "in.*")
    before = Window.partitionBy("zone", "slot").orderBy("at")
    freed = F.coalesce(F.sum("d").over(before.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint"))
    waiting = F.coalesce(F.sum("d").over(before.rangeBetween(-wait, -1)), F.lit(0).cast("bigint"))
    call = F.when(F.col("p") > 0, F.struct("at", "p", (F.col("a") - F.col("w")).alias("e"), "a"))
    of = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("d"))), F.lit(0).cast("bigint"))
    hours = scratch_table(trips.sparkSession, rows.withColumns({"a": freed, "w": waiting}).groupBy("zone", "slot").agg(
        F.sort_array(F.collect_list(call)).alias("calls"), F.sum("p").alias("pickups"), F.sum("d").alias("total"),
        of(~F.col("own")).alias("carried"), of(F.col("own") & F.col("last")).alias("leaving")), "waiting-taxis")
    bound = lambda q: _AFTER.format(q=q)
    shift = F.expr(f"""aggregate({_CALLS}, struct(0L as s, 0L as lo, total as hi),
        (x, c) -> struct(x.s + c.p as s, {bound('x.lo')} as lo, {bound('x.hi')} as hi))""")
    shifts = hours.select("zone", "slot", shift.alias("x"), (F.col("total") - F.col("leaving")).alias("old")).select("zone", "slot", "x.*", "old")

    def starts(zone: pd.DataFrame) -> pd.DataFrame:
        gone, found = 0, []
        zone = zone.sort_values("slot")
        for s, lo, hi, old in zip(*(zone[c].tolist() for c in ("s", "lo", "hi", "old"))):
            found.append(gone)
            gone = min(max(gone + s, lo), hi) - old
        return zone[["zone", "slot"]].assign(gone=found)

    known = shifts.groupBy("zone").applyInPandas(starts, "zone int, slot bigint, gone bigint")
    counted = F.expr(f"""aggregate({_CALLS}, struct(gone as q, 0L as short, 0L as unused, 0L as unused_before), (x, c) -> struct(
        {bound('x.q')} as q, x.short + c.p - ({bound('x.q')} - greatest(x.q, c.e)) as short,
        x.unused + greatest(x.q, c.e) - x.q as unused,
        x.unused_before + least(greatest(x.q, c.e), carried) - least(x.q, carried) as unused_before))""")
    swept = hours.join(known, ["zone", "slot"]).withColumn("x", counted)
    none = F.lit(0).cast("bigint")
    parts = F.array(F.struct("slot", "pickups", F.col("x.short").alias("short"), (F.col("total") - F.col("carried")).alias("dropoffs"),
                             (F.col("x.unused") - F.col("x.unused_before")).alias("unused")),
                    F.struct((F.col("slot") - 1).alias("slot"), none.alias("pickups"), none.alias("short"), none.alias("dropoffs"),
                             F.col("x.unused_before").alias("unused")))
    found = swept.select("zone", F.explode(parts).alias("part")).groupBy(
        F.col("zone").alias("LocationID"), F.pmod("part.slot", F.lit(24)).cast("int").alias("hour")).agg(
        *[F.sum(f"part.{c}").alias(c) for c in ("pickups", "short", "dropoffs", "unused")])
    return found.filter(F.col("pickups") + F.col("dropoffs") > 0)
