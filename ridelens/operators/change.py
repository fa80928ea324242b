"""Changes over time: in a zone's demand, and in what the trip feed delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ridelens.functions.numeric import percent, round_half_up
from ridelens.functions.trips import PICKUP, pickup_month

#: Scores above this come from steady demand in about one of a hundred zones.
SHIFT_SCORE = 1.63


def demand_shifts(clean: DataFrame, first: str, last: str) -> DataFrame:
    """Per pickup zone, the date on which its daily pickups most clearly moved to another level.

    The date splits the period where the pickups up to it differ most from an even share
    (cumulative sums). ``before`` and ``after`` are the mean daily pickups on either side;
    ``score`` measures the difference in the zone's own spread, and ``shifted`` tells
    whether it is more than chance. Zones without pickups in the period are left out.
    Trips are summed per zone and date; later steps grow with zones and days only.
    """
    start, end, day = F.lit(first).cast("date"), F.lit(last).cast("date"), F.to_date(PICKUP)
    counts = clean.filter((day >= start) & (day <= end)).groupBy("PULocationID", day.alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    dates = counts.select("PULocationID").distinct().select("PULocationID", F.explode(F.sequence(start, end)).alias("day"))
    zone = Window.partitionBy("PULocationID")
    t, n = F.datediff("day", start) + 1, F.datediff(end, start) + 1
    daily = dates.join(counts, ["PULocationID", "day"], "left").withColumn("trips", F.coalesce("trips", F.lit(0).cast("bigint")))
    sums = daily.select("PULocationID", "day", t.alias("t"), n.alias("n"), F.sum("trips").over(zone.orderBy("day")).alias("upto"),
                        F.sum("trips").over(zone).alias("all"), F.stddev_pop("trips").over(zone).alias("spread"))
    apart = F.abs(F.col("n") * F.col("upto") - F.col("t") * F.col("all"))
    best = sums.filter("t < n").groupBy("PULocationID").agg(F.max(F.struct(apart.alias("apart"), (-F.col("t")).alias("early"), "*")).alias("x"))
    best = best.select("x.*")
    score = F.when(F.col("spread") > 0, F.col("apart") / (F.col("n") * F.col("spread") * F.sqrt("n"))).otherwise(0.0)
    return best.select("PULocationID", F.date_add("day", 1).alias("shift_day"), (F.col("upto") / F.col("t")).alias("before"),
                       ((F.col("all") - F.col("upto")) / (F.col("n") - F.col("t"))).alias("after"), score.alias("score"),
                       (score > SHIFT_SCORE).alias("shifted"))


def monthly_feed_drift(trips: DataFrame) -> DataFrame:
    """Per pickup month and numeric column: how its values differ from those of all earlier months.

    ``distance`` is the largest difference between the two cumulative distributions (0 for
    equal ones, 1 for ranges that don't overlap), NULL if either side has no values;
    ``null_pct`` and ``earlier_null_pct`` are the shares of NULLs. Rows are summed per
    month and distinct value first; fares, distances and codes have few.
    """
    columns = [f.name for f in trips.schema if isinstance(f.dataType, NumericType)]
    values = F.array(*[F.struct(F.lit(c).alias("column"), (F.col(c).cast("double") + 0.0).alias("value")) for c in columns])
    counts = trips.select(pickup_month().alias("of"), F.explode(values).alias("v")).groupBy("of", "v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    months = sorted(r[0] for r in trips.select(pickup_month().alias("month")).filter("month IS NOT NULL").distinct().collect())
    later = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda m: m >= F.col("of"))
    own = F.col("of") == F.col("month")
    none = F.lit(0).cast("bigint")
    both = counts.withColumn("month", F.explode(later)).groupBy("month", "column", "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(none)).alias("own"), F.sum(F.when(own, none).otherwise(F.col("n"))).alias("earlier"))
    known = F.col("value").isNotNull()
    group = Window.partitionBy("month", "column", known)
    share = lambda c: F.sum(c).over(group.orderBy("value")) / F.nullif(F.sum(c).over(group), none)
    spread = both.withColumn("apart", F.when(known, F.abs(share("own") - share("earlier"))))
    of = lambda c, condition=F.lit(True): F.sum(F.when(condition, F.col(c)).otherwise(none))
    return spread.groupBy("month", "column").agg(
        percent(of("own", ~known), of("own")).alias("null_pct"),
        F.when(of("earlier") > 0, percent(of("earlier", ~known), F.nullif(of("earlier"), none))).alias("earlier_null_pct"),
        round_half_up(F.max("apart"), 4).alias("distance"))
