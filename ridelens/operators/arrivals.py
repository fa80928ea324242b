"""How complete recent months are, judged by how late earlier records arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.trips import PICKUP


def month_completeness(arrivals: DataFrame, first: str, as_of: str) -> DataFrame:
    """Per pickup month: records received before ``as_of``, those expected in the end, and those that came.

    Pickups count from ``first`` to before ``as_of``; records without an arrival time
    don't. For every age in days, the records of dates that are older grew by some factor
    from that age to the next. A date's records are carried on by the factors of all ages
    it has yet to reach. Records are summed per date and age first, so that later steps
    grow with the days of the period only.
    """
    start, end = F.lit(first).cast("date"), F.lit(as_of).cast("date")
    day = F.to_date(PICKUP)
    dated = arrivals.filter(F.col("arrived_at").isNotNull() & (day >= start) & (day < end))
    counts = dated.groupBy(day.alias("day"), F.greatest(F.datediff(F.to_date("arrived_at"), day), F.lit(0)).alias("age")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("reached", F.datediff(end, "day") - 1)
    # A row for every age that a date has reached, with its records up to that age.
    came = counts.filter("age <= reached").select("day", "reached", "age", "n")
    came = came.unionByName(counts.select("day", "reached", F.lit(0).alias("age"), F.lit(0).cast("bigint").alias("n")).distinct())
    upto = came.select("day", "reached", "n", F.explode(F.sequence("age", "reached")).alias("age")).groupBy("day", "reached", "age").agg(F.sum("n").alias("n"))
    grown = upto.withColumn("later", F.lead("n").over(Window.partitionBy("day").orderBy("age"))).filter("later IS NOT NULL")
    growth = grown.groupBy("age").agg(F.sum("later").alias("later"), F.sum("n").alias("n")).select(
        "age", F.when(F.col("n") > 0, F.col("later") / F.col("n")).otherwise(1.0).alias("growth"))
    ages = arrivals.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), F.datediff(end, start))).alias("age"))
    # One row per day of the period.
    still = F.product(F.coalesce("growth", F.lit(1.0))).over(Window.orderBy(F.desc("age")))
    factors = ages.join(growth, "age", "left").select("age", still.alias("factor"))
    expected = upto.filter("age = reached").join(factors, "age").select("day", F.col("n").alias("received"), (F.col("n") * F.col("factor")).alias("expected"))
    final = counts.groupBy("day").agg(F.sum("n").alias("final"))
    return final.join(expected, "day").groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("received").alias("received"), F.sum("expected").alias("expected"), F.sum("final").alias("final"))
