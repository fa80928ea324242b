"""A trip store laid out along a space-filling curve, so that trips of a zone, a date or both lie in few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.trips import PICKUP
from ridelens.sources.files import read_parquet

ZONE, DAY = "PULocationID", "day"
#: Files of the store; a few more are written where a range of the curve holds too many rows.
FILES = 192
#: Steps of the curve along each of its two sides, as a power of two.
_BITS = 5


def _steps(trips: DataFrame, column: str) -> DataFrame:
    """Each value's step along its side of the curve: steps hold about equally many rows. One row per zone or date."""
    counts = trips.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    middle = F.sum("n").over(Window.orderBy(column)) - F.col("n") / 2
    share = middle / F.sum("n").over(Window.partitionBy())
    return counts.select(column, F.least(F.floor(share * (1 << _BITS)), F.lit((1 << _BITS) - 1)).cast("int").alias(f"{column}_step"))


def write_clustered(trips: DataFrame, out_dir: str) -> None:
    """Writes all rows of ``trips`` unchanged to ``out_dir/trips``, and to ``out_dir/index`` how many
    rows of each zone and date each file holds. An earlier store is replaced.

    Zone and date take turns in the bits of the curve, so that near values of both share
    files. No file holds more than a hundredth of the rows.
    """
    spark, dated = trips.sparkSession, trips.withColumn(DAY, F.to_date(PICKUP))
    bit = lambda c, k: F.shiftleft(F.shiftright(F.col(f"{c}_step"), k).bitwiseAND(1), 2 * k + (c == ZONE))
    curve = reduce(lambda a, b: a.bitwiseOR(b), [bit(c, k) for c in (ZONE, DAY) for k in range(_BITS)])
    placed = dated.join(_steps(dated, ZONE), ZONE).join(_steps(dated, DAY), DAY).withColumn("curve", curve)
    order = ("curve", ZONE, DAY)
    (placed.repartitionByRange(FILES, *order).sortWithinPartitions(*order).select(*trips.columns)
     .write.mode("overwrite").option("maxRecordsPerFile", max(1, trips.count() // 100)).parquet(f"{out_dir}/trips"))
    stored = read_parquet(spark, f"{out_dir}/trips").select(ZONE, F.to_date(PICKUP).alias(DAY), F.col("_metadata.file_path").alias("file"))
    stored.groupBy(ZONE, DAY, "file").agg(F.count(F.lit(1)).alias("trips")).coalesce(8).write.mode("overwrite").parquet(f"{out_dir}/index")


def find_trips(spark: SparkSession, out_dir: str, zone: int | None = None, day: str | None = None) -> DataFrame:
    """The stored trips of a pickup zone, a pickup date ('YYYY-MM-DD') or both, read from the files that hold any."""
    wanted = [F.col(ZONE) == zone] if zone is not None else []
    wanted += [F.col(DAY) == F.lit(day).cast("date")] if day is not None else []
    wanted = reduce(lambda a, b: a & b, wanted, F.lit(True))
    stored = read_parquet(spark, f"{out_dir}/trips")
    files = [r.file for r in read_parquet(spark, f"{out_dir}/index").filter(wanted).select("file").distinct().collect()]
    if not files:
        return stored.limit(0)
    return spark.read.schema(stored.schema).parquet(*files).withColumn(DAY, F.to_date(PICKUP)).filter(wanted).drop(DAY)


def look_ups(spark: SparkSession, out_dir: str) -> DataFrame:
    """For each zone, each date and each pair of them: its trips, the files that hold any, and all files of the store."""
    index = read_parquet(spark, f"{out_dir}/index")
    total = F.lit(index.select("file").distinct().count()).cast("bigint")
    found = index.groupingSets([[ZONE, "file"], [DAY, "file"], [ZONE, DAY, "file"]], ZONE, DAY, "file").agg(
        F.sum("trips").alias("trips"), F.grouping_id().alias("kind"))
    return found.groupBy("kind", ZONE, DAY).agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("files"), total.alias("store_files")).drop("kind")
