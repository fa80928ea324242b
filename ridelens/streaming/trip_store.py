"""A store of distinct trip records, loaded batch by batch.

Each batch writes what no earlier batch brought to a folder of its own, split by
outcome of the cleaning rules and by pickup month, and then notes how many
records it received. A batch counts from that note on, so a batch that stopped
halfway is invisible until it is repeated, and repeating it replaces its folder.
A late record joins its own month by a small file beside the month's others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.trips import all_rules_pass, pickup_month
from ridelens.sources.files import read_parquet_if_present
from ridelens.sources.schema import TRIP_FILE_SCHEMA
from ridelens.streaming.running import BATCH_ID, start_batches

CLEAN, QUARANTINE = "clean", "quarantine"
NO_MONTH = "unknown"


def _received(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_parquet_if_present(spark, f"{store_dir}/received", f"month string, received bigint, {BATCH_ID} bigint")


def _records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Records of all finished batches, with their status, month and batch."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRIP_FILE_SCHEMA)
    records = read_parquet_if_present(spark, f"{store_dir}/records", f"{columns}, {BATCH_ID} bigint, status string, month string")
    return records.join(_received(spark, store_dir).select(BATCH_ID).distinct(), BATCH_ID, "left_semi")


def load_batch(store_dir: str):
    """foreachBatch function adding a batch's new records to the store (replayable).

    Only months that the batch has are compared with earlier batches. Old and new records
    are grouped together once, and those first sent in this batch are added.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        status = F.when(all_rules_pass(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("status")
        month = F.coalesce(pickup_month(), F.lit(NO_MONTH)).alias("month")
        received = batch.groupBy(month).agg(F.count(F.lit(1)).alias("received")).collect()
        earlier = _records(spark, store_dir).filter((F.col(BATCH_ID) < batch_id) & F.col("month").isin([r.month for r in received]))
        known = earlier.select(*batch.columns, BATCH_ID).unionByName(batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")))
        first_sent = known.groupBy(*batch.columns).agg(F.min(BATCH_ID).alias(BATCH_ID))
        (first_sent.filter(F.col(BATCH_ID) == batch_id).select(*batch.columns, status, month)
         .write.mode("overwrite").partitionBy("status", "month").parquet(f"{store_dir}/records/{BATCH_ID}={batch_id}"))
        (spark.createDataFrame(received, "month string, received bigint").coalesce(1)
         .write.mode("overwrite").parquet(f"{store_dir}/received/{BATCH_ID}={batch_id}"))
    return load


def start_trip_store(stream: DataFrame, store_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Load arriving trip files into the store; a restart goes on where the last run stopped."""
    return start_batches(stream, load_batch(store_dir), checkpoint_dir, available_now)


def stored_trips(spark: SparkSession, store_dir: str, status: str = CLEAN) -> DataFrame:
    """The store's distinct clean records, or those in quarantine, with their month."""
    return _records(spark, store_dir).filter(F.col("status") == status).drop(BATCH_ID, "status")


def store_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per pickup month: records received, repeated, quarantined and stored."""
    kept = _records(spark, store_dir).groupBy("month").agg(
        F.count_if(F.col("status") == QUARANTINE).alias("quarantined"), F.count_if(F.col("status") == CLEAN).alias("stored"))
    received = _received(spark, store_dir).groupBy("month").agg(F.sum("received").alias("received"))
    repeated = F.col("received") - F.col("quarantined") - F.col("stored")
    return received.join(kept, "month").select("month", "received", repeated.alias("repeated"), "quarantined", "stored")
