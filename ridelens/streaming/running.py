"""Running counts of streaming queries, exact across restarts and late data.

Counts add up, so each micro-batch is counted on its own and written to its own
``batch_id=<n>`` folder with overwrite: a batch repeated after a failure replaces
its earlier attempt. The current result is the sum over batches. A record counts
however late it arrives, since nothing is closed or forgotten. Every few batches
the sum so far is written as well, so that a result reads the newest sum and the
few batches after it. The query's checkpoint folder records which files are done.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelens.sources.files import read_parquet_if_present

BATCH_ID = "batch_id"
#: Batches between two written sums.
SUM_EVERY = 20


@dataclass(frozen=True)
class Counts:
    """Columns of a table of counts: what is counted by, and the counts."""
    keys: str
    values: str

    @property
    def schema(self) -> str:
        return f"{self.keys}, {self.values}, {BATCH_ID} bigint"

    def add_up(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(v).alias(v) for v in StructType.fromDDL(self.values).names]
        return rows.groupBy(*StructType.fromDDL(self.keys).names).agg(*sums)


def current_counts(spark: SparkSession, out_dir: str, counts: Counts, before: int | None = None) -> DataFrame:
    """The counts over all batches so far, or over those earlier than ``before``; no rows before the first."""
    def batches(name: str, schema: str) -> DataFrame:
        found = read_parquet_if_present(spark, f"{out_dir}/{name}", schema)
        return found if before is None else found.filter(F.col(BATCH_ID) < before)

    # A sum counts once its note is written, so a half-written one is never read.
    newest = batches("summed", f"done boolean, {BATCH_ID} bigint").agg(F.max(BATCH_ID)).first()[0]
    rows = batches("batches", counts.schema)
    if newest is not None:
        sums = batches("sums", counts.schema).filter(F.col(BATCH_ID) == newest)
        rows = rows.filter(F.col(BATCH_ID) > newest).unionByName(sums)
    return counts.add_up(rows)


def record_counts(batch_counts: DataFrame, batch_id: int, out_dir: str, counts: Counts, sum_every: int = SUM_EVERY) -> None:
    """Write one batch's counts, and the sum so far if it is due."""
    spark, part = batch_counts.sparkSession, f"{BATCH_ID}={batch_id}"
    batch_counts.write.mode("overwrite").parquet(f"{out_dir}/batches/{part}")
    if (batch_id + 1) % sum_every == 0:
        own = spark.read.schema(counts.schema).parquet(f"{out_dir}/batches/{part}").drop(BATCH_ID)
        earlier = current_counts(spark, out_dir, counts, before=batch_id)
        counts.add_up(earlier.unionByName(own)).write.mode("overwrite").parquet(f"{out_dir}/sums/{part}")
        spark.range(1).select(F.lit(True).alias("done")).write.mode("overwrite").parquet(f"{out_dir}/summed/{part}")


def start_batches(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start a query that gives each micro-batch to ``sink``.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the query keeps running and picks up new files as they land.
    """
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_counting(stream: DataFrame, count: Callable[[DataFrame], DataFrame], counts: Counts, out_dir: str,
                   checkpoint_dir: str, available_now: bool = True, sum_every: int = SUM_EVERY) -> StreamingQuery:
    """Keep running counts of a stream; ``count`` turns a batch of rows into its counts."""
    return start_batches(stream, lambda batch, batch_id: record_counts(count(batch), batch_id, out_dir, counts, sum_every),
                         checkpoint_dir, available_now)
