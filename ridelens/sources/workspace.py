"""Shared output and checkpoint folders.

Jobs that write intermediate or final tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import contextlib
import hashlib
import io
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.files import read_parquet_if_present

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job's output, distinct for each set of inputs."""
    digest = hashlib.sha1("\0".join(keys).encode()).hexdigest()[:12] if keys else "default"
    return f"{shared_root(spark)}/ridelens/{job}/{digest}"


def scratch_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used for small intermediate results that several later jobs read: it is
    computed once, read back column-pruned, and survives the loss of executors
    (unlike a cache). Each call writes a new folder; the files stay in the
    shared scratch area.
    """
    path = f"{shared_root(spark)}/ridelens/scratch/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def definition(df: DataFrame) -> str:
    """What ``df`` computes, as its plan without the numbers that Spark gives anew each time."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("extended")
    return re.sub(r"#\d+L?|plan_id=\d+", "", plan.getvalue())


def kept_table(spark: SparkSession, df: DataFrame, purpose: str, *keys: str, fresh: bool = False) -> DataFrame:
    """A :func:`scratch_table` that a later run with equal ``keys`` reads again.

    The keys must tell the versions of what ``df`` reads and what it makes of that, for
    which :func:`definition` can serve. ``fresh`` computes the table anew.
    """
    note = job_dir(spark, f"kept/{purpose}", *keys)
    known = None if fresh else read_parquet_if_present(spark, note, "path string").first()
    if known:
        return spark.read.parquet(known.path)
    path = f"{shared_root(spark)}/ridelens/scratch/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(note)
    return spark.read.parquet(path)


def files_version(spark: SparkSession, path: str) -> str:
    """A string that changes when files under ``path`` are added, removed or rewritten."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    one = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return "-".join(map(str, found.agg(F.count(F.lit(1)), F.sum(one)).first()))
