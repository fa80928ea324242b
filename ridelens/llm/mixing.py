"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of the mixture. Within a source every document
has the same expected number of copies; documents are laid end to end in order of
size, one random offset is added, and a document is emitted once for each whole
number that its stretch crosses. Neighbours in that order are alike in size, so a
source's words come close to its target.

Documents of similar size form a class, split by a hash into as many buckets as its
number of documents needs. The running count within a source is the number of
documents in all earlier classes, plus those in earlier buckets of the same class,
plus the place within the document's own bucket. So no task ever holds a whole
source, nor all buckets of a large one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.sources.workspace import scratch_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Documents of one source and similar size that a task should order at a time.
BUCKET_ROWS = 10_000


def targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``, one per source.

    Targets are ``share`` times all sizes, split by weight; no target exceeds
    ``most`` times its source's size, and what is cut off goes to the others by
    weight. That is one common level per unit of weight: with sources ordered by
    the level at which they are full, it is the highest level that what the full
    ones leave can give the rest.
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    full = ranked.withColumn("weight", weight.cast("double")).withColumn("full", F.lit(float(most)) * F.col("source_size"))
    earlier = Window.orderBy(F.col("full") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything) - before("full"))
             / (F.sum("weight").over(everything) - before("weight")))
    target = F.least("full", F.col("weight") * F.max("level").over(everything))
    return full.withColumn("level", level).select("source", "source_size", target.alias("target"))


def _bucket(size: Column, key: Column, parts: list[int]) -> list[Column]:
    """Size class (eight to a doubling) and hash part of a document, given every class's number of parts."""
    size_class = _size_class(size)
    return [size_class.alias("size_class"), F.pmod(F.xxhash64(key, size), F.get(F.lit(parts), size_class)).alias("part")]


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size + 1) * 8).cast("int")


def _parts(sizes: DataFrame, bucket_rows: int) -> list[int]:
    """How many buckets each size class needs. A text's words fit an int, so there are fewer than 256 classes."""
    classes = dict(sizes.groupBy(_size_class(F.col("size"))).count().collect())
    return [math.ceil(classes.get(k, 1) / bucket_rows) for k in range(max(classes, default=0) + 1)]


def _documents_before(buckets: DataFrame) -> DataFrame:
    """Adds ``before``, the documents of a source in earlier buckets: first summed over classes, then within each."""
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda *keys: F.coalesce(F.sum("n").over(earlier(*keys)), F.lit(0))
    classes = buckets.groupBy("source", "size_class").agg(F.sum("n").alias("n"))
    classes = classes.select(F.col("source").alias("of"), F.col("size_class").alias("of_class"), sum_before("source", "size_class").alias("in_classes"))
    within = buckets.withColumn("in_class", sum_before("source", "size_class", "part"))
    joined = within.join(classes, F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("of_class")))
    return joined.select("source", "size_class", "part", (F.col("in_classes") + F.col("in_class")).alias("before"))


def copies(docs: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0,
           id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
           bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every document with its number of copies in the mixture.

    Columns: ``doc`` (the row of ``docs``), ``size`` (its words), ``source_size``,
    ``target`` and ``copies`` (0, 1, ... up to ``most``). Sources take ``weights``
    in turn, in code point order with NULL last. A NULL text has no words. The
    result depends only on the rows and ``seed``; which of several equal rows is
    taken is not defined. An empty table gives an empty mixture.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    keys = F.col(source_col).alias("source"), F.col(id_col).alias("id"), size.alias("size")
    sizes = scratch_table(docs.sparkSession, docs.select(*keys), "mixture-sizes")
    bucket = _bucket(F.col("size"), F.col("id"), _parts(sizes, bucket_rows))
    sized = docs.select(F.struct("*").alias("doc"), *keys).select("*", *bucket)
    buckets = scratch_table(docs.sparkSession, sizes.select("*", *bucket).groupBy("source", "size_class", "part").agg(
        F.count("*").alias("n"), F.sum("size").alias("words")), "mixture-buckets")
    per_source = targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    offset = F.pmod(F.xxhash64("b.source", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    placed = _documents_before(buckets).alias("b").join(per_source.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))).select(
        F.col("b.source").alias("of"), F.col("size_class").alias("of_class"), F.col("part").alias("of_part"), "before",
        "source_size", "target", offset.alias("offset"))
    place = F.row_number().over(Window.partitionBy("source", "size_class", "part").orderBy("size", "id"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    crossed = lambda at: F.floor(F.col("offset") + rate * at)
    # With plain equality, Spark would drop NULL keys before the join, and count every text's words again to find them.
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in (("source", "of"), ("size_class", "of_class"), ("part", "of_part"))]
    joined = sized.withColumn("place", place).join(placed, same)
    at = F.col("before") + F.col("place")
    return joined.select("doc", "size", "source_size", "target", (crossed(at) - crossed(at - 1)).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as :func:`copies` says."""
    chosen = copies(docs, **options)
    return chosen.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
