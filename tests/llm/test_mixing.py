"""Mixtures against targets worked out apart, and the sizes of the buckets behind them."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelens.llm import mixing


def plain_targets(sizes, weights, share, most):
    """Shares out what is left by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    found, left, free = {}, share * sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return found | {s: level * weight[s] for s in free}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return found


def test_mixture_equals_systematic_sampling_to_plain_targets(spark):
    rng = random.Random(2)
    names = ["a", "b", "Z", "é", None, "hot"]
    rows = [(k, "w " * rng.choice([0, 1, 5, 5, 30, 200]), "hot" if k % 3 == 0 else rng.choice(names), 1, 2) for k in range(4000)]
    rows += [(None, None, None, 1, 2), (7, "w w", "b", 1, 2), (7, "w w", "b", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int, part int").repartition(3)
    found = mixing.copies(docs, bucket_rows=50).select("doc.source", "size", "source_size", "target", "copies").collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    expected = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert len(found) == len(rows)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(expected[source]) for r in own)
        rate = expected[source] / sizes[source]
        assert abs(sum(r.copies for r in own) - rate * len(own)) < 1 and {r.copies for r in own} <= {int(rate), int(rate) + 1}
        assert sum(r.copies * r.size for r in own) == pytest.approx(expected[source], abs=201)


def test_buckets_are_neither_large_nor_many(spark):
    sizes = spark.range(50_000).select(F.col("id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 2000).alias("size"))
    parts = mixing._parts(sizes, 1000)
    counts = [r["count"] for r in sizes.groupBy(*mixing._bucket(F.col("size"), F.col("id"), parts)).count().collect()]
    assert max(counts) < 1300 and len(counts) <= 50_000 / 1000 + len(parts)
    assert mixing._parts(sizes.limit(0), 1000) == [1]
