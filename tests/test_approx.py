"""Approximate operators against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

from ridelens.operators import heavy_hitters, text, trips
from ridelens.operators.quality import clean
from ridelens.sources import tables


def test_frequent_words_keep_their_error_bound(spark):
    rng = random.Random(5)
    # Made-up vocabulary with a long tail, its words spelled in letters.
    spell = str.maketrans("0123456789", "bcdfghjklm")
    words = ["w" + str(min(int(rng.paretovariate(0.9)), 50_000)).translate(spell) for _ in range(60_000)]
    texts = [(" ".join(words[k::100]),) for k in range(100)]
    df = spark.createDataFrame(texts, "text string").repartition(6)
    error = 0.005
    got = heavy_hitters.approx_top_words(df, n=10, relative_error=error).collect()
    exact = Counter(words)
    for r in got:
        assert abs(r["count"] - exact[r.word]) <= error * len(words)
    tenth = exact.most_common(10)[-1][1]
    assert {w for w, c in exact.items() if c > tenth + 2 * error * len(words)} <= {r.word for r in got}


def test_approx_top_words_error_bounds(spark, sf001):
    docs = text.strip_boilerplate(tables.read_books(spark, sf001))
    exact = {r.word: r["count"] for r in text.drop_stop_words(text.tokenize(docs)).groupBy("word").count().collect()}
    n_tokens = sum(exact.values())
    got = [(r.word, r["count"]) for r in heavy_hitters.approx_top_words(docs, n=20).collect()]
    assert len(got) == 20
    for w, c in got:
        assert abs(exact[w] - c) <= 0.001 * n_tokens
    nth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > nth + 0.002 * n_tokens}
    assert must <= {w for w, _ in got}


def test_approx_distinct_within_five_percent(spark, sf001):
    docs = text.strip_boilerplate(tables.read_books(spark, sf001))
    exact = text.corpus_totals(text.word_count(docs)).first()
    approx = text.approx_corpus_totals(docs).first()
    assert approx.total_words == exact.total_words
    assert abs(approx.distinct_words - exact.distinct_words) <= 0.05 * exact.distinct_words


def test_fare_quantiles_rank_bounds(spark, sf001):
    c = clean(tables.read_trips(spark, sf001))
    got = {r.pickup_hour: r for r in trips.fare_quantiles_by_hour(c).collect()}
    fares = {}
    for r in c.selectExpr("hour(tpep_pickup_datetime) h", "fare_amount f").collect():
        fares.setdefault(r.h, []).append(r.f)
    for h, vals in fares.items():
        vals.sort()
        n = len(vals)
        assert got[h].trips == n

        def exact(q):
            import math
            return vals[max(0, math.ceil(q * n) - 1)]

        for q, v in ((0.5, got[h].p50_fare), (0.9, got[h].p90_fare)):
            assert v in vals
            assert exact(max(q - 0.01, 0.0)) <= v <= exact(min(q + 0.01, 1.0))
