"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from ridelens.operators import quality, text, trips
from ridelens.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_trip_results_survive_repartitioning(spark, odd):
    raw = tables.read_trips(spark, odd)
    zones = tables.read_zones(spark, odd)
    for parts in (1, 13):
        shuffled = raw.repartition(parts)
        assert _rows(quality.cleaning_report(shuffled)) == _rows(quality.cleaning_report(raw))
        assert _rows(trips.payment_distribution(quality.clean(shuffled))) == \
            _rows(trips.payment_distribution(quality.clean(raw)))
        assert _rows(trips.top_pickup_zones(quality.clean(shuffled), zones)) == \
            _rows(trips.top_pickup_zones(quality.clean(raw), zones))
        assert _rows(quality.duplicate_rows(shuffled)) == _rows(quality.duplicate_rows(raw))


def test_word_counts_survive_repartitioning(spark, sf001):
    docs = text.strip_boilerplate(tables.read_books(spark, sf001))
    assert _rows(text.word_count(docs.repartition(5))) == _rows(text.word_count(docs))
