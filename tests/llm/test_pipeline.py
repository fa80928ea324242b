"""The corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline
from ridelens.llm import decontamination, personal_data
from ridelens.sources.tables import read_table


def test_stages_take_effect(spark, odd):
    docs = read_table(spark, odd, "documents")
    mixture = corpus_pipeline.run(spark, odd).cache()
    assert mixture.columns == docs.columns
    ids = mixture.select("doc_id").distinct()
    assert 0 < ids.count() < docs.count() and ids.join(docs, "doc_id", "left_anti").count() == 0
    assert decontamination.find_contamination(mixture, read_table(spark, odd, "benchmark")).filter("n_hit > 0").count() == 0
    assert personal_data.with_personal_data(mixture).filter("size(spans) > 0").count() == 0
