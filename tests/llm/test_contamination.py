"""Benchmark windows in documents, against plain comparison of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ridelens.llm import decontamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_windows", [7, 5_000_000])
def test_contamination_equals_all_windows_against_all(spark, block_windows):
    rng = random.Random(5)
    text = lambda most: "".join(rng.choice(["a", "B", "é", "c1"]) + rng.choice([" ", " ", "-", "\n\x7f"]) for _ in range(rng.randrange(most)))
    items = [(k % 37, text(9)) for k in range(40)] + [(99, None), (98, "a " * 50)]
    docs = [(k, text(60)) for k in range(150)] + [(150, None), (151, ""), (152, "a " * 2000)]
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id int, text string"),
                                               spark.createDataFrame(items, "item_id int, text string"), n=4, block_windows=block_windows)
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    for doc_id, own in docs:
        own, hit, ids = words_of(own), set(), set()
        for item_id, item in items:
            item = words_of(item)
            size = min(4, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item_id))
        assert found[doc_id] == (len(own), len(hit), sorted(ids))


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    real, factors = decontamination._hashes, []

    def colliding(text, at, length, factor):
        factors.append(factor)
        return real(text, at, length, factor) % np.uint64(2 if len(set(factors)) == 1 else 1 << 40)

    monkeypatch.setattr(decontamination, "_hashes", colliding)
    words = {str(k).encode(): k for k in range(20)}
    block = decontamination.WindowBlock.of(words, ["x", "y"], [np.arange(12, dtype=np.int32), np.arange(8, 20, dtype=np.int32)], 3)
    assert len(set(factors)) == 2
    hit, items = np.zeros(5, bool), set()
    block.search([b"7", b"10", b"11", b"12", b"1"], hit, items)
    assert hit.tolist() == [False, True, True, True, False] and items == {"y"}
