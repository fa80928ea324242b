"""Spelling variants against comparing all words, with trees and cells so small that every path is used."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if n >= min_count and len(w) >= min_length}
    found = {}
    for word, n in counts.items():
        close = [w for w in counts if near(w, word)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        found[word] = [form, None, n, len(close), counts.get(form)]
    for word, own in found.items():
        while found[word][0]:
            word = found[word][0]
        own[1] = word
    return {w: tuple(own) for w, own in found.items()}


def some_words(seed, alphabet, lengths, n):
    rng = random.Random(seed)
    words = []
    while len(words) < n:
        word = "".join(rng.choice(alphabet) for _ in range(rng.choice(lengths)))
        for k in range(rng.choice([1, 1, 3])):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", word[at], rng.choice(alphabet), word[at] + rng.choice(alphabet)]) + word[at + 1:]] * 3 ** rng.randrange(5)
        words += [word] * 4 ** rng.randrange(5)
    return words


@pytest.mark.parametrize("alphabet, cell, box, alike", [("abcdefghijklmnopqrstuvwxyzéß", 20, 3, 10), ("acgt", 12, 4, 5), ("ab", 9, 2, 3),
                                                       ("acgt", 10_000, 48, 2048), ("abcö東😀", 30, 5, 1000)])
def test_variants_equal_comparing_all_words(spark, monkeypatch, alphabet, cell, box, alike):
    words = some_words(cell, alphabet, (4, 5, 6, 9), 6000)
    rows = spark.createDataFrame([(w, None) for w in words] + [(None, 1), ("", 2)], "word string, n int").repartition(3)
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 100)
    with monkeypatch.context() as m:
        m.setattr(spelling, "BOX_WORDS", box)
        m.setattr(spelling, "_ALIKE_WORDS", alike)
        local = np.array(sorted({w for w in words if len(w) == 5})), np.array(sorted({w for w in words if len(w) == 6}))
        for visitors, same in ((local[0], True), (local[1], False)):
            a, b = spelling.near_pairs(local[0], visitors, same)
            pairs = {(visitors[i], local[0][j]) for i, j in zip(a, b)}
            assert len(pairs) == len(a) and pairs == {(v, w) for v in visitors for w in local[0] if near(v, w)}
    found = spelling.spelling_variants(rows, min_length=5, min_count=2, ratio=3).collect()
    expected = variants(words, 5, 2, 3)
    assert len(found) == len(expected) and {r.word: tuple(r)[1:] for r in found} == expected


def test_words_of_texts(spark):
    texts = [None, "", "12 _", "Über-FALL l'Été\nÉ×÷x", "a" * 50_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id int, text string, word string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter((i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for _ in range(2))
    assert Counter((r.id, r.word) for r in spelling.letter_words(docs).collect()) == expected


def test_no_words_and_very_long_words(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling.spelling_variants(none).count() == 0
    long = "ab" * 30_000
    rows = spark.createDataFrame([(long,)] * 30 + [(long[1:],)] * 2 + [(None,)], "word string")
    found = {len(r.word): (r.form == long, r.root == long, r.n_near) for r in spelling.spelling_variants(rows.select(F.col("word"))).collect()}
    assert found == {60_000: (False, True, 1), 59_999: (True, True, 1)}
