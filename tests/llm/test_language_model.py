"""The backoff model against one in plain Python that holds all counts in dictionaries."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.llm import blocks, language_model


class PlainModel:
    """P(word | words before it) by recursion; a document's first word follows an end."""

    def __init__(self, texts, order):
        self.after = [defaultdict(Counter) for _ in range(order)]
        for own in texts:
            padded = [b"", *own]
            for i in range(1, len(padded)):
                for n in range(min(order, i + 1)):
                    self.after[n][tuple(padded[i - n:i])][padded[i]] += 1
        seen = [Counter(c for counts in level.values() for c in counts.values()) for level in self.after]
        self.discounts = [language_model.discounts(np.array([s[r] for r in range(1, 7)], float)) for s in seen]

    def probability(self, before, word):
        counts, d = self.after[len(before)].get(before), self.discounts[len(before)]
        if not counts:
            return self.probability(before[1:], word)
        kept, total = sum(d[min(c, 6)] * c for c in counts.values()), sum(counts.values())
        total += kept == total
        if word in counts:
            return d[min(counts[word], 6)] * counts[word] / total
        left = 1 - kept / total
        return left * self.probability(before[1:], word) / (1 - sum(self.probability(before[1:], w) for w in counts)) if before else left


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_backoff_model(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(language_model, "BUCKET_TEXT", 5000)
    monkeypatch.setattr(language_model, "CONTEXT_SHARE", 7)
    rng = random.Random(order)
    texts = [None, "", " \n", "A", "a", "a b", "never seen elsewhere"] + ["a b a b c"] * 12
    texts += [" ".join(f"w{int(rng.paretovariate(0.8)) % 50}" for _ in range(rng.randrange(60))) for _ in range(120)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, score string").repartition(2)
    found = {r.doc_id: r for r in language_model.score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1, order=order).collect()}
    tokens = {k: [*(t or "").encode().lower().split(), b""] for k, t in enumerate(texts)}
    train = [own for k, own in tokens.items() if zlib.crc32(str(k).encode()) % 5 != 1]
    model, words = PlainModel(train, order), Counter(w for own in train for w in own)
    total = sum(words.values())
    for before in ((), (b"",), (b"a",), (b"", b"a"), (b"a", b"b"), (b"a", b"b", b"a")):
        if len(before) < order:
            assert sum(model.probability(before, w) for w in [*words, b"unknown"]) == pytest.approx(1)
    assert len(found) == len(texts)
    for k, own in tokens.items():
        row, padded = found[k], [b"", *own]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (zlib.crc32(str(k).encode()) % 5 == 1, len(own), total)
        assert row.n_known == sum(w in words for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + .5) / (total + .5 * (len(words) + 1))) for w in own))
        logs = [math.log10(model.probability(tuple(padded[max(0, i - order + 1):i]), padded[i])) for i in range(1, len(padded))]
        assert row.score == pytest.approx(sum(logs))


def test_discounts_are_good_turing_estimates():
    # Numbers of words and of pairs seen 1 to 6 times in a corpus with copies: more were seen 5 times than a power law gives.
    for seen in ([200_420, 57_120, 23_804, 13_644, 12_859, 6_775], [184_712, 23_127, 5_984, 1_951, 2_262, 607]):
        found, common = language_model.discounts(np.array(seen, float)), 6 * seen[5] / seen[0]
        turing = [((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common) for r in range(1, 6)]
        assert [k for k in range(5) if found[k + 1] != pytest.approx(turing[k])] == [3] and turing[3] > 1
        assert found[0] == 0 and found[6] == 1 and all(0 < d < 1 for d in found[1:6])
    for seen in ([0] * 6, [3, 0, 0, 0, 0, 0], [1, 2, 3, 4, 5, 6], [5, 30, 2, 1, 0, 0]):
        assert all(0 < d < 1 for d in language_model.discounts(np.array(seen, float))[1:6])


def test_language_model_adds_up_counts_beyond_32_bits(monkeypatch):
    monkeypatch.setattr(language_model, "CONTEXT_SHARE", 1 << 50)
    row = pa.RecordBatch.from_pylist([{"id": {"id": 1, "training": True}, "text": "a b a c a b"}])
    own = language_model._Block(pa.Table.from_batches(blocks.pack([row])), 1)

    def scores(times):
        """The text's scores in a corpus of two blocks that each hold it so many times."""
        def added(sent, add):
            (bucket, *columns, counts), = sent
            many = language_model._counts(pa.table({"counts": [counts]}), "counts").astype(np.int64) * times
            names = ("words", "sizes", "last", "totals")
            sent = pa.table({"block": [1, 2], "bucket": [bucket] * 2, **{n: pa.array([c] * 2, pa.binary()) for n, c in zip(names, columns)},
                             "counts": [language_model._small(many)] * 2})
            answers = add(sent).to_pylist()
            whole = np.frombuffer(answers[0]["counts"], np.int64).astype(float)
            return whole, {bucket: tuple(answers[1][c] for c in ("counts", "seen", "mass"))}

        (*seen, total, types), found = added(own.send_words(), language_model._add_words)
        answers, levels = [found], [language_model.Level(np.array(seen), int(total), int(types))]
        none = np.zeros(0, np.uint64), np.zeros((0, language_model.DISCOUNTED + 1)), np.zeros(0)
        for order in (2, 3):
            shorter, p = own.known(answers, levels, [none] * order)
            longer = language_model._LongerGrams(own, shorter, order, levels[0])
            seen, found = added(longer.send(p), language_model._add_grams(order, levels[0], 1))
            answers.append(found)
            levels.append(language_model.Level(seen))
        return np.log10(own.known(answers, levels, [none] * order)[1])

    assert scores(3_000_000_000) == pytest.approx(scores(3_000_000), abs=1e-5)
