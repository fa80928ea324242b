"""Best-fit decreasing: equal to placing pieces one by one, and pieces that give every document back."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(lengths, capacity):
    """How full sequences get if every piece goes to the tightest open one, longest first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if not fitting:
            rooms.append(capacity)
            fitting = [(capacity, len(rooms) - 1)]
        i = min(fitting)[1]
        rooms[i] -= length
    return Counter(capacity - room for room in rooms)


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_placing_pieces_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 10, 64, 100])
    lengths = [rng.randint(1, capacity) if rng.random() < 0.7 else 1 + capacity // 3 for _ in range(rng.choice([0, 1, 40, 300]))]
    contents = defaultdict(dict)
    for length, number, sequence, each, offset in (runs := packing.best_fit_decreasing(Counter(lengths), capacity)):
        later = [r[1] for r in runs if r[0] == length and r[1] > number]
        for i in range(min(later, default=lengths.count(length)) - number):
            contents[sequence + i // each][offset + i % each * length] = length
    for own in contents.values():
        assert all(at + own[at] in own or at == max(own) for at in own) and 0 in own
    assert Counter(sum(own.values()) for own in contents.values()) == one_by_one(lengths, capacity)


def check_sequences(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for own in by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pieces_give_every_text_back(spark):
    texts = [None, "", "  \n ", "one", "One, two.", "naïve Übung 東京 don't", "x<|endoftext|>y <|startoftext|>", "a\x1cb c d", "H̱ ẖ İ",
             "word " * 5000, "word " * 5000, "unbroken" * 3000, "Wait... what?! e.g. U.S.A., a.,b é, 3.5;x 's. don't.", "ΑΣ ΟΔΟΣ", "\x01 \x01\x01"]
    docs = spark.createDataFrame([(i % 12 or None, t, i) for i, t in enumerate(texts)], "doc_id int, text string, length int")
    pieces = packing.token_pieces(docs.select(F.col("length").alias("doc_id"), "text"), VOCABULARY, capacity=100, end_id=1)
    placed = packing.place(pieces, capacity=100).collect()
    tokenizer, own = Tokenizer.from_file(VOCABULARY), defaultdict(dict)
    for r in placed:
        own[r.doc_id][r.start] = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert r.length == len(own[r.doc_id][r.start]) and r.start == 100 * r.piece
    for i, text in enumerate(texts):
        ids = [x for start in sorted(own[i]) for x in own[i][start]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(len(own[i][start]) == 100 for start in sorted(own[i])[:-1])
    fewest = -(-sum(r.length for r in placed) // 100)
    assert check_sequences(placed, 100) == sum(one_by_one([r.length for r in placed], 100).values()) >= fewest
    assert packing.token_pieces(docs, VOCABULARY).count() >= len(texts)  # NULL and repeated ids, clashing names


def test_a_text_encoded_in_parts(monkeypatch):
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    text = "The quick brown fox, jumping over it; über 12 fences.\n" * 20
    texts = pa.array(["", text, "x.y!?", text[:70], "", text])
    expected = [np.array(ids, "<u4").tobytes() for ids in encoder._encode(texts.to_pylist())]
    assert encoder.apart and encoder.encode(texts) == expected
    monkeypatch.setattr(packing, "PART_BYTES", 100)
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    assert encoder.encode(texts) == expected and encoder.encode(texts[2:]) == expected[2:]


def test_rows_that_fit_nowhere_and_clashing_names(spark):
    rows = spark.createDataFrame([(5, 1, "a"), (None, 2, None), (0, 3, "c"), (11, 4, "d"), (5, 5, "e"), (10, 6, "f")],
                                 "length int, row int, size string")
    placed = {r.row: r for r in packing.place(rows, 10).collect()}
    assert [placed[i].sequence_id is None for i in range(1, 7)] == [False, True, True, True, False, False]
    assert placed[1].sequence_id == placed[5].sequence_id != placed[6].sequence_id
    assert {placed[1].offset, placed[5].offset} == {0, 5} and placed[3].size == "c"
    assert packing.place(rows.limit(0), 10).count() == 0
