"""Personal data against Python's own regular expressions, and in texts with very many spans."""

import random
import re
import time

import pytest

from ridelens.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
            "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
#: Invented pieces that come close to addresses and numbers.
PIECES = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "+49 (30) 123-4567", "+1", "a.b@c.de", "x@y", "@", ".", " ", "\n",
          "é", "😀", "7", "0", "-", "+", "mail", "card 378282246310005", "GB82 WEST 1234 5698 7654 32"]


def valid(kind, v):
    digits = [int(c) for c in re.sub("[^0-9]", "", v)]
    if kind == "ip":
        return all(int(x) <= 255 for x in v.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def masked(text, spans):
    out, at = [], 0
    for start, _, end, kind in sorted((s["start"], -s["end"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


@pytest.mark.parametrize("group, part", [(64, 1024), (2, 3)])
def test_random_texts_equal_plain_expressions(spark, monkeypatch, group, part):
    monkeypatch.setattr(personal_data, "GROUP", group)
    monkeypatch.setattr(personal_data, "PART", part)
    rng = random.Random(group)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.choice([1, 3, 8, 60]))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc.doc_id: r.spans for r in personal_data.with_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        own = [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in found[i] if s.kind in PATTERNS] == own
    for r in personal_data.mask(docs).collect():
        assert r.text == masked(texts[r.doc_id], found[r.doc_id])


def test_time_grows_with_the_number_of_spans(spark):
    def seconds(n):
        text = " ".join(f"10.{k // 250 % 250}.{k % 250}.7 user{k}@example.org" for k in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
        start = time.perf_counter()
        assert personal_data.mask(docs).first().text == " ".join(["<IP> <EMAIL>"] * n)
        return time.perf_counter() - start

    seconds(500)
    few, many = seconds(2500), seconds(50_000)
    assert many < 20 * 2 * max(few, 0.5)
