"""Corpus operators against plain Python on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelens.llm import (blocks, decontamination, language_model, licences, mixing, personal_data, quality, repeats, simhash,
                          tokens, warc)

SCHEMA = "doc_id bigint, text string, source string, id string, size string, spans string"
PASSAGE = " ".join(f"passage{k} of shared words" for k in range(12))
#: Invented texts: NULL, empty, blank, one word, copies, near copies, a shared passage, long runs.
TEXTS = [None, "", " \n\t ", "word", "word", "Ein Satz über Füße.\nEin Satz über Füße.\n\nzwei", PASSAGE, PASSAGE, PASSAGE + " end",
         "before " + PASSAGE + " after " + PASSAGE, "a b c d e " * 40, "x" * 3000, "7" * 3000, "é" * 500 + PASSAGE[:300],
         " ".join(f"w{k * k % 97}" for k in range(3000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 5 == 4 else f"s{k % 3}", "clash", "clash", "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture
def many_blocks(monkeypatch):
    """Blocks and buckets so small that every comparison crosses several of them."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(repeats, "BUCKET_TEXT", 5000)


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def text(k):
    return TEXTS[k] or ""


def test_token_counts_equal_the_tokenizer_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for k, row in by_id(tokens.count_tokens(docs, path, limit=100)).items():
        n = len(library.encode(text(k), add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text(k).encode()), n, n > 100)
    counter = tokens.TokenCounter(open(path, encoding="utf-8").read())
    for sample in ("<|endoftext|>a<|startoftext|> b<|endoftext", "ΑΣ ΣΑΣ İI", "it's we'LL 12 ½ é 中文 x"):
        assert counter.tokens(sample) == len(library.encode(sample, add_special_tokens=False).ids)


def test_simhash_groups_equal_all_pairs(docs):
    found = by_id(simhash.near_duplicates(docs))
    prints = {}
    for k in range(len(TEXTS)):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text(k)))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[k].fingerprint % (1 << 64) == prints[k]
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {k: r.component_id for k, r in found.items()} == root
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(root.values())


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    copied, other, third = (" ".join(f"{w}{k}" for k in range(50)) for w in ("copied", "other", "third"))
    rows = [(1, copied), (1, copied), (2, copied), (None, copied), (2, other), (None, third), (None, third)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, copied), (2, other), (None, third)])


def test_star_links_connect_exactly_the_near_fingerprints(spark):
    import random
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:20]:
        for flips in (1, 3, 4, 5):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint bigint")).collect()
    assert all(0 < ((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links)
    group = {p: p for p, in signed}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p
    for a, b in links:
        group[top(a)] = top(b)
    for a, in signed:
        for b, in signed:
            if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                assert top(a) == top(b)


def test_order_of_names_is_exact_where_upper_bits_are_equal():
    names = np.array([1 << 63, 3, 1, (1 << 63) + 1, 2, 3, 1 << 63, 1], np.uint64)
    assert repeats._by_name(names).tolist() == np.argsort(names, kind="stable").tolist()


def test_repeated_bytes_equal_brute_force(docs, many_blocks):
    found = by_id(repeats.remove_repeats(docs, length=200))
    texts = [text(k).encode() for k in range(len(TEXTS))]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for k, t in enumerate(texts):
        gone = set()
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert found[k].kept == bytes(b for i, b in enumerate(t) if i not in gone)
        assert found[k].n_bytes == len(t) and {i for s in found[k].spans for i in range(s.start, s.end)} == gone


def test_contamination_finds_windows_and_short_items(spark, docs):
    items = [(1, PASSAGE), (2, "Zwei"), (3, None), (None, "a b c d e a b c d e a b"), (2, "never there")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for windows in (10, 1_000_000):
        found = by_id(decontamination.find_contamination(docs, benchmark, block_windows=windows))
        assert {k: (r.n_hit, r.item_ids) for k, r in found.items() if r.n_hit} == {
            5: (1, ["2"]), 6: (48, ["1"]), 7: (48, ["1"]), 8: (48, ["1"]), 9: (96, ["1"]), 10: (200, [""]),
            13: (len(PASSAGE[:300].split()) - 1 - (PASSAGE[300] != " "), ["1"])}
    kept = decontamination.decontaminate(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4, 11, 12, 14} and kept.columns == docs.columns
    cut = by_id(decontamination.decontaminate(docs, benchmark, remove="spans"))
    assert cut[9].text == "before  after " and cut[0].text is None and cut[14].text == TEXTS[14]


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers; the card and account numbers are well-known test values.
    rows = [(1, "é mail a.b@c.org, x@y 10.0.0.256 or 10.0.0.1!"), (2, "card 4111 1111 1111 1111 not 4111 1111 1111 1112"),
            (3, "call +1 (555) 010-9999 or +12"), (4, "IBAN GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32"),
            (5, None), (6, ""), (7, "a@b.c_d@e.f"), (8, "amex 378282246310005"), (9, "order 378282246310005"), (10, "1" * 20000 + "@" * 50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r[0]: [tuple(s)[:3] for s in r[1]] for r in personal_data.with_personal_data(docs).select("doc.doc_id", "spans").collect()}
    assert found == {1: [("email", 7, 16), ("ip", 36, 44)], 2: [("card", 5, 24)], 3: [("phone", 5, 22)], 4: [("iban", 5, 32)], 5: [], 6: [],
                     7: [("email", 0, 5), ("email", 5, 11)], 8: [("short_card", 5, 20)], 9: [], 10: []}
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[1] == "é mail <EMAIL>, x@y 10.0.0.256 or <IP>!" and masked[5] is None and masked[7] == "<EMAIL><EMAIL>"


def test_mixture_meets_targets(spark):
    rows = [(k, "w " * (k % 40 + 1), f"s{k % 4}" if k % 3 else "big") for k in range(3000)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    chosen = mixing.copies(docs, bucket_rows=100)
    assert chosen.agg(F.sum("size")).first()[0] == sum(len((t or "").split()) for _, t, _ in rows)
    for source in chosen.groupBy("doc.source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                                   F.max("copies").alias("most")).collect():
        assert source.taken == pytest.approx(source.target, rel=0.02, abs=1) and source.most <= 2
    again = lambda: Counter(r.doc_id for r in mixing.mix(docs, bucket_rows=100).collect())
    assert again() == again() == Counter({r[0]: r[1] for r in chosen.filter("doc.doc_id IS NOT NULL").select("doc.doc_id", "copies").collect() if r[1]})


def test_quality_rules_separate_held_out_rows(spark):
    # Invented prose and invented junk, told apart by symbols.
    good = [(k, " ".join(f"word{(k * 31 + j * j) % 1009}" for j in range(30 + k % 50)), 1) for k in range(300)]
    bad = [(k, " ".join(f"junk{(k * 17 + j * j) % 997}$$$" for j in range(30 + k % 50)), 0) for k in range(300, 400)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    labels = rows.filter("doc_id % 2 = 0").select("doc_id", "quality")
    found = by_id(quality.judge(rows.drop("quality"), labels))
    assert all(found[k].kept == (k < 300) for k in range(400))
    kept = quality.keep_good(rows, labels)
    assert kept.columns == rows.columns and kept.count() == 300
    assert by_id(quality.judge(rows, labels.limit(0)))[399].kept


def test_quality_rules_learn_from_one_document_per_labelled_id(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality, "learn_rules", lambda values, bad: learned.append(bad.tolist()) or [])
    rows = spark.createDataFrame([(1, f"text {'again ' * k}") for k in range(20)] + [(2, "other text")], "doc_id bigint, text string")
    quality.fit(rows, spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int"))
    assert learned == [[False, True]]


def test_text_statistics(docs):
    row = by_id(quality.with_statistics(docs))
    assert tuple(row[0])[1:] == (0,) * 7 and tuple(row[2])[1:] == (0,) * 7
    assert tuple(row[5])[1:] == (9, 36, 0, 1, 0, 6, 3)
    assert row[10].n_repeat_words == 200 and quality.text_statistics(b"a#|b <\nx\nx")[:4] == (4, 7, 3, 1)


def test_licences(spark):
    rows = [(1, "prose about nothing\nReleased under the MIT license\nmore"), (2, None), (3, "one"), (4, "licensed under the sun and the moon"),
            (5, dict(licences.TEMPLATES)["ISC"].replace(" for any ", "\nfor any "))]
    found = by_id(licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {k: [x.name for x in r.licences] for k, r in found.items()} == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["ISC"]}


def test_licences_are_told_from_close_relatives():
    known = licences.Templates(licences.TEMPLATES, licences.MIN_LIKENESS)
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    stated = {"This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0-only",
              "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0-only",
              notice: "GPL-3.0-or-later", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
              "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0"}
    assert {text: list(known.scan(text.encode())) for text in stated} == {text: [name] for text, name in stated.items()}
    assert {"BSD-2-Clause", "BSD-3-Clause", "AGPL-3.0-only", "LGPL-2.1-only"} <= {
        name for name, text in licences.TEMPLATES if len(text) > 400 and name in known.scan(text.encode())}


def test_licences_within_longer_lines():
    known = licences.Templates(licences.TEMPLATES, licences.MIN_LIKENESS)
    find = lambda text: sorted(known.scan(text.encode()))
    assert find("Copyright (c) 2020 Jane Doe. Released under the MIT License.") == ["MIT"]
    assert find("a b c " * 300 + "it is licensed under the Apache License, Version 2.0, or released under the MIT License, " + "d e " * 300) \
        == ["Apache-2.0", "MIT"]
    assert find("This work is licensed under the sun and the moon, says the GNU General Public License primer") == []
    assert all(set(known.scan(text.encode())) == {name} for name, text in licences.TEMPLATES)


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "text " * 50
    rows = [(5, "http://a/ä b", page), (2, None, page), (9, "http://c", None), (4, "u", "short"), (3, "u", "short"), (7, "d", "é" * 70000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, f"file:{tmp_path}", frame_bytes=1000, archive_bytes=500)
    found = by_id(warc.read_records(index), "record_id")
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[str(page_id)]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "2") if page_id == 5 else ("response", None))
        assert row.payload == (None if page_id == 5 else payload)
    assert [r.record_id for r in warc.read_records(index.filter("record_id = '7'")).collect()] == ["7"]


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for result in (tokens.count_tokens(none, path), simhash.near_duplicates(none), quality.judge(none, labels), mixing.mix(none),
                   repeats.remove_repeats(none), language_model.score(none, F.lit(True)), personal_data.mask(none),
                   licences.find_licences(none), decontamination.decontaminate(none, benchmark)):
        assert result.count() == 0
    assert decontamination.decontaminate(docs, benchmark).count() == len(TEXTS)
