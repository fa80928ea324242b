"""Web archives against choosing revisits in plain Python, rows without ids and empty tables included."""

import hashlib
import random

from ridelens.llm import warc


def test_revisits_and_rows_without_ids(spark, tmp_path):
    rng = random.Random(5)
    payloads = [None, "", "short", "é" * 49 + "x", "é" * 50, *(f"<p>{k}</p>" * 40 for k in range(6))]
    rows = [(k if rng.random() < 0.9 else None, rng.choice([None, f"http://a/{k}"]), rng.choice(payloads), "clash") for k in rng.sample(range(900), 300)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, refers_to string").repartition(7)
    found = warc.read_records(warc.write_archives(pages, f"file:{tmp_path}", frame_bytes=2000, archive_bytes=3000)).collect()
    first: dict = {}
    for page, _, html, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        if len((html or "").encode()) >= 100:
            first.setdefault(html, page)
    expected = []
    for page, url, html, _ in rows:
        payload = (html or "").encode()
        refers = str(first[html]) if page is not None and first.get(html, page) != page else None
        expected.append((None if page is None else str(page), url, "revisit" if refers else "response", refers,
                         hashlib.sha256(payload).hexdigest(), len(payload), None if refers else payload))
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in found), key=key) == sorted(expected, key=key)


def test_an_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id int, url string, html string")
    assert warc.read_records(warc.write_archives(none, f"file:{tmp_path}")).count() == 0
