"""Tokens, boilerplate markers, lines and word rankings on texts made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelens.functions import text as T
from ridelens.operators import text


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first().r


def test_token_rules(spark):
    assert _one(spark, T.tokens, "Don't") == ["don't"]
    assert _one(spark, T.tokens, "don’t") == ["don", "t"]
    assert _one(spark, T.tokens, "café a1b x--y") == ["caf", "a", "b", "x", "y"]
    assert _one(spark, T.tokens, "'tis ''") == ["'tis", "''"]
    # Dotted capital I lower-cases to i plus a combining dot, which separates.
    assert _one(spark, T.tokens, "İstanbul STRASSE ß") == ["i", "stanbul", "strasse"]


def test_marker_stripping(spark):
    assert _one(spark, T.strip_boilerplate, "h *** START OF X *** body *** END OF X *** f") == " body "
    assert _one(spark, T.strip_boilerplate, "h ***START OF X*** body") == "h ***START OF X*** body"
    assert _one(spark, T.strip_boilerplate, "*** END OF a *** START OF b *** c") == ""
    assert _one(spark, T.strip_boilerplate, "*** START OF x *** END OF y") == ""
    assert _one(spark, T.strip_boilerplate, "***START OF THE\nBOOK***body\r\n***END OF THE BOOK***") == "body\r\n"
    assert _one(spark, T.strip_boilerplate, "*** start of x *** body *** end of x ***") == \
        "*** start of x *** body *** end of x ***"
    assert _one(spark, T.strip_boilerplate, "x **** START OF y *** z *** END OF") == " z "


def test_line_splitting(spark):
    assert _one(spark, T.split_lines, "a\r\nb\rc\nd e\x0cf\n") == ["a", "b", "c", "d", "e", "f"]
    assert _one(spark, T.split_lines, "a\n\nb") == ["a", "", "b"]
    assert _one(spark, T.split_lines, "a\n\n") == ["a", ""]
    assert _one(spark, T.split_lines, "") == []
    assert _one(spark, T.split_lines, "\n") == [""]


def test_bom(spark):
    assert _one(spark, T.drop_bom, "﻿﻿x") == "﻿x"
    assert _one(spark, T.drop_bom, "x﻿") == "x﻿"


def test_stop_words():
    assert len(T.STOP_WORDS) == 90 == len(set(T.STOP_WORDS))


def _books(spark):
    # Invented texts for the test.
    return spark.createDataFrame([
        (1, "﻿head *** START OF B *** the cat and the dog, the cat! *** END OF B *** tail"),
        (2, "zebra zebra cat a b I i"),
        (3, ""),
    ], "book_id bigint, text string")


def test_counts_ranks_and_totals(spark):
    stripped = text.strip_boilerplate(_books(spark))
    counts = {r.word: r["count"] for r in text.word_count(stripped).collect()}
    assert counts == {"the": 3, "cat": 3, "and": 1, "dog": 1, "zebra": 2, "a": 1, "b": 1, "i": 2}
    totals = text.corpus_totals(text.word_count(stripped)).first()
    assert (totals.distinct_words, totals.total_words) == (8, 14)
    top = [(r.word, r["count"]) for r in text.top_words(text.word_count(stripped), n=2).collect()]
    assert top == [("cat", 3), ("zebra", 2)]
    by_book = text.top_words_by_book(text.word_count_by_book(stripped), n=5).collect()
    assert [(r.book_id, r.rank, r.word) for r in by_book if r.book_id == 1] == [(1, 1, "cat"), (1, 2, "dog")]
    bt = {r.book_id: (r.lines, r.total_words, r.distinct_words) for r in text.book_totals(stripped).collect()}
    assert bt == {1: (1, 7, 4), 2: (1, 7, 5), 3: (0, 0, 0)}
    df = {r.word: (r.books, r["count"]) for r in text.word_document_frequency(text.word_count_by_book(stripped)).collect()}
    assert df["cat"] == (2, 3) and df["the"] == (1, 3)


def test_positions_keep_gaps(spark):
    toks = text.tokenize(text.strip_boilerplate(_books(spark)))
    kept = text.drop_stop_words(toks).filter("book_id = 2").orderBy("position").collect()
    assert [(r.position, r.word) for r in kept] == [(0, "zebra"), (1, "zebra"), (2, "cat")]


def test_marker_audit(spark):
    audit = {r.book_id: r for r in text.book_marker_audit(_books(spark)).collect()}
    a = audit[1]
    assert (a.has_bom, a.has_start, a.has_end, a.stripped) == (True, True, True, True)
    assert a.raw_chars == len(_books(spark).first().text) - 1
    assert a.kept_chars == len(" the cat and the dog, the cat! ")
    assert (audit[2].has_start, audit[2].stripped, audit[2].kept_chars) == (False, False, audit[2].raw_chars)
