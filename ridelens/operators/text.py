"""Corpus operators: boilerplate stripping, lines, tokens and word counts.

A document is one row holding its whole text. Per-document work (stripping,
splitting, tokenizing, per-book totals) is row-local and needs no shuffle;
corpus counts are grouped aggregates whose partial step collapses frequent
words inside each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import text as T
from ridelens.functions.numeric import round_half_up
from ridelens.sources.workspace import scratch_table

ID = "book_id"


def without_bom(books: DataFrame, id_col: str = ID) -> DataFrame:
    """(id, text) with one leading U+FEFF removed from each text."""
    return books.select(F.col(id_col), T.drop_bom("text").alias("text"))


def strip_boilerplate(books: DataFrame, id_col: str = ID) -> DataFrame:
    """(id, text) keeping only the text between the START OF and END OF markers when both exist."""
    return books.select(F.col(id_col), T.strip_boilerplate(T.drop_bom("text")).alias("text"))


def split_lines(docs: DataFrame, id_col: str = ID) -> DataFrame:
    """One row per line: (id, position from 0, line without its break)."""
    return docs.select(F.col(id_col), F.posexplode(T.split_lines("text")).alias("position", "line")) \
        .select(id_col, F.col("position").cast("int").alias("position"), "line")


def tokenize(docs: DataFrame, id_col: str = ID) -> DataFrame:
    """One row per token: (id, position from 0 in text order, lower-case word)."""
    return docs.select(F.col(id_col), F.posexplode(T.tokens("text")).alias("position", "word")) \
        .select(id_col, F.col("position").cast("int").alias("position"), "word")


def drop_stop_words(tokens: DataFrame, stop_words=T.STOP_WORDS, min_length: int = 2) -> DataFrame:
    """Tokens that are not stop words and are at least ``min_length`` characters; positions keep gaps."""
    return tokens.filter(T.is_ranked_word("word", stop_words, min_length))


def words(docs: DataFrame) -> DataFrame:
    """One row per token, without positions (cheaper when only counts are needed)."""
    return docs.select(F.explode(T.tokens("text")).alias("word"))


def word_count(docs: DataFrame) -> DataFrame:
    """(word, count) over the whole corpus, stop words included."""
    return words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_book(docs: DataFrame, id_col: str = ID) -> DataFrame:
    """(id, word, count) per document, stop words included."""
    toks = docs.select(F.col(id_col), F.explode(T.tokens("text")).alias("word"))
    return toks.groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("count"))


def corpus_totals(counts: DataFrame) -> DataFrame:
    """distinct_words and total_words of a (word, count) table; 0 and 0 when empty."""
    return counts.agg(F.count(F.lit(1)).alias("distinct_words"),
                      F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words"))


def top_words(counts: DataFrame, n: int = 20, stop_words=T.STOP_WORDS, min_length: int = 2) -> DataFrame:
    """The ``n`` most frequent ranked words, count descending then word ascending."""
    kept = counts.filter(T.is_ranked_word("word", stop_words, min_length))
    return kept.orderBy(F.desc("count"), F.asc("word")).limit(n)


def top_words_by_book(counts_by_book: DataFrame, n: int = 10, id_col: str = ID,
                      stop_words=T.STOP_WORDS, min_length: int = 2) -> DataFrame:
    """Per document, ranks 1..n of its ranked words by count descending then word.

    The window partitions by document, and a document's distinct words are
    bounded by its own length.
    """
    kept = counts_by_book.filter(T.is_ranked_word("word", stop_words, min_length))
    w = Window.partitionBy(id_col).orderBy(F.desc("count"), F.asc("word"))
    ranked = kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(id_col, F.col("rank").cast("int").alias("rank"), "word", "count")


def distinctive_words_by_book(counts_by_book: DataFrame, n: int = 10, id_col: str = ID,
                              stop_words=T.STOP_WORDS, min_length: int = 2) -> DataFrame:
    """Per document, its ``n`` ranked words of highest count per document that uses them.

    Document frequencies are counted first, so a common word is one row of the join
    side it repeats in, and Spark splits that side where it is skewed.
    """
    kept = counts_by_book.filter(T.is_ranked_word("word", stop_words, min_length))
    scored = kept.join(word_document_frequency(kept).select("word", "books"), "word").withColumn(
        "score", F.col("count") / F.col("books"))
    w = Window.partitionBy(id_col).orderBy(F.desc("score"), F.asc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(id_col, F.col("rank").cast("int").alias("rank"), "word", "count", "books", "score")


def book_totals(docs: DataFrame, id_col: str = ID) -> DataFrame:
    """Per document: lines, total tokens and distinct tokens, computed row-locally."""
    toks = T.tokens("text")
    return docs.select(
        F.col(id_col),
        F.size(T.split_lines("text")).cast("bigint").alias("lines"),
        F.size(toks).cast("bigint").alias("total_words"),
        F.size(F.array_distinct(toks)).cast("bigint").alias("distinct_words"),
    )


def word_document_frequency(counts_by_book: DataFrame) -> DataFrame:
    """Per word: number of documents using it and total occurrences."""
    return counts_by_book.groupBy("word").agg(F.count(F.lit(1)).alias("books"),
                                              F.sum("count").alias("count"))


def book_marker_audit(books: DataFrame, id_col: str = ID) -> DataFrame:
    """Per document: BOM present, which markers were found, and code points before/after stripping."""
    raw = T.drop_bom("text")
    has_start = T.start_marker_end(raw) > 0
    has_end = T.end_marker_begin(raw) > 0
    return books.select(
        F.col(id_col),
        T.has_bom("text").alias("has_bom"),
        has_start.alias("has_start"),
        has_end.alias("has_end"),
        (has_start & has_end).alias("stripped"),
        F.length(raw).cast("bigint").alias("raw_chars"),
        F.length(T.strip_boilerplate(raw)).cast("bigint").alias("kept_chars"),
    )


def approx_corpus_totals(docs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++, ~1% standard error) and exact total tokens."""
    return words(docs).agg(F.approx_count_distinct("word", relative_sd).alias("distinct_words"),
                           F.count(F.lit(1)).alias("total_words"))


def phrases(docs: DataFrame, stop_words=T.STOP_WORDS, min_count: int = 2) -> DataFrame:
    """Pairs of neighbouring words that occur together more often than chance, with a likelihood-ratio score.

    ``score`` is twice the log-likelihood ratio of the pair's 2 x 2 table, rounded to 2
    decimals. Pairs with a stop word or a one-letter word are left out, but count
    towards how often each word begins or ends a pair. Pairs are summed before any
    join, and those that can't be phrases go first.
    """
    own = T.tokens("text")
    pairs = docs.select(F.explode(F.arrays_zip(F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))).alias("word"),
                                               F.slice(own, 2, F.greatest(F.size(own), F.lit(0))).alias("next_word"))).alias("pair"))
    counts = scratch_table(docs.sparkSession, pairs.groupBy("pair.word", "pair.next_word").agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    total = F.lit(counts.agg(F.sum("count")).first()[0] or 0).cast("double")
    begins = counts.groupBy("word").agg(F.sum("count").alias("r"))
    ends = counts.groupBy("next_word").agg(F.sum("count").alias("c"))
    kept = counts.filter((F.col("count") >= min_count) & T.is_ranked_word("word", stop_words) & T.is_ranked_word("next_word", stop_words))
    k, r, c = (F.col(name).cast("double") for name in ("count", "r", "c"))
    term = lambda x, a, b: F.when(x > 0, x * F.log(x * total / (a * b))).otherwise(0.0)
    ratio = term(k, r, c) + term(r - k, r, total - c) + term(c - k, total - r, c) + term(total - r - c + k, total - r, total - c)
    return kept.join(begins, "word").join(ends, "next_word").filter(k * total > r * c).select(
        "word", "next_word", "count", round_half_up(2 * ratio).alias("score"))
