"""Frequent words with bounded count error, from mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import text as T


def approx_top_words(docs: DataFrame, n: int = 20, relative_error: float = 0.0005,
                     stop_words=T.STOP_WORDS, min_length: int = 2) -> DataFrame:
    """Up to ``n`` words with counts within ``relative_error`` x tokens of exact.

    Stop words and short words are removed before counting, so the error is
    relative to the remaining tokens. Each partition keeps a sketch of fixed size,
    however large the vocabulary grows. Ordered by estimated count, then word.
    """
    # A sketch is off by at most 3.5 / (its slots) of all tokens, and three quarters of the slots hold words.
    tracked = max(n, math.ceil(0.75 * 3.5 / relative_error))
    words = docs.select(F.explode(T.tokens("text")).alias("word"))
    kept = words.filter(T.is_ranked_word("word", stop_words, min_length))
    top = kept.agg(F.expr(f"approx_top_k(word, {n}, {tracked})").alias("top")).select(F.inline("top"))
    return top.select(F.col("item").alias("word"), "count").orderBy(F.desc("count"), F.asc("word"))
