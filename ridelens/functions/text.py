"""Column expressions over plain-text documents.

All of them are JVM built-ins (string search, regex extraction, split), so a
document is processed inside whole-stage code generation without a Python worker.
Positions are counted in Unicode code points throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Boilerplate markers: three asterisks, an optional space, then the phrase.
# Both are case-sensitive; the start marker runs to the next three asterisks.
START_MARKER = r"\*{3} ?START OF"
END_MARKER = r"\*{3} ?END OF"
MARKER_CLOSE = "***"

# Line breaks: CRLF as one break, then each single-character break.
LINE_BREAKS = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"

# A word is a maximal run of ASCII letters and ASCII apostrophes, taken from
# the lower-cased text; everything else separates words.
TOKEN_PATTERN = "[a-z']+"

# Stop words left out of word rankings (the counts and totals keep them).
STOP_WORDS = (
    "a about all am an and are as at be been but by can could d did do does don down "
    "for from had has have he her him his i if in into is it its just ll m may me "
    "might my no not of on one or our out over re s said shall she should so t than "
    "that the their them then there these they this those to too up us ve very was "
    "we were what which who whom will with would you your"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_bom(text: Column | str) -> Column:
    return F.startswith(_col(text), F.lit(BYTE_ORDER_MARK))


def drop_bom(text: Column | str) -> Column:
    """Remove one leading U+FEFF."""
    t = _col(text)
    return F.when(has_bom(t), F.substring(t, 2, 2_147_483_647)).otherwise(t)


def start_marker_begin(text: Column | str) -> Column:
    """1-based position where the first start marker begins, 0 when absent."""
    return F.regexp_instr(_col(text), F.lit(START_MARKER))


def start_marker_end(text: Column | str) -> Column:
    """1-based position of the last character of the complete start marker, 0 when absent.

    The marker is the first match of ``***`` + optional space + ``START OF``
    followed, possibly across lines, by the next ``***``.
    """
    t = _col(text)
    begin = start_marker_begin(t)
    space = F.when(F.substring(t, begin + 3, 1) == F.lit(" "), F.lit(1)).otherwise(F.lit(0))
    after_phrase = begin + F.lit(3 + len("START OF")) + space
    close = _locate_from(F.lit(MARKER_CLOSE), t, after_phrase)
    return F.when((begin > 0) & (close > 0), close + F.lit(len(MARKER_CLOSE) - 1)).otherwise(F.lit(0))


def _locate_from(needle: Column, haystack: Column, pos: Column) -> Column:
    """1-based position of needle in haystack at or after pos, 0 if absent."""
    return F.call_function("locate", needle, haystack, pos)


def end_marker_begin(text: Column | str) -> Column:
    """1-based position where the first end marker begins, 0 when absent."""
    return F.regexp_instr(_col(text), F.lit(END_MARKER))


def strip_boilerplate(text: Column | str) -> Column:
    """Text between the start and end markers when both exist, else the text unchanged.

    The result is empty when the end marker begins before the start marker ends.
    Each marker is its own first match from the start of the text.
    """
    t = _col(text)
    s_end = start_marker_end(t)
    e_begin = end_marker_begin(t)
    kept = F.substring(t, s_end + 1, F.greatest(e_begin - s_end - 1, F.lit(0)))
    return F.when((s_end > 0) & (e_begin > 0), kept).otherwise(t)


def split_lines(text: Column | str) -> Column:
    """Array of lines; a final line break does not start an extra empty line."""
    parts = F.split(_col(text), LINE_BREAKS, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of word tokens of the lower-cased text (full Unicode lower-casing)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def is_ranked_word(word: Column | str, stop_words=STOP_WORDS, min_length: int = 2) -> Column:
    """TRUE for words kept in rankings: not a stop word and at least ``min_length`` long."""
    w = _col(word)
    return (~w.isin(list(stop_words))) & (F.length(w) >= F.lit(min_length))
