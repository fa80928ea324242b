"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a built-in Spark expression. Regular expressions propose spans; a
validator (Luhn for cards, mod 97 for bank accounts, value ranges for addresses)
confirms them; words near a span raise its score. A span counts from
``MIN_SCORE`` on: the kinds that are clear by themselves start there, doubtful
ones need a word near them that tells what they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
#: Characters before and after a span in which context words count, up to the next match of its pattern.
NEAR = 40
#: Values that running totals take at a time.
GROUP = 64
#: Characters of the parts that masked texts are put together from.
PART = 1024
CONTEXT_GAIN = 0.3


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``valid`` is SQL over ``v``, the matched string."""
    name: str
    pattern: str
    valid: str
    score: float
    context: str


_DIGITS = "regexp_replace(v, '[^0-9]', '')"
#: From the right, every second digit is doubled (less 9 if above 9); the sum must end in 0.
_LUHN = f"""aggregate(split(reverse({_DIGITS}), ''), named_struct('sum', 0, 'twice', 1),
    (a, d) -> named_struct('sum', a.sum + if(d = '', 0, a.twice * int(d) - if(a.twice * int(d) > 9, 9, 0)), 'twice', 3 - a.twice),
    a -> a.sum % 10 = 0)"""
#: First four characters last, letters as 10 to 35: the number must leave 1 when divided by 97.
_MOD_97 = """aggregate(split(concat(substr(replace(v, ' ', ''), 5), left(v, 4)), ''), 0,
    (a, c) -> CASE WHEN c = '' THEN a WHEN c <= '9' THEN (a * 10 + int(c)) % 97 ELSE (a * 100 + ascii(c) - 55) % 97 END,
    a -> a = 1)"""
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# Possessive quantifiers match what greedy ones would here, without recursion on
# long runs; a lookbehind keeps a search from starting again inside a run.
_CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.8,
         "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", rf"v rlike r'^{_OCTET}([.]{_OCTET}){{3}}$'", 0.5,
         "address|server|host"),
    Kind("card", _CARD, f"length({_DIGITS}) between 16 and 19 and {_LUHN}", 0.7, "card|credit|visa"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) between 8 and 15", 0.5, "phone|call|tel|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
         _MOD_97, 0.8, "iban|account|bank"),
    Kind("short_card", _CARD, f"length({_DIGITS}) between 13 and 15 and {_LUHN}", 0.3, "card|credit|amex|diners"),
)
#: Kinds found by a fixed pattern and check alone, whatever stands near them.
BASE_KINDS = ("email", "ip", "card", "phone")


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` for a value that is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _running(values: str, step: Callable[[str, str], str]) -> str:
    """SQL for what ``step`` makes of 0 and the values before each one, and of all at the end.

    Built in two levels, within groups of values and over the groups, so that the work
    for an array that grows by one value at a time stays small for any length.
    """
    grown = lambda array, first: f"aggregate({array}, array({first}), (s, v) -> concat(s, array({step('element_at(s, -1)', 'v')})))"
    groups = f"transform(sequence(0, size(all) div {GROUP}), g -> slice(all, {GROUP} * g + 1, {GROUP}))"
    starts = grown(f"transform(groups, g -> aggregate(g, 0, (s, v) -> {step('s', 'v')}))", "0")
    within = f"zip_with(groups, slice(starts, 1, size(groups)), (g, first) -> slice({grown('g', 'first')}, 1, size(g)))"
    return _let("all", values, _let("groups", groups, _let("starts", starts, f"concat(flatten({within}), array(element_at(starts, -1)))")))


def _spans(kind: Kind) -> Column:
    """The kind's confirmed spans in ``text``, given its matches in ``found_<name>``.

    Matches and the pieces between them alternate, so their lengths give the places.
    """
    found = f"found_{kind.name}"
    lengths = f"transform({found}, (v, i) -> length(gaps[i]) + length(v))"
    near = f"lower(concat(right(m.before, {NEAR}), ' ', left(m.after, {NEAR})))"
    valid = kind.valid.replace("(v,", "(m.v,").replace("v rlike", "m.v rlike")
    score = f"{kind.score}D + if({near} rlike '{kind.context}', {CONTEXT_GAIN}D, 0D)"
    placed = f"""transform({found}, (v, i) -> struct(v, gaps[i] as before, gaps[i + 1] as after, ends[i] + length(gaps[i]) as start))"""
    spans = f"""filter(transform(filter({placed}, m -> {valid}), m -> struct('{kind.name}' as kind, m.start as start,
        m.start + length(m.v) as end, {score} as score)), s -> s.score >= {MIN_SCORE}D)"""
    placing = _let("gaps", f"split(text, r'{kind.pattern}', -1)", _let("ends", _running(lengths, "{} + {}".format), spans))
    return F.expr(f"if(size({found}) = 0, cast(array() as array<struct<kind:string, start:int, end:int, score:double>>), {placing})")


def with_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Rows of ``doc`` (the row of ``docs``), ``text`` and ``spans``.

    ``spans`` is an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``score``, ordered by kind as in ``KINDS``, then by start. Spans
    of one kind never overlap; those of different kinds may. NULL and empty
    texts have no spans. Repeated rows are kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = {k.name: F.regexp_extract_all(F.col("text"), F.lit(k.pattern), F.lit(0)) for k in KINDS if k.name != "short_card"}
    found = docs.select(F.struct("*").alias("doc"), text.alias("text")).select(
        "*", *[c.alias(f"found_{name}") for name, c in patterns.items()]).withColumn("found_short_card", F.col("found_card"))
    return found.select("doc", "text", F.concat(*map(_spans, KINDS)).alias("spans"))


def mask(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are replaced together, under the kind of the first. Texts
    without personal data, NULL included, are unchanged.
    """
    # Texts are cut from short parts, because finding a place in a text takes time for all that is before it.
    cut = lambda start, end: f"""substring(array_join(slice(parts, {start} div {PART} + 1, {end} div {PART} - {start} div {PART} + 1), ''),
        {start} % {PART} + 1, {end} - {start})"""
    pieces = f"""transform(sorted, (s, i) -> if(s.start < ends[i], '', concat({cut("ends[i]", "s.start")}, '<', upper(s.kind), '>')))"""
    whole = f"""concat(array_join({pieces}, ''), {cut("element_at(ends, -1)", "length(text)")})"""
    replaced = _let("sorted", "array_sort(transform(spans, s -> struct(s.start, -s.end as last, s.kind, s.end)))", _let(
        "ends", _running("sorted.end", "greatest({}, {})".format),
        _let("parts", f"regexp_extract_all(text, '(?s).{{1,{PART}}}', 0)", whole)))
    masked = F.expr(f"if(size(spans) = 0, doc.`{text_col}`, {replaced})")
    return with_personal_data(docs, text_col=text_col).select(
        *[masked.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
