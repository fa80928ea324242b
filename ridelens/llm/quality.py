"""Quality rules: a decision list learned from labelled documents.

Statistics of each text are compared with thresholds. Sequential covering learns
the rules: a rule grows condition by condition on one part of the labelled rows,
loses the conditions that another part does not support, and is kept if it is
nearly always right there; the documents it covers are set aside and the next
rule is learned. The list becomes one ordered Spark CASE expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.batches import map_texts

STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_upper bigint, n_lines bigint"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
WINDOW = 5

#: What rules may compare: SQL over the statistics.
FEATURES = {
    "n_words": "CAST(n_words AS DOUBLE)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside any five-word window that occurs twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    inside = np.zeros(len(words), bool)
    starts = np.flatnonzero([counts[w] > 1 for w in windows])
    for k in range(WINDOW):
        inside[starts + k] = True
    return int(inside.sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values that ``STATISTICS`` names, for one text."""
    words = text.split()
    spaces = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.decode()) - spaces, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(text) - len(text.translate(None, UPPER)), len(lines))


def with_statistics(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and text statistics; NULL counts as an empty text."""
    return map_texts(docs, id_col, text_col, STATISTICS, lambda texts: list(map(text_statistics, texts)))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


def _covered(rule: list[Condition], values: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(values)
    return among


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> Condition | None:
    """The threshold with the highest information gain for telling bad rows among the given ones."""
    best, chosen = 1e-9, None
    base = np.log2(bad[among].mean())
    for feature, column in values.items():
        order = np.argsort(column[among], kind="stable")
        x, y = column[among][order], bad[among][order]
        cuts = np.flatnonzero(x[1:] > x[:-1]) + 1
        below = np.cumsum(y)[cuts - 1]
        for above, hits, rows in ((False, below, cuts), (True, y.sum() - below, len(y) - cuts)):
            gain = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / rows) - base), 0)
            if len(gain) and gain.max() > best:
                k = cuts[gain.argmax()]
                best, chosen = gain.max(), Condition(feature, above, float((x[k - 1] + x[k]) / 2))
    return chosen


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, *, min_precision: float = 0.95, min_rows: int = 3,
                seed: int = 0) -> list[list[Condition]]:
    """Rules that tell bad rows; rows that no rule covers are good."""
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while (bad & left & growing).any():
        rule: list[Condition] = []
        among = left & growing
        while not bad[among].all() and (condition := _best_condition(values, bad, among)):
            rule.append(condition)
            among = _covered([condition], values, among)

        def worth(conditions: list[Condition]) -> float:
            rows = bad[_covered(conditions, values, left & ~growing)]
            return (2 * rows.sum() - len(rows)) / max(1, len(rows))

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covered(rule, values, left)
        if not rule or covered.sum() < min_rows or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit(docs: DataFrame, labels: DataFrame, *, max_labels: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> list[list[Condition]]:
    """Learns rules from at most ``max_labels`` labelled documents, chosen by a hash of their id.

    Labels are 1 for good and 0 for bad; rows with a NULL id or label are ignored.
    Of documents that share a labelled id, one is learned from: that of the lowest statistics.
    Without both good and bad documents there are no rules.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_labels))
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("labelled"))
    texts = texts.select(F.struct("labelled", "label").alias("key"), F.col(text_col).alias("text"))
    features = F.struct(*[F.expr(sql).alias(name) for name, sql in FEATURES.items()])
    rows = (with_statistics(texts, id_col="key", text_col="text").groupBy("key").agg(F.min(features).alias("features"))
            .select("key.label", "key.labelled", "features.*").toPandas())
    rows = rows.sort_values(["labelled", "label"], kind="stable")
    bad = (rows["label"] == 0).to_numpy()
    return learn_rules({f: rows[f].to_numpy(float) for f in FEATURES}, bad) if bad.any() and not bad.all() else []


def verdict(rules: list[list[Condition]]) -> Column:
    """True for good documents: an ordered CASE over the statistics."""
    branches = [f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules]
    return F.expr(f"CASE {' '.join(branches)} ELSE true END") if branches else F.lit(True)


#: Fails texts of fewer than 10 words or with over 20 % of their words in repeated windows.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def judge(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per document: its statistics, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail the base check or a learned rule.
    NULL and empty texts have no words and are not kept. Repeated rows are kept
    apart; an empty table gives an empty result.
    """
    rules = fit(docs, labels, id_col=id_col, text_col=text_col, **options)
    judged = with_statistics(docs, id_col=id_col, text_col=text_col).withColumn("base_failed", F.expr(BASE_FAILED))
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep_good(docs: DataFrame, labels: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    rules = fit(docs, labels, text_col=text_col, **options)
    whole = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    judged = with_statistics(whole, id_col="doc", text_col="text")
    return judged.filter(~F.expr(BASE_FAILED) & verdict(rules)).select("doc.*")
