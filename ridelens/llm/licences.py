"""Finds licence statements by their likeness to templates.

Likeness is the Dice coefficient of two sets of word pairs. Every run of words as
long as a template is compared with it, and so are lines, paragraphs and the whole
text. What is alike enough shares more than half of a template's pairs, so it has
one of any few of them: only texts with one of a template's rare pairs are compared.
Where several templates are like the same words, the best match counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.batches import map_texts
from ridelens.llm.licence_templates import TEMPLATES

MIN_LIKENESS = 0.8

#: ASCII letters, digits and everything beyond ASCII make words; A-Z become a-z.
_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_NORMAL = bytes.maketrans(_OTHER, b" " * len(_OTHER))


def _words(text: bytes) -> list[bytes]:
    return text.lower().translate(_NORMAL).split()


def word_pairs(text: bytes) -> frozenset[tuple[bytes, bytes]]:
    words = _words(text)
    return frozenset(zip(words, words[1:]))


class Templates:
    """Templates by their rare word pairs, for finding those that a text can be like."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_likeness: float) -> None:
        self.least, self.ratio = min_likeness, min_likeness / (2 - min_likeness)
        known = {(word_pairs(text.encode()), name): len(_words(text.encode())) - 1 for name, text in templates}
        self.sets = sorted(((pairs, name, length) for (pairs, name), length in known.items() if pairs), key=lambda t: (len(t[0]), t[1], t[2]))
        self.needed = [max(1, math.ceil(len(pairs) * self.ratio - 1e-9)) for pairs, _, _ in self.sets]
        self.of: defaultdict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        for k, (pairs, _, _) in enumerate(self.sets):
            # Long words are rare. A match can lack all but ``needed`` pairs, so it has one of these.
            for pair in sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), p))[:len(pairs) - self.needed[k] + 1]:
                self.of[pair].append(k)
        self.rare = frozenset(self.of)

    def scan(self, text: bytes) -> dict[str, float]:
        """Every licence that some passage states, with its highest likeness."""
        words = _words(text)
        present = frozenset(zip(words, words[1:]))
        likely = {k for pair in self.rare & present for k in self.of[pair]}
        likely = [k for k in sorted(likely) if len(self.sets[k][0] & present) >= self.needed[k]]
        if not likely:
            return {}
        number = {pair: k for k, pair in enumerate(present)}
        pairs = np.fromiter(map(number.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1)
        order = np.argsort(pairs, kind="stable")
        before = np.full(len(pairs), -1)
        again = pairs[order[1:]] == pairs[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        passages = _passages(text)
        matches = []
        for k in likely:
            own, name, length = self.sets[k]
            shared = np.zeros(len(present), bool)
            shared[[number[p] for p in own & present]] = True
            shared = shared[pairs]
            for start, end, likeness in [*self._windows(before, shared, len(own), length), *self._alike(pairs, shared, len(own), passages)]:
                at = start + np.flatnonzero(shared[start:end])
                common = len(np.unique(pairs[at]))
                # Pairs in common less those that only one side has; the sizes of both add up to 2 * common / likeness.
                matches.append((2 * common / likeness - 3 * common, k, name, likeness, at))
        taken, found = np.zeros(len(pairs), bool), {}
        for _, _, name, likeness, at in sorted(matches, key=lambda m: (m[0], m[1], -m[3])):
            if 2 * np.count_nonzero(taken[at]) <= len(at):
                taken[at] = True
                found[name] = max(likeness, found.get(name, 0))
        return found

    def _windows(self, before: np.ndarray, shared: np.ndarray, size: int, length: int) -> Iterator[tuple[int, int, float]]:
        """Runs of ``length`` pairs that are alike enough, the best first and none that overlaps a better one."""
        starts = max(1, len(before) - length + 1)
        likeness = 2 * _distinct(before, np.flatnonzero(shared), length, starts) / (
            size + _distinct(before, np.arange(len(before)), length, starts))
        near = np.flatnonzero(likeness >= self.least)
        passed = np.zeros(starts, bool)
        for start in near[np.argsort(-likeness[near], kind="stable")].tolist():
            if not passed[start]:
                passed[max(0, start - length + 1):start + length] = True
                yield start, start + length, float(likeness[start])

    def _alike(self, pairs: np.ndarray, shared: np.ndarray, size: int, passages: list[tuple[int, int]]) -> Iterator[tuple[int, int, float]]:
        """Those of the passages that are alike enough."""
        upto = np.concatenate(([0], np.cumsum(shared)))
        bounds = np.array(passages)
        for start, end in bounds[upto[bounds[:, 1]] - upto[bounds[:, 0]] >= size * self.ratio - 1e-9].tolist():
            own = pairs[start:end]
            likeness = 2 * len(np.unique(own[shared[start:end]])) / (size + len(np.unique(own)))
            if likeness >= self.least:
                yield start, end, likeness


def _distinct(before: np.ndarray, at: np.ndarray, length: int, starts: int) -> np.ndarray:
    """How many different pairs of those ``at`` some places each run of ``length`` has;
    a pair counts where it is first in the run, and ``before`` tells its last place before."""
    first, last = np.maximum(np.maximum(before[at] + 1, at - length + 1), 0), np.minimum(at, starts - 1)
    first, last = first[first <= last], last[first <= last]
    return np.cumsum(np.bincount(first, minlength=starts + 1) - np.bincount(last + 1, minlength=starts + 1))[:starts]


def _passages(text: bytes) -> list[tuple[int, int]]:
    """Where the word pairs of each line, each paragraph and the whole text begin and end."""
    found, line_start, paragraph_start = [], 0, 0
    for line in text.split(b"\n"):
        end = line_start + len(_words(line))
        found.append((line_start, end - 1))
        if not line.strip():
            found.append((paragraph_start, end - 1))
            paragraph_start = end
        line_start = end
    found += [(paragraph_start, line_start - 1), (0, line_start - 1)]
    return sorted({(start, end) for start, end in found if start < end})


def find_licences(docs: DataFrame, *, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_likeness: float = MIN_LIKENESS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``licences``, an array of ``name`` and ``likeness`` in order of name.

    NULL and empty texts, and texts of one word, state no licence. Of templates
    that match the same words equally well, the smallest by size, then by name, is
    reported. Every row of ``docs`` gives a row.
    """
    known = Templates(templates, min_likeness)
    kind = pa.list_(pa.struct([("name", pa.string()), ("likeness", pa.float64())]))

    def scan(texts: list[bytes]) -> list[tuple]:
        return [(pa.scalar([{"name": n, "likeness": s} for n, s in sorted(known.scan(t).items())], kind),) for t in texts]

    return map_texts(docs, id_col, text_col, "licences array<struct<name:string,likeness:double>>", scan)
