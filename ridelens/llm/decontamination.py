"""Benchmark decontamination: finds benchmark word windows in training documents.

The benchmark's n-word windows are held as sets of hashes that are broadcast in
blocks of a fixed number of windows, so a benchmark of any size is compared with
every document while a task holds one block at a time. Benchmarks of up to
``BLOCK_WINDOWS`` windows are one block, which a worker loads once. Each document's
words are looked up in the block's vocabulary first; only runs of n known words are
then looked up by hash, and what is found is compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.batches import map_texts, slices, utf8

#: Windows in one broadcast block: about 150 MB in a task.
BLOCK_WINDOWS = 5_000_000
#: Distinct words after which a block ends sooner: about 100 MB more.
BLOCK_WORDS = 1_000_000

#: Everything in ASCII but letters and digits separates words; A-Z become a-z.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_NORMAL = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WORD = re.compile(rb"[^ ]+")


def _normalized(text: bytes) -> bytes:
    return text.lower().translate(_NORMAL)


@dataclass
class WindowBlock:
    """The windows of some benchmark items, in arrays ordered by a hash of their words."""

    #: Each word's number.
    words: dict[bytes, int]
    items: list[str]
    #: All items' words, end to end, as numbers.
    text: np.ndarray
    #: For each length of windows: the distinct ones' hashes in order, where each stands
    #: in ``text``, where its items begin in the last array, and those items.
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    factor: int

    @classmethod
    def of(cls, words: dict[bytes, int], items: list[str], texts: list[np.ndarray], n: int) -> WindowBlock:
        text, sizes = np.concatenate(texts), np.array(list(map(len, texts)))
        begins, lengths = np.cumsum(sizes) - sizes, np.minimum(sizes, n)
        for factor in count(0x9E3779B97F4A7C15, 2):  # the first one nearly always tells all windows apart
            windows = {}
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                held = sizes[own] - length + 1
                item = np.repeat(own, held)
                at = np.arange(len(item)) + np.repeat(begins[own] - np.cumsum(held) + held, held)
                hashes = _hashes(text, at, length, factor)
                order = np.argsort(hashes, kind="stable")
                hashes, at, item = hashes[order], at[order], item[order]
                again = np.flatnonzero(hashes[1:] == hashes[:-1])
                if not _equal(text, at[again], text, at[again + 1], length).all():
                    break
                first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
                windows[length] = hashes[first], at[first], np.append(first, len(item)), item.astype(np.int32)
            else:
                return cls(words, items, text, windows, factor)

    def search(self, words: list[bytes], hit: np.ndarray, items: set[str]) -> None:
        """Mark words inside any window in ``hit`` and add the items they come from."""
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        known = np.concatenate(([0], np.cumsum(ids >= 0)))
        for length, (hashes, places, bounds, owners) in self.windows.items():
            at = np.flatnonzero(known[length:] - known[:-length] == length) if length <= len(words) else known[:0]
            if not len(at):
                continue
            own = _hashes(ids, at, length, self.factor)
            found = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            same = hashes[found] == own
            at, found = at[same], found[same]
            same = _equal(ids, at, self.text, places[found], length)
            for k in range(length):
                hit[at[same] + k] = True
            for k in np.unique(found[same]).tolist():
                items.update(self.items[i] for i in owners[bounds[k]:bounds[k + 1]].tolist())


def _hashes(text: np.ndarray, at: np.ndarray, length: int, factor: int) -> np.ndarray:
    """64-bit hashes of the windows that start at some places."""
    hashes = np.zeros(len(at), np.uint64)
    for k in range(length):
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(factor) + text[at + k].astype(np.uint64) + np.uint64(1)
    return hashes


def _equal(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray, length: int) -> np.ndarray:
    """Which pairs of windows have the same words."""
    same = np.ones(len(at_a), bool)
    for k in range(length):
        same &= a[at_a + k] == b[at_b + k]
    return same


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, n: int, block_windows: int) -> list:
    """The benchmark's windows as broadcast blocks; the driver holds one block at a time."""
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).toLocalIterator()
    done, words, items, texts, size = [], {}, [], [], 0

    def finish() -> None:
        done.append(context.broadcast(vars(WindowBlock.of(words, items, texts, n))))

    for item_id, text in rows:
        own = [words.setdefault(w, len(words)) for w in _normalized((text or "").encode()).split()]
        if own:
            items.append(item_id)
            texts.append(np.array(own, np.int32))
            size += max(1, len(own) - n + 1)
        if size >= block_windows or len(words) >= BLOCK_WORDS:
            finish()
            words, items, texts, size = {}, [], [], 0
    if texts:
        finish()
    return done


def _scan(texts: list[bytes], blocks: list) -> Iterator[tuple[np.ndarray, list[str]]]:
    """For each text, which of its words are hit and the items found, sorted as strings."""
    words = [_normalized(t).split() for t in texts]
    hits, items = [np.zeros(len(w), bool) for w in words], [set() for _ in words]
    for block in blocks:
        held = WindowBlock(**block.value)
        for w, h, i in zip(words, hits, items):
            held.search(w, h, i)
        if len(blocks) > 1:
            vars(block).pop("_value")  # frees the block; the next use loads it from the worker's disk
    return zip(hits, map(sorted, items))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, n: int = 10, doc_id: str = "doc_id",
                       doc_text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window) and ``item_ids``.

    Words are runs of ASCII letters and digits (lower-cased) and any other
    characters beyond ASCII. A benchmark item shorter than ``n`` words counts as
    one window. NULL and empty texts have no words and match nothing; a NULL item
    id is reported as an empty string, and items that share an id are one item.
    Repeated documents each get a row. An empty benchmark finds nothing.
    """
    blocks = _blocks(benchmark, item_id, item_text, n, block_windows)

    def scan(texts: list[bytes]) -> list[tuple]:
        return [(len(hit), int(hit.sum()), pa.scalar(items, pa.list_(pa.string())))
                for hit, items in _scan(texts, blocks)]

    return map_texts(docs, doc_id, doc_text, "n_words bigint, n_hit bigint, item_ids array<string>", scan)


def _without_hits(text: bytes, hit: np.ndarray) -> str:
    """The text without its hit words and what separates one hit word from the next."""
    kept, start, inside = [], 0, False
    for word, found in zip(_WORD.finditer(_normalized(text)), hit):
        if found and not inside:
            kept.append(text[start:word.start()])
        if found:
            start = word.end()
        inside = found
    return b"".join([*kept, text[start:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, n: int = 10, remove: str = "documents",
                  doc_text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` without benchmark text, all columns kept.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"``
    keeps all documents and cuts the hit words out of their texts. Documents
    without a hit are unchanged, NULL texts included.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    blocks = _blocks(benchmark, item_id, item_text, n, block_windows)
    at = docs.columns.index(doc_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch.column(at))
            hits = [hit for hit, _ in _scan(texts, blocks)]
            if remove == "documents":
                yield batch.filter(pa.array([not h.any() for h in hits]))
            else:
                old = batch.column(at).to_pylist()
                new = [_without_hits(t, h) if h.any() else o for o, t, h in zip(old, texts, hits)]
                yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
