"""Token counts of a byte-pair encoding, without producing token identifiers.

A text is normalised and cut into words as the tokenizer file says. Each word
starts as one symbol per byte; the adjacent pair of lowest merge rank is merged
again and again, taken from a heap while a linked list keeps the neighbours.
A word's token count is its number of symbols minus the merges made. Counts of
recent words are remembered per task, in a store of bounded size.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata

import regex
from pyspark.sql import DataFrame

from ridelens.llm.batches import map_texts

#: Words whose counts a Python worker remembers; at most two such stores exist.
REMEMBERED_WORDS = 400_000
#: Longer words are counted anew each time.
REMEMBERED_LENGTH = 64

#: White space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, other bytes for U+0100 onwards."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class MergeRules:
    """A tokenizer file's merges as (left symbol, right symbol) -> (rank, merged symbol)."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or not suffix:
            raise ValueError("expected a byte-pair vocabulary with an end-of-word suffix")
        vocab = model["vocab"]
        symbols = _byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + suffix] for s in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"].replace(r"\s", _SPACE)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        find = self.merges.get
        heap = [(found[0], i, found[1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := find(pair))]
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, i, made = heapq.heappop(heap)
            j = after[i]
            if j >= n or symbols[i] < 0 or (found := find((symbols[i], symbols[j]))) is None or found[1] != made:
                continue
            symbols[i], symbols[j] = made, -1
            merged += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := find((made, symbols[k])):
                    heapq.heappush(heap, (found[0], i, found[1]))
            if (h := before[i]) >= 0 and (found := find((symbols[h], made))):
                heapq.heappush(heap, (found[0], h, found[1]))
        return n - merged


class TokenCounter(dict):
    """Counts tokens of texts; as a dictionary, it maps recent words to their counts."""

    def __init__(self, source: str) -> None:
        super().__init__()
        self.rules = MergeRules(source)
        self.older: dict[str, int] = {}
        self.words = regex.compile(self.rules.pattern).findall
        ascii_only = self.rules.pattern.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9")
        self.ascii_words = re.compile(ascii_only).findall
        special = "|".join(map(regex.escape, self.rules.special))
        self.special = regex.compile(special) if special else None

    def __missing__(self, word: str) -> int:
        count = self.older.get(word) or self.rules.count(word.encode())
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = count
        return count

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if self.special and "<" in text:
            pieces = self.special.split(text)
            return len(pieces) - 1 + sum(map(self._plain, pieces))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        if text.isascii():
            return sum(map(self.__getitem__, self.ascii_words(text.lower())))
        # Letters are lowered one by one, so a final capital sigma has no special form.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return sum(map(self.__getitem__, self.words(lowered)))


def count_tokens(docs: DataFrame, tokenizer_file: str, *, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is a tokenizer description in JSON, read on the driver and
    sent to the tasks. NULL and empty texts have no bytes and no tokens. Every
    row of ``docs`` gives a row; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"source": f.read()})

    def count(texts: list[bytes]) -> list[tuple]:
        # A worker keeps its copy, and with it the counts of recent words, from task to task.
        own = shared.value
        if "counter" not in own:
            own["counter"] = TokenCounter(own["source"])
        tokens = own["counter"].tokens
        return [(len(t), n := tokens(t.decode()), n > limit) for t in texts]

    return map_texts(docs, id_col, text_col, "n_bytes bigint, n_tokens bigint, over_limit boolean", count)
