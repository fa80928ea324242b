"""A Katz backoff n-gram model: trained on part of a corpus, scoring all of it.

P(w | u v) is the discounted share of w among the words after u v if training has
the three together; else it is P(w | v), weighted so that all probabilities after
u v sum to one. P(w | v) backs off in the same way to P(w), and that to one class of
unknown words. ``order`` says how many words the longest n-grams have. Discounts are
Good-Turing estimates from the numbers of n-grams of an order seen 1 to 6 times.

Texts stay in blocks. Blocks send their distinct words, then their distinct pairs and
so on, to buckets that add up the training counts; the counts come back as tables stored
by block, from which the next order's question is put and in the end each document is
scored. N-grams are dealt out by all words but the last, their context. A frequent
context is split over buckets of its own by the last word; what such buckets find is
added up per context and broadcast, for at most ``MOST_SPLIT`` contexts however large
the corpus is.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.blocks import TABLE_BUCKET_TEXT, pack, stored_by_block

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Slowest fall of the numbers of things seen once, twice, ..., as a power of the count, that gives proper discounts.
_SLOWEST = -1.2
#: Text whose n-grams of one order make one bucket.
BUCKET_TEXT = 8 << 20
#: Training occurrences of a context that one bucket takes.
CONTEXT_SHARE = 1_000_000
#: Only contexts that make up more than one in so many training tokens are split.
MOST_SPLIT = 1_000_000
_LAST_BYTES = 6

_SENT = "block bigint, bucket int, words binary, sizes binary, last binary, totals binary, counts binary"
_ANSWERS = "block bigint, step int, bucket int, counts binary, seen binary, mass binary"
#: Answers under these numbers are about the whole corpus, and about split contexts.
_CORPUS, _SPLIT = -1, -2


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing discounts: what to multiply counts of 0, 1, ... ``DISCOUNTED`` and more with,
    given how many things were seen once, twice, ...

    A count whose discount is improper, because those numbers jump, gets that of a line
    fitted to their logarithms instead; the line falls at least as fast as ``_SLOWEST``.
    """
    k, r = DISCOUNTED, np.arange(1, DISCOUNTED + 1)
    times = np.flatnonzero(seen) + 1
    slope = np.polyfit(np.log(times), np.log(seen[times - 1]), 1)[0] if len(times) > 1 else _SLOWEST
    slope = min(slope, _SLOWEST) + 1
    fitted = ((1 + 1 / r) ** slope - (k + 1) ** slope) / (1 - (k + 1) ** slope)
    with np.errstate(all="ignore"):
        common = (k + 1) * seen[k] / seen[0]
        d = ((r + 1) * seen[1:k + 1] / (r * seen[:k]) - common) / (1 - common)
        proper = (d > 0) & (d < 1) & (common < 1)
    return np.concatenate(([0.0], np.where(proper, d, fitted), [1.0]))


@dataclass
class Level:
    """Discounts and totals of one order of the model."""
    seen: np.ndarray
    tokens: int = 0
    types: int = 0

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return discounts(self.seen)[np.minimum(counts, DISCOUNTED + 1)] * counts

    def withheld(self, seen: np.ndarray) -> np.ndarray:
        """What discounts take from things of which ``seen`` occurred once, twice, ...; 1 if nothing."""
        r = np.arange(1, DISCOUNTED + 1)
        taken = (seen[..., :DISCOUNTED] * r * (1 - discounts(self.seen)[1:-1])).sum(axis=-1)
        return np.where(taken > 0, taken, 1.0), np.where(taken > 0, 0.0, 1.0)

    def split(self, counts: np.ndarray) -> np.ndarray:
        """Which contexts are too frequent for one bucket: fewer than ``MOST_SPLIT`` can be."""
        return counts > max(CONTEXT_SHARE, self.tokens // MOST_SPLIT)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        taken, extra = self.withheld(self.seen)
        return np.where(counts > 0, self.discounted(counts), taken) / (self.tokens + extra)


class _Block:
    """The tokens of a block's documents as numbers; 0 ends each document and so precedes the next."""

    def __init__(self, block: pa.Table, buckets: int) -> None:
        data, self.buckets = block.column("data")[0].as_py(), buckets
        own = block.column("ids").combine_chunks().flatten()
        self.ids, self.training = own.field("id"), own.field("training").to_numpy(zero_copy_only=False)
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        index[b""]
        tokens, start = [], 0
        for n in block.column("lengths").combine_chunks().flatten().to_pylist():
            words = data[start:start + n].lower().split()
            tokens.append(np.fromiter(map(index.__getitem__, [*words, b""]), np.int64, len(words) + 1))
            start += n
        self.lengths = np.array([len(t) for t in tokens])
        self.tokens = np.concatenate(tokens)
        self.words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in index), np.uint64, len(index))
        self.trained = np.repeat(self.training, self.lengths)
        self.place = np.arange(len(self.tokens)) - np.repeat(self.starts(), self.lengths)

    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def word_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        bucket = (self.words >> np.uint64(20)) % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(self.buckets + 1, dtype=np.uint64))

    def send_words(self) -> Iterator[tuple]:
        counts = np.bincount(self.tokens[self.trained], minlength=len(self.words)).astype(np.uint32)
        order, bounds = self.word_buckets()
        for bucket, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                yield bucket, self.words[order[a:b]].tobytes(), None, None, None, _small(counts[order[a:b]])

    def word_counts(self, answers: dict[int, tuple]) -> np.ndarray:
        order, bounds = self.word_buckets()
        counts = np.zeros(len(self.words), np.int64)
        for bucket, (found, _, _) in answers.items():
            counts[order[bounds[bucket]:bounds[bucket + 1]]] = _unpacked(found)
        return counts

    def known(self, answers: list[dict[int, tuple]], levels: list[Level], contexts: list[tuple]) -> tuple[_Grams, np.ndarray]:
        """The longest n-grams of which the answers tell, and each token's P by them."""
        counts = self.word_counts(answers[0])
        grams, p = _Grams(self.words, self.tokens, counts), levels[0].word_probability(counts)[self.tokens]
        for order, (found, level, split) in enumerate(zip(answers[1:], levels[1:], contexts), 2):
            grams = _LongerGrams(self, grams, order, levels[0])
            p = grams.learn(p, found, level, split)
        return grams, p


@dataclass
class _Grams:
    """A block's distinct n-grams of one order: names, which of them each token ends, training counts."""
    names: np.ndarray
    of: np.ndarray
    counts: np.ndarray


class _LongerGrams(_Grams):
    """N-grams of at least two words in order of their bucket: a ``context``, one of the n-grams
    with a word less, and a ``last`` word. Buckets from ``buckets`` on take split contexts.

    Tokens with too few others before them in their document end none; the end before a document is one.
    """

    def __init__(self, block: _Block, shorter: _Grams, order: int, words: Level) -> None:
        n, self.shorter, self.buckets = len(block.words), shorter, block.buckets
        self.at = np.flatnonzero(block.place >= order - 2)
        before = np.concatenate(([0], shorter.of[:-1]))[self.at]
        keys, of = np.unique(before * n + block.tokens[self.at], return_inverse=True)
        self.own_counts = np.bincount(of[block.trained[self.at]], minlength=len(keys)).astype(np.uint32)
        self.context, self.last = keys // n, keys % n
        self.last_names = block.words[self.last]
        self.of, self.some = np.zeros(len(block.tokens), np.int64), np.zeros(len(keys), np.int64)
        self.of[self.at] = of
        self.some[of] = self.at
        self.split = words.split(shorter.counts)
        parts = np.where(self.split, 1 + shorter.counts // CONTEXT_SHARE, 1)
        part = (self.last_names >> np.uint64(8)).astype(np.int64) % parts[self.context]
        home = (shorter.names >> np.uint64(20)).astype(np.int64) % self.buckets
        bucket = (home[self.context] + part) % self.buckets + self.buckets * self.split[self.context]
        self.order = np.lexsort((self.context, bucket))
        self.bounds = np.searchsorted(bucket[self.order], np.arange(2 * self.buckets + 1))

    @property
    def names(self) -> np.ndarray:
        return _joined(self.shorter.names[self.context], self.last_names)

    def held_by(self, bucket: int) -> np.ndarray:
        return self.order[self.bounds[bucket]:self.bounds[bucket + 1]]

    def send(self, p: np.ndarray) -> Iterator[tuple]:
        """Training counts by bucket, with what P of the last word is by a word less: for pairs its count tells that."""
        names, single = self.shorter.names, not isinstance(self.shorter, _LongerGrams)
        for bucket in np.flatnonzero(np.diff(self.bounds)).tolist():
            own = self.held_by(bucket)
            contexts, sizes = np.unique(self.context[own], return_counts=True)
            last = self.last_names[own].view(np.uint8).reshape(-1, 8)[:, :_LAST_BYTES]
            shorter = _small(self.shorter.counts[self.last[own]]) if single else zstandard.compress(p[self.some[own]].tobytes(), 1)
            yield bucket, names[contexts].tobytes(), _small(sizes), last.tobytes(), shorter, _small(self.own_counts[own])

    def learn(self, p: np.ndarray, answers: dict[int, tuple], level: Level, contexts: tuple) -> np.ndarray:
        """Takes in the corpus's counts. Returns each token's P, given that by a word less;
        ``contexts`` tells what :func:`_split_contexts` found."""
        names, totals = self.shorter.names, self.shorter.counts
        self.counts = np.zeros(len(self.context), np.int64)
        seen, mass = np.zeros((len(names), DISCOUNTED + 1)), np.zeros(len(names))
        for bucket, (own, own_seen, own_mass) in answers.items():
            asked = self.held_by(bucket)
            self.counts[asked] = _unpacked(own)
            if bucket < self.buckets:
                of = np.unique(self.context[asked])
                seen[of] = np.frombuffer(own_seen, np.uint32).reshape(-1, DISCOUNTED + 1)
                mass[of] = np.frombuffer(own_mass, np.float64)
        split = np.unique(self.context[self.split[self.context]])
        split_names, split_seen, split_mass = contexts
        at = np.searchsorted(split_names, names[split])
        seen[split], mass[split] = split_seen[at], split_mass[at]
        taken, extra = level.withheld(seen)
        total = totals + extra
        weight = np.where(totals > 0, taken / total / np.maximum(1 - mass, 1e-300), 1.0)
        own = np.where(self.counts > 0, level.discounted(self.counts) / total[self.context], weight[self.context] * p[self.some])
        p = p.copy()
        p[self.at] = own[self.of[self.at]]
        return p


def _joined(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Names of n-grams from those of their contexts and last words."""
    names = (contexts ^ contexts >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + words
    return (names ^ names >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _small(counts: np.ndarray) -> bytes:
    """64-bit counts, most of them small, as compressed bytes: all lowest bytes first, then the next, mostly zero."""
    return zstandard.compress(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    """The counts that :func:`_small` packed."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _counts(table: pa.Table, column: str) -> np.ndarray:
    """What all rows of a column of compressed counts hold."""
    return np.concatenate([_unpacked(v) for v in table.column(column).to_pylist()])


def _arrays(table: pa.Table, column: str, dtype) -> list[np.ndarray]:
    return [np.frombuffer(v, dtype) for v in table.column(column).to_pylist()]


def _answer(rows: list[tuple]) -> pa.Table:
    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = [part.split()[0] for part in _ANSWERS.split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _seen(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:DISCOUNTED + 2]


def _add_words(sent: pa.Table) -> pa.Table:
    """One bucket of words: training counts for every sender, and the bucket's totals."""
    words = _arrays(sent, "words", np.uint64)
    _, inverse = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(inverse, _counts(sent, "counts")).astype(np.int64)
    bucket = sent.column("bucket")[0].as_py()
    back = np.split(total[inverse], np.cumsum([len(w) for w in words])[:-1])
    whole = np.concatenate((_seen(total), [total.sum(), (total > 0).sum()])).astype(np.int64)
    return _answer([(_CORPUS, 0, bucket, whole.tobytes(), None, None),
                    *((block, 0, bucket, _small(c), None, None) for block, c in zip(sent.column("block").to_pylist(), back))])


def _add_grams(order: int, words: Level, buckets: int):
    def add(sent: pa.Table) -> pa.Table:
        """One bucket of n-grams: for every sender their training counts and, for each context,
        how many words occurred once, twice, ... after it and what P these have by a word less in
        all. For split contexts the latter are parts of sums, told once for the corpus."""
        firsts = _arrays(sent, "words", np.uint64)
        names, first_of = np.unique(np.concatenate(firsts), return_inverse=True)
        pair_first = np.repeat(first_of, _counts(sent, "sizes"))
        last = [s.reshape(-1, _LAST_BYTES) for s in _arrays(sent, "last", np.uint8)]
        keys = np.zeros((len(pair_first), 8), np.uint8)
        keys[:, :_LAST_BYTES] = np.concatenate(last)
        keys = keys.view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15) + names[pair_first]
        _, index, inverse = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(inverse, _counts(sent, "counts"), len(index)).astype(np.int64)
        first, known = pair_first[index], total > 0
        seen = np.zeros((len(names), DISCOUNTED + 1), np.uint32)
        few = known & (total <= DISCOUNTED + 1)
        np.add.at(seen, (first[few], total[few] - 1), 1)
        if order == 2:
            shorter = words.word_probability(_counts(sent, "totals")[index])
        else:
            shorter = np.concatenate([np.frombuffer(zstandard.decompress(p)) for p in sent.column("totals").to_pylist()])[index]
        mass = np.bincount(first[known], shorter[known], len(names))
        bucket = sent.column("bucket")[0].as_py()
        back = np.split(total[inverse], np.cumsum([len(s) for s in last])[:-1])
        step = order - 1
        whole = (_CORPUS, step, bucket, _seen(total).astype(np.int64).tobytes(), None, None)
        if bucket >= buckets:
            return _answer([whole, (_SPLIT, step, bucket, names.tobytes(), seen.tobytes(), mass.tobytes()),
                            *((block, step, bucket, _small(c), None, None) for block, c in zip(sent.column("block").to_pylist(), back))])
        asked = np.split(first_of, np.cumsum([len(f) for f in firsts])[:-1])
        return _answer([whole,
                        *((block, step, bucket, _small(c), seen[f].tobytes(), mass[f].tobytes())
                          for block, c, f in zip(sent.column("block").to_pylist(), back, asked))])
    return add


def _corpus_totals(answers: DataFrame, step: int) -> np.ndarray:
    """The sum of the buckets' totals: a few numbers per bucket."""
    rows = answers.filter((F.col("block") == _CORPUS) & (F.col("step") == step)).select("counts").toLocalIterator()
    return sum((np.frombuffer(r[0], np.int64) for r in rows), np.zeros(1, np.int64))


def _split_contexts(answers: DataFrame, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split contexts in order, with how many words occurred once, twice, ... after each
    and what P these have by a word less in all. There are fewer than ``MOST_SPLIT``."""
    times = [f"seen_{r}" for r in range(1, DISCOUNTED + 2)]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, seen, mass in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(seen, np.uint32).reshape(-1, DISCOUNTED + 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (np.frombuffer(names, np.int64), np.frombuffer(mass, np.float64), *counts.T))),
                                                 names=["word", "mass", *times])

    split = answers.filter((F.col("block") == _SPLIT) & (F.col("step") == step)).select("counts", "seen", "mass")
    split = split.mapInArrow(parts, f"word bigint, mass double, {', '.join(f'{t} bigint' for t in times)}")
    rows = split.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("mass", *times))).toPandas()
    names = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], rows[times].to_numpy(float)[order], rows["mass"].to_numpy(float)[order]


def score(docs: DataFrame, training: Column, *, order: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every document with a model, of n-grams up to ``order``, of those for which ``training`` holds.

    Tokens are runs of anything but ASCII white space, A-Z lower-cased, then one end
    token. Columns: ``held_out`` (not in training), ``n_tokens``, ``n_known`` (tokens
    that training has), ``train_tokens`` (all of training), ``base_score`` (log10
    with half an occurrence added to every word) and ``score`` (the model's log10
    probability of the text). NULL counts as an empty text: only an end. A NULL
    in ``training`` counts as false. Without training documents, every token is unknown.
    """
    own = F.struct(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"))
    picked = docs.select(own.alias("id"), F.col(text_col).cast("string").alias("text"))
    own_type, id_type = picked.schema["id"].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    total = picked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, table_buckets = (max(1, math.ceil(total / text)) for text in (BUCKET_TEXT, TABLE_BUCKET_TEXT))
    blocks = stored_by_block(
        picked.mapInArrow(pack, f"block bigint, ids array<{own_type}>, lengths array<int>, data binary"), table_buckets)

    def opened(block: pa.Table, answers: pa.Table | None) -> tuple[_Block, list[dict[int, tuple]]]:
        steps: list[dict[int, tuple]] = [{} for _ in range(order)]
        if answers:
            for step, bucket, *found in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "counts", "seen", "mass"))):
                steps[step][bucket] = tuple(found)
        return _Block(block, buckets), steps

    def message(block: pa.Table, sent: Iterator[tuple]) -> pa.Table:
        number, rows = block.column("block")[0].as_py(), list(sent)
        types = (pa.int32(), *(pa.binary(),) * 5)
        return pa.table([pa.array([number] * len(rows), pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                        names=[part.split()[0] for part in _SENT.split(", ")])

    def ask_words(block: pa.Table) -> pa.Table:
        return message(block, opened(block, None)[0].send_words())

    def ask_grams(longer: int, levels: list[Level], contexts: list):
        def ask(block: pa.Table, answers: pa.Table) -> pa.Table:
            tokens, steps = opened(block, answers)
            shorter, p = tokens.known(steps, levels, [c.value for c in contexts])
            return message(block, _LongerGrams(tokens, shorter, longer, levels[0]).send(p))
        return ask

    def with_answers(answers: DataFrame):
        return blocks.groupBy("block").cogroup(answers.filter(F.col("block") >= 0).groupBy("block"))

    answers = stored_by_block(blocks.groupBy("block").applyInArrow(ask_words, _SENT)
                              .groupBy("bucket").applyInArrow(_add_words, _ANSWERS), table_buckets)
    *seen, train_tokens, types = _corpus_totals(answers, 0).tolist() if total or docs.limit(1).count() else [0] * (DISCOUNTED + 3)
    words = Level(np.array(seen, float), train_tokens, types)
    levels, contexts = [words], []
    for longer in range(2, order + 1):
        sent = with_answers(answers).applyInArrow(ask_grams(longer, levels[:], contexts[:]), _SENT)
        added = sent.groupBy("bucket").applyInArrow(_add_grams(longer, words, buckets), _ANSWERS)
        answers = stored_by_block(added.unionByName(answers), table_buckets)
        levels.append(Level(np.resize(_corpus_totals(answers, longer - 1).astype(float), DISCOUNTED + 1)))
        contexts.append(docs.sparkSession.sparkContext.broadcast(_split_contexts(answers, longer - 1)))
    result = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    names = ["id", *(part.split()[0] for part in result.split(", "))]

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, steps = opened(block, answers)
        counts = tokens.word_counts(steps[0])
        base = np.log10((counts + 0.5) / (words.tokens + 0.5 * (words.types + 1)))
        p = tokens.known(steps, levels, [c.value for c in contexts])[1]
        per_doc = lambda values: np.add.reduceat(values, tokens.starts())
        return pa.table([tokens.ids, pa.array(~tokens.training), pa.array(tokens.lengths),
                         pa.array(per_doc((counts > 0).astype(np.int64)[tokens.tokens])),
                         pa.array(np.full(len(tokens.lengths), words.tokens)), pa.array(per_doc(base[tokens.tokens])),
                         pa.array(per_doc(np.log10(p)))], names=names)

    done = with_answers(answers).applyInArrow(finish, f"id {id_type}, {result}")
    return done.withColumnRenamed("id", id_col)
