"""Removes long byte strings that occur more than once in a corpus.

Finding them takes the order of all suffixes only as far as equal ones stand side
by side, so suffixes are ordered by a name (a fingerprint) of their first bytes,
and built block by block: names are dealt into buckets by value, and a task sorts
one bucket at a time.

A difference cover keeps the number of suffixes small. Its positions recur every
``PERIOD`` bytes such that any two equal strings have cover positions at the same
distance from their starts. First only cover positions are named, by as many bytes
as equal strings surely share there. Suffixes without such a tie nearby are
settled. Ties of cover positions over a longer stretch settle all strings inside
it. Of such a stretch only the first copy goes on, to stand for the others; its
suffixes and those still open are named by their full length.

Documents are packed into blocks of text that stay where they are, in a table
bucketed by block; what travels are the names and, back, one bit for each.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.blocks import TABLE_BUCKET_TEXT, pack, stored_by_block

#: A perfect difference set: every number below PERIOD is the difference of two of these, modulo PERIOD.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

#: Text whose names make one bucket.
BUCKET_TEXT = 16 << 20
#: Bytes of a name: few where a false tie only costs a second look, all where it counts.
SHORT_NAME, FULL_NAME = 5, 8

_SEGMENT = 1 << 15
_ANSWERS = "block bigint, step int, bucket int, bits binary"

#: What a search asks: positions, the length of the strings that start there, bytes per name.
Question = tuple[np.ndarray, int, int]


def _names(data: np.ndarray, positions: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit names of the strings of a length at ascending positions.

    Each byte value has a random number; a name is their sum, weighted by the powers
    of a random odd number, so all names come from running sums.
    """
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    base = int(rng.integers(0, 1 << 60)) * 8 + 5
    size = min(_SEGMENT, len(data)) + length
    powers, inverse = (np.full(size + 1, factor, np.uint64) for factor in (base, pow(base, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    names = np.empty(len(positions), np.uint64)
    bounds = np.searchsorted(positions, np.arange(0, len(data) + _SEGMENT, _SEGMENT))
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            piece = data[k * _SEGMENT:(k + 1) * _SEGMENT + length]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[piece] * powers[:len(piece)], dtype=np.uint64)))
            at = positions[a:b] - k * _SEGMENT
            names[a:b] = (sums[at + length] - sums[at]) * inverse[at]
    names ^= names >> np.uint64(31)
    names *= np.uint64(0x9E3779B97F4A7C15)
    return names ^ names >> np.uint64(29)


def _by_name(names: np.ndarray) -> np.ndarray:
    """The stable order of names. Sorting numbers is several times faster than sorting
    places by them, so the upper bits of a name are sorted with its place as lower bits."""
    bits = np.uint64(len(names).bit_length())
    packed = np.sort(names >> bits << bits | np.arange(len(names), dtype=np.uint64))
    order, upper = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), packed >> bits
    ordered = names[order]
    mixed = upper[1:][(upper[1:] == upper[:-1]) & (ordered[1:] != ordered[:-1])]
    if len(mixed):  # a few different names with equal upper bits
        among = np.isin(upper, mixed)
        places = order[among]
        order[among] = places[np.argsort(names[places], kind="stable")]
    return order


def _search(lengths: np.ndarray, length: int) -> Generator[Question, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Finds a block's strings that occur elsewhere: asks which positions are tied, gets
    a boolean for each and another that tells whether an equal string comes earlier,
    and returns a mask of the starts of repeated strings."""
    ends, size = np.cumsum(lengths), int(lengths.sum())
    end_of = lambda p: ends[np.searchsorted(ends, p, "right")]
    sure, stretch = length - PERIOD + 1, length + PERIOD - 1
    periods = -(-lengths // PERIOD)
    before = np.cumsum(periods) - periods
    starts = np.repeat(ends - lengths - before * PERIOD, periods) + np.arange(periods.sum()) * PERIOD
    cover = starts[:, None] + np.array(COVER)
    cover = cover[cover + sure <= np.repeat(ends, periods)[:, None]]
    tied, _ = yield cover, sure, SHORT_NAME
    cover = cover[tied]

    long = cover[cover + stretch <= end_of(cover)]
    tied, copied = yield long, stretch, FULL_NAME
    settled = _within(long[tied], long[tied] + PERIOD, size)

    # A string inside a later copy is also in the first, so some occurrence is always asked for.
    later = _within(long[copied], long[copied] + PERIOD, size)
    left = np.flatnonzero(_within(np.maximum(cover - PERIOD + 1, 0), cover + 1, size) & ~later)
    left = left[left + length <= end_of(left)]
    tied, _ = yield left, length, FULL_NAME
    settled[left[tied]] = True
    return settled


def _within(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mask of what lies in any of the ranges, whose starts and ends both ascend."""
    change = np.zeros(size + 1, np.int8)
    if len(starts):
        apart = starts[1:] > ends[:-1]
        change[starts[np.concatenate(([True], apart))]] = 1
        change[np.minimum(ends[np.concatenate((apart, [True]))], size)] = -1
    return np.cumsum(change[:size], dtype=np.int8).view(bool)


class _Exchange:
    """A block's names for one question: each distinct name once, by bucket."""

    def __init__(self, data: np.ndarray, question: Question, buckets: int) -> None:
        positions, length, self.width = question
        names = _names(data, positions, length, seed=1)
        order = _by_name(names)
        ordered = names[order]
        new = np.ones(len(names), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.names, self.first = ordered[new], order[new]
        self.inverse = np.empty(len(names), np.int64)
        self.inverse[order] = np.cumsum(new) - 1
        self.repeated = np.diff(np.flatnonzero(new), append=len(names)) > 1
        # Small numbers, as these sort faster.
        bucket = (_names(data, positions, length, seed=2)[self.first] % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        self.order = np.argsort(bucket, kind="stable")
        self.bounds = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))

    def sent(self) -> Iterator[tuple[int, bytes]]:
        raw = self.names[self.order].view(np.uint8).reshape(-1, 8)[:, :self.width]
        for bucket, (a, b) in enumerate(zip(self.bounds, self.bounds[1:])):
            if a < b:
                yield bucket, raw[a:b].tobytes()

    def answer(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each position whether its string occurs elsewhere, here or in another
        block, and whether one of those comes earlier."""
        found = np.zeros((2, len(self.names)), bool)
        for bucket, bits in answers.items():
            a, b = self.bounds[bucket:bucket + 2]
            both = np.frombuffer(bits, np.uint8).reshape(2, -1)
            found[:, self.order[a:b]] = np.unpackbits(both, axis=1, count=b - a)
        later = np.ones(len(self.inverse), bool)
        later[self.first] = False
        return (found[0] | self.repeated)[self.inverse], later | found[1][self.inverse]


def _resume(data: np.ndarray, lengths: np.ndarray, length: int, answers: pa.Table | None, steps: int, buckets: int):
    """A block's search after so many answered questions: the next names to send, or the mask it ends with."""
    search = _search(lengths, length)
    exchange = _Exchange(data, next(search), buckets)
    by_step: list[dict[int, bytes]] = [{} for _ in range(steps)]
    for step, bucket, bits in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "bits"))) if answers else ():
        by_step[step][bucket] = bits
    for answer in by_step:
        try:
            exchange = _Exchange(data, search.send(exchange.answer(answer)), buckets)
        except StopIteration as end:
            return end.value
    return exchange


def _tied_names(names: pa.Table, step: int, width: int) -> pa.Table:
    """One bucket: for each name whether another block sent the same, and whether an earlier one did."""
    names = names.sort_by("block")
    sent = [np.frombuffer(n, np.uint8).reshape(-1, width) for n in names.column("names").to_pylist()]
    whole = np.zeros((sum(map(len, sent)), 8), np.uint8)
    whole[:, :width] = np.concatenate(sent)
    whole = whole.view(np.uint64).ravel()
    order = _by_name(whole)
    ordered = whole[order]
    same = ordered[1:] == ordered[:-1]
    flags = np.zeros((2, len(whole)), bool)
    flags[1, order[1:]] = same
    flags[0, order[:-1]] = same
    flags[0] |= flags[1]
    pieces = np.split(flags, np.cumsum([len(s) for s in sent])[:-1], axis=1)
    rows = [(block, step, bucket, np.packbits(piece, axis=1).tobytes())
            for block, bucket, piece in zip(names.column("block").to_pylist(), names.column("bucket").to_pylist(), pieces)
            if piece.any()]
    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)], names=["block", "step", "bucket", "bits"])


def remove_repeats(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, the byte ``spans`` (start, end) removed and the ``kept`` bytes.

    A byte is removed if any string of ``length`` bytes over it also starts
    anywhere else, in the same document or another; overlapping ones count, and all
    are judged on the input. Strings never cross documents. NULL counts as an
    empty text, which has no spans. Repeated rows count as documents of their own.
    Cuts may fall inside a character, so ``kept`` is binary.
    """
    if length < PERIOD + 32:
        raise ValueError(f"length must be at least {PERIOD + 32}")
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = picked.schema["id"].dataType.simpleString()
    total = picked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, table_buckets = (max(1, math.ceil(total / text)) for text in (BUCKET_TEXT, TABLE_BUCKET_TEXT))
    blocks = stored_by_block(
        picked.mapInArrow(pack, f"block bigint, ids array<{id_type}>, lengths array<int>, data binary"), table_buckets)

    def searched(block: pa.Table, answers: pa.Table | None, steps: int):
        data = np.frombuffer(block.column("data")[0].as_py(), np.uint8)
        lengths = block.column("lengths").combine_chunks().flatten().to_numpy().astype(np.int64)
        return data, lengths, _resume(data, lengths, length, answers, steps, buckets)

    def ask(steps: int):
        def run(block: pa.Table, answers: pa.Table) -> pa.Table:
            exchange = searched(block, answers, steps)[2]
            sent = list(exchange.sent())
            number = block.column("block")[0].as_py()
            return pa.table([pa.array([number] * len(sent), pa.int64()), pa.array([b for b, _ in sent], pa.int32()),
                             pa.array([n for _, n in sent], pa.binary())], names=["block", "bucket", "names"])
        return run

    def compare(step: int, width: int):
        return lambda names: _tied_names(names, step, width)

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        data, lengths, starts = searched(block, answers, 3)
        at = np.flatnonzero(starts)
        removed = _within(at, at + length, len(data))
        spans, kept, start = [], [], 0
        for n in lengths.tolist():
            own = removed[start:start + n]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8))).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(data[start:start + n][~own].tobytes())
            start += n
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table([block.column("ids").combine_chunks().flatten(), pa.array(lengths), pa.array(spans, span),
                         pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    answers = stored_by_block(docs.sparkSession.createDataFrame([], _ANSWERS), table_buckets)
    for step, width in enumerate((SHORT_NAME, FULL_NAME, FULL_NAME)):
        sent = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask(step), "block bigint, bucket int, names binary")
        found = sent.groupBy("bucket").applyInArrow(compare(step, width), _ANSWERS)
        answers = stored_by_block(found.unionByName(answers), table_buckets)
    done = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, f"id {id_type}, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary")
    return done.withColumnRenamed("id", id_col)
