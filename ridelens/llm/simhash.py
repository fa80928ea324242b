"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints that differ in at most 2r bits have a common variant
that differs from each in at most r bits. So every distinct fingerprint gives all
its variants within r bits, and fingerprints that share a variant are a match.
Variants are dealt out by their leading bits. Only the fingerprints travel: a
fingerprint is sent to each group of leading bits that holds some of its variants,
and the receiving task derives those variants, sorts them and links equal ones.
All fingerprints that share a variant lie within 2r bits of each other, so linking
each to the first of them loses no match and never writes all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.batches import map_texts
from ridelens.llm.components import connected_components
from ridelens.sources.workspace import scratch_table

BITS = 64
SEED = 42
#: Variants that a task should sort at a time.
VARIANTS_AT_A_TIME = 4_000_000
#: Hashes turned into bits at a time.
_CHUNK = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, _CHUNK):
        spans = zip(starts[k:min(k + _CHUNK, n)].tolist(), last[k:k + _CHUNK].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16 if len(bits) < 1 << 16 else np.int64)
    return int(sum(1 << k for k in np.flatnonzero(2 * ones > n).tolist()))


def fingerprints(docs: DataFrame, *, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``fingerprint`` (the 64 bits as a signed long)."""
    def run(texts: list[bytes]) -> list[tuple]:
        return [((f := fingerprint(t, shingle_words)) - (f >> 63 << 64),) for t in texts]
    return map_texts(docs, id_col, text_col, "fingerprint bigint", run)


def _flips(bits: range, most: int) -> np.ndarray:
    """Every mask with at most ``most`` of the given bits set."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)], np.uint64)


def _star_links(prints: np.ndarray, part: int, lead: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant whose leading bits are ``part``.

    Long lists are taken apart by further leading bits, so that few variants are held at a time.
    """
    distance = np.bitwise_count(prints >> np.uint64(BITS - lead) ^ np.uint64(part)) if lead else np.zeros(len(prints), np.uint8)
    prints, distance = prints[distance <= radius], distance[distance <= radius]
    each = np.array([sum(math.comb(BITS - lead, k) for k in range(radius - d + 1)) for d in range(radius + 1)])
    if len(prints) < 2:
        return prints[:0], prints[:0]
    if each[distance].sum() > VARIANTS_AT_A_TIME and lead < BITS:
        halves = [_star_links(prints, part << 1 | bit, lead + 1, radius) for bit in (0, 1)]
        return tuple(map(np.concatenate, zip(*halves)))
    low = np.uint64((1 << (BITS - lead)) - 1)
    variants, owners = [], []
    for d in range(radius + 1):
        own = np.flatnonzero(distance == d)
        masks = _flips(range(BITS - lead), radius - d)
        variants.append(((prints[own] & low)[:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    first = np.concatenate(([True], variants[1:] != variants[:-1]))
    if first.all():
        return prints[:0], prints[:0]
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    a, b = prints[owners[head[~first]]], prints[owners[~first]]
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1) if len(a) else np.stack([a, b])
    near = (pairs[0] != pairs[1]) & (np.bitwise_count(pairs[0] ^ pairs[1]) <= 2 * radius)
    return pairs[0][near], pairs[1][near]


def near_links(prints: DataFrame, *, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values, enough to connect all that
    differ in at most ``max_distance`` bits (an even number) and none that differ in more."""
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even")
    radius = max_distance // 2
    distinct = scratch_table(prints.sparkSession, prints.select("fingerprint").filter("fingerprint IS NOT NULL").distinct(),
                             "fingerprints")
    variants = distinct.count() * sum(math.comb(BITS, k) for k in range(radius + 1))
    lead = max(5, math.ceil(math.log2(max(1, variants) / VARIANTS_AT_A_TIME)))
    masks = F.array(*[F.lit(int(m)) for m in _flips(range(lead), radius)])
    part = F.shiftrightunsigned("fingerprint", BITS - lead)
    sent = distinct.select("fingerprint", F.explode(F.transform(masks, lambda m: part.bitwiseXOR(m))).alias("part"))

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        a, b = _star_links(group["fingerprint"].to_numpy().view(np.uint64), int(key[0]), lead, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sent.groupBy("part").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: ``fingerprint`` (long) and ``component_id``, the smallest id of its group.

    Words are runs of anything but ASCII white space, A-Z lower-cased; every
    shingle counts as often as it occurs. Two documents are linked if their
    fingerprints differ in at most ``max_distance`` bits, and groups are what
    links connect. NULL and empty texts have fingerprint 0 and are linked like
    any other. Repeated rows are kept. Documents with a NULL id take part; a
    group in which every id is NULL has a NULL ``component_id``.
    """
    found = scratch_table(docs.sparkSession, fingerprints(docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col)
                          .withColumnRenamed(id_col, "id"), "document-fingerprints")
    lowest = found.groupBy("fingerprint").agg(F.min("id").alias("low"))
    roots = connected_components(near_links(found, max_distance=max_distance))
    grouped = lowest.join(roots, lowest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    named = scratch_table(docs.sparkSession, grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return found.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, that of the smallest id.

    Rows are told apart by keys of their own, so ids may repeat or be NULL: of rows
    that repeat the smallest id one is kept, and one without an id only if no row of
    its group has one.
    """
    # Written once, so that every later step sees the same keys.
    rows = scratch_table(docs.sparkSession, docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                         "numbered-documents")
    key = F.struct(F.col("doc")[id_col].isNull().alias("unnamed"), F.col("doc")[id_col].alias("id"), "row")
    groups = near_duplicates(rows.select(key.alias("key"), F.col("doc")[text_col].alias("text")), shingle_words=shingle_words,
                             max_distance=max_distance, id_col="key", text_col="text")
    dropped = groups.filter("key.row != component_id.row").select("key.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
