"""Groups of spelling variants: words one edit apart, found by k-d trees over letter counts.

Each word is a point: how often it has each letter, in 32 classes, told apart up to
two. One inserted, deleted or replaced letter lowers one count by one, raises one by
one, or both, so that near words are at most two steps apart. A k-d tree splits the
words of one length by one count at a time. A word visits only the boxes that its one
lowered and one raised count can reach, among the words of its own length and of the
length below; where it meets close counts, the order of letters decides.

The upper part of each length's tree is fitted on a sample of words and deals all
words out to tasks; it settles only how evenly. Every task grows the lower part for
the words it gets.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.workspace import scratch_table

#: Words at most that the upper parts of the trees are fitted on.
SAMPLE_WORDS = 200_000
#: Words that a task should hold of its own.
CELL_WORDS = 32_768
#: Words in a box that are compared with all that visit it.
BOX_WORDS = 48
#: Comparisons made at a time.
_AT_ONCE = 1 << 22
#: Boxes of more words with equal counts are searched by words without one letter.
_ALIKE_WORDS = 2048

Tree = np.ndarray | tuple[int, "Tree", "Tree"]


def letter_words(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row ``(id, word)`` for every run of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in whole texts.

    Only A-Z are lower-cased. NULL texts have no words; repeated rows count again.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.col(text_col).cast("string"), capitals, capitals.lower())
    runs = F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return words.view(np.uint32).reshape(len(words), -1)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """Each word's letter counts as bits: for each class of letters, whether there is one, and a second."""
    found = np.zeros(len(letters), np.uint64)
    rows = max(1, _AT_ONCE // max(1, letters.shape[1]))
    for start in range(0, len(letters), rows):
        classes = letters[start:start + rows] % 32
        for c in range(32):
            n = (classes == c).sum(axis=1)
            found[start:start + rows] |= (n > 0).astype(np.uint64) << np.uint64(c) | (n > 1).astype(np.uint64) << np.uint64(32 + c)
    return found


def grow(vectors: np.ndarray, most: int, index: np.ndarray | None = None) -> Tree:
    """A k-d tree: ``(bit, words without it, words with it)``, down to boxes of at most
    ``most`` words or of words with equal counts."""
    index = np.arange(len(vectors)) if index is None else index
    own = vectors[index]
    if len(index) <= most:
        return index
    ones = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bit = int(np.abs(2 * ones - len(index)).argmin())
    if ones[bit] in (0, len(index)):
        return index
    has = (own >> np.uint64(bit) & np.uint64(1)).astype(bool)
    return bit, grow(vectors, most, index[~has]), grow(vectors, most, index[has])


def visit(tree: Tree, vectors: np.ndarray, index: np.ndarray, lower: np.ndarray, higher: np.ndarray) -> Iterator[tuple]:
    """Each box with the visitors that reach it if one of their counts may be lower (where
    ``lower`` is set) and one higher (where ``higher`` is)."""
    if not len(index):
        return
    if not isinstance(tree, tuple):
        yield tree, index
        return
    bit, without, those_with = tree
    has = (vectors[index] >> np.uint64(bit) & np.uint64(1)).astype(bool)
    go = ~has | lower
    yield from visit(without, vectors, index[go], (lower & ~has)[go], higher[go])
    go = has | higher
    yield from visit(those_with, vectors, index[go], lower[go], (higher & has)[go])


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters ``a`` become those of ``b`` by one replaced letter, or by one less if ``a`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    front = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return front + back >= b.shape[1]


def _near_alike(words: np.ndarray, visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs (visitor, word) among many words of equal counts, by what is left without one letter."""
    places, found = defaultdict(list), []
    same = len(visitors) and words.dtype == visitors.dtype
    for j, word in enumerate(words.tolist()):
        for key in ((i, word[:i] + word[i + 1:]) for i in range(len(word))) if same else (word,):
            places[key].append((j, word))
    for i, word in enumerate(visitors.tolist()):
        cut = [word[:k] + word[k + 1:] for k in range(len(word))]
        for key in enumerate(cut) if same else set(cut):
            found += [(i, j) for j, other in places.get(key, ()) if other != word]
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def near_pairs(words: np.ndarray, visitors: np.ndarray, may_raise: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (visitor, word) one edit apart; visitors are as long as the words (``may_raise``) or one letter longer."""
    letters, theirs = _letters(words), _letters(visitors)
    vectors, own = letter_vectors(letters), letter_vectors(theirs)
    found = []
    start = np.ones(len(visitors), bool)
    for box, guests in visit(grow(vectors, BOX_WORDS), own, np.arange(len(visitors)), start, start & may_raise):
        if len(box) > _ALIKE_WORDS:
            a, b = _near_alike(words[box], visitors[guests])
            found.append((guests[a], box[b]))
            continue
        rows = max(1, _AT_ONCE // (len(box) * max(1, letters.shape[1] // 16)))
        for part in (guests[k:k + rows] for k in range(0, len(guests), rows)):
            a, b = np.nonzero(np.bitwise_count(own[part][:, None] ^ vectors[box]) <= 1 + may_raise)
            a, b = part[a], box[b]
            near = _one_edit(theirs[a], letters[b])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _near_in_cell(group: pa.Table) -> pa.Table:
    """For the words that meet in a cell: how many near ones each has there, and the most frequent of them."""
    frame = group.to_pandas().sort_values("word").reset_index(drop=True)
    words, n, role = frame["word"].to_numpy(object), frame["n"].to_numpy(), frame["role"].to_numpy()
    own = np.flatnonzero(role == 0)
    a, b = [], []
    for roles, may_raise in (((0, 1), True), ((2,), False)):
        guests = np.flatnonzero(np.isin(role, roles))
        if len(own) and len(guests):
            i, j = near_pairs(words[own].astype(str), words[guests].astype(str), may_raise)
            i, j = guests[i], own[j]
            once = (role[i] != 0) | (i < j)
            a += [i[once], j[once]]
            b += [j[once], i[once]]
    pairs = pd.DataFrame({"word": np.concatenate(a or [own[:0]]), "near": np.concatenate(b or [own[:0]])})
    # Rows are in the order of words, so that the lowest row is the smallest word.
    pairs["n"] = n[pairs["near"]]
    pairs = pairs.sort_values(["word", "n", "near"], ascending=[True, False, True])
    best = pairs.drop_duplicates("word")
    return pa.table({"word": pa.array(words[best["word"]], pa.string()),
                     "n_near": pa.array(pairs.groupby("word").size().to_numpy(), pa.int64()),
                     "near_n": pa.array(best["n"].to_numpy(), pa.int64()), "near": pa.array(words[best["near"]], pa.string())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For every ``word`` of the vocabulary ``(word, n)`` that has near words: their number
    ``n_near``, the largest ``n`` among them (``near_n``) and the word that has it (``near``;
    of several, the first in code-point order). Words are distinct and not empty."""
    spark = vocabulary.sparkSession
    total = vocabulary.count()
    every = max(1, -(-total // SAMPLE_WORDS))
    chosen = vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toPandas()["word"]
    trees = {}
    for length, words in chosen.groupby(chosen.str.len()):
        vectors = letter_vectors(_letters(words.to_numpy().astype(str)))
        boxes: list[int] = []
        trees[length] = _numbered(grow(vectors, max(1, CELL_WORDS // every)), boxes), [-(-b * every // CELL_WORDS) for b in boxes]
    shared = spark.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own cell, and as a visitor to all that may hold near words."""
        for batch in batches:
            words = batch.column(0).to_numpy(zero_copy_only=False)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths).tolist():
                index = np.flatnonzero(lengths == length)
                vectors = letter_vectors(_letters(words[index].astype(str)))
                everyone, no = np.arange(len(index)), np.zeros(len(index), bool)
                home, sent = np.zeros(len(index), np.int64), []
                tree, parts = shared.value.get(length, (0, [1]))
                for box, here in visit(_boxes(tree), vectors, everyone, no, no):
                    home[here] = box[0]
                salt = np.array([zlib.crc32(w.encode()) for w in words[index]], np.int64)
                sent.append((everyone, home, salt % np.array(parts)[home], 0, length))
                for below, may_raise, role in ((0, ~no, 1), (1, no, 2)):
                    tree, parts = shared.value.get(length - below, (0, [1]))
                    for box, here in visit(_boxes(tree), vectors, everyone, ~no, may_raise):
                        b = int(box[0])
                        for part in range(parts[b]):
                            # Of two cells of one length, the later one gets visitors from the earlier.
                            go = here if below else here[(home[here] < b) | (home[here] == b) & (salt[here] % parts[b] < part)]
                            sent.append((go, np.full(len(go), b), np.full(len(go), part), role, length - below))
                for who, box, part, role, of in sent:
                    if len(who):
                        rows = pa.array(index[who])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(who), of)), pa.array(box), pa.array(part), pa.array(np.full(len(who), role)),
                             batch.column(0).take(rows), batch.column(1).take(rows)], names=["length", "box", "part", "role", "word", "n"])

    dealt = vocabulary.select("word", F.col("n").cast("bigint")).mapInArrow(
        deal, "length bigint, box bigint, part bigint, role bigint, word string, n bigint")
    near = dealt.groupBy("length", "box", "part").applyInArrow(_near_in_cell, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), "best.near")


def _numbered(tree: Tree, sizes: list[int]) -> Tree | int:
    """The tree with numbers in place of its boxes; ``sizes`` gets how many words each had."""
    if isinstance(tree, tuple):
        return tree[0], _numbered(tree[1], sizes), _numbered(tree[2], sizes)
    sizes.append(len(tree))
    return len(sizes) - 1


def _boxes(tree: Tree | int) -> Tree:
    return (tree[0], _boxes(tree[1]), _boxes(tree[2])) if isinstance(tree, tuple) else np.array([tree])


def spelling_variants(words: DataFrame, *, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the spelling it is probably a variant of.

    ``words`` has a row with a ``word`` for every occurrence. Words of at least
    ``min_length`` code points and ``min_count`` occurrences are compared; two are near
    if one inserted, deleted or replaced code point turns one into the other. A word's
    ``form`` is its most frequent near word (of several, the first in code-point
    order) if that has at least ``ratio`` times its occurrences; ``root`` follows forms
    to the last one, and is the word itself if it has none. Also gives ``n``, ``n_near``
    and ``form_n``, the form's occurrences. NULL words are ignored, and so are columns
    other than ``word``; no words give no rows.
    """
    if ratio < 2 or min_length < 1:
        raise ValueError("ratio must be at least 2 and min_length at least 1")
    spark = words.sparkSession
    counts = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = scratch_table(spark, counts.filter(F.col("n") >= min_count), "vocabulary")
    known = vocabulary.join(near_words(vocabulary), "word", "left")
    good = F.col("near_n") >= ratio * F.col("n")
    forms = scratch_table(spark, known.select("word", F.when(good, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                              F.when(good, F.col("near_n")).alias("form_n")), "word-forms")
    # Forms are ratio times as frequent, so that paths are short; each round doubles the steps taken.
    steps = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = scratch_table(spark, steps.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                               F.col("next").isNotNull().alias("moved")), "word-roots")
        steps = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
