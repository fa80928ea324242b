"""Documents packed into training sequences of one length by best-fit decreasing.

Documents become token ids; only those longer than a sequence are cut. Pieces are
then placed from the longest to the shortest, each into the open sequence with the
least room that still takes it, which a segment tree over the remaining capacities
finds in logarithmic time. Pieces of equal length are interchangeable, so the
packing needs only how many pieces there are of each length: at most as many
numbers as a sequence has tokens, however large the corpus. It yields runs of equal
placements, and every piece looks up its own by its number among those of its length.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.batches import slices
from ridelens.sources.workspace import scratch_table

#: Strings between white space whose ids a Python worker remembers.
REMEMBERED = 600_000
#: Text encoded at a time.
PART_BYTES = 1 << 23
#: Rows numbered together, as a power of two.
_BLOCK_BITS = 17
#: Bits that hold a piece's number among those of its length.
_NUMBER_BITS = 42


class RoomTree:
    """A segment tree over remaining capacities that finds the least one in use of at least a given size."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        node = self.leaves + room
        self.used[node] = used
        while node > 1:
            node >>= 1
            self.used[node] = self.used[2 * node] | self.used[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        node = self.leaves + size
        while not self.used[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Gives runs ``(length, number, sequence, each, offset)``: from the piece of that
    number on, ``each`` pieces at a time go into one sequence after another, from
    ``sequence`` on, the first of them at ``offset``. The number of runs is bounded
    by the capacity, not by the number of pieces.
    """
    tree, open_at, runs, opened = RoomTree(capacity), defaultdict(list), [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            open_at[room].append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = open_at[room].pop()
                tree.mark(room, bool(open_at[room]))
            # A sequence that took a piece is the tightest for the next one, until it is full.
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            for pieces, sequences in ((each, full), (rest, 1)):
                if pieces and sequences:
                    runs.append((length, number, first, pieces, capacity - room))
                    leave(room - pieces * length, first, sequences)
                    number, left = number + pieces * sequences, left - pieces * sequences
                    first, n = first + sequences, n - sequences
            leave(room, first, n)
    return runs


def place(pieces: DataFrame, capacity: int = 4096, *, length_col: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best-fit decreasing gives each.

    A sequence holds at most ``capacity``; its pieces lie side by side from 0 on.
    Every row is placed, repeated ones too. A length that is NULL, below 1 or above
    ``capacity`` fits nowhere: its row stays, with both columns NULL. The rows are
    written once to the shared folder, so that all steps see the same numbering.
    """
    spark = pieces.sparkSession
    row = F.monotonically_increasing_id()
    rows = scratch_table(spark, pieces.select(F.struct("*").alias("item"), F.col(length_col).cast("long").alias("size"), row.alias("row")),
                         "pieces-to-pack").withColumn("block", F.shiftright("row", _BLOCK_BITS))
    counts = rows.filter(F.col("size").between(1, capacity)).groupBy("size", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = scratch_table(spark, counts.withColumn("first", F.sum("n").over(earlier) - F.col("n")), "piece-lengths")
    runs = best_fit_decreasing({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, capacity)
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def found(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, start, sequence, each, offset = shared.value.T
        size, number = size.to_numpy(), number.to_numpy()
        k = np.searchsorted(length << _NUMBER_BITS | start, size << _NUMBER_BITS | number, "right") - 1
        nth, within = np.divmod(number - start[k], each[k])
        return pd.DataFrame({"sequence_id": sequence[k] + nth, "offset": offset[k] + within * size})

    alike = Window.partitionBy("size", "block").orderBy("row")
    fits = F.col("size").between(1, capacity)
    numbered = rows.filter(fits).withColumn("nth", F.row_number().over(alike) - 1).join(counts, ["size", "block"])
    placed = numbered.select("item.*", found("size", F.col("first") + F.col("nth")).alias("place"))
    none = F.lit(None).cast("struct<sequence_id: bigint, offset: bigint>").alias("place")
    placed = placed.unionByName(rows.filter(~F.coalesce(fits, F.lit(False))).select("item.*", none))
    return placed.select(*[placed[c] for c in pieces.columns], "place.*")


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Where white space only separates words, each distinct string between white space
    is encoded once and remembered; otherwise texts are encoded whole.
    """

    def __init__(self, source: str) -> None:
        # Spark runs as many workers as there are cores, so that further threads only cost time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, marks, two, both = self._encode(["One", ".,", "two", " One.,\n two "])
        self.apart = one + marks + two == both
        self._forget()

    def _forget(self) -> None:
        #: Each remembered string's number; its ids lie in ``ids`` from ``ends[number]`` to ``ends[number + 1]``.
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        if not self.apart:
            return [np.array(ids, "<u4").tobytes() for ids in self._encode(texts.to_pylist())]
        found, start = [], 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + PART_BYTES)))
            if end == start + 1 and pc.binary_length(texts[start]).as_py() > PART_BYTES:
                found.append(b"".join(self._encode_words(pa.array([part], pa.string()))[0] for part in _parts(texts[start].as_py())))
            else:
                found += self._encode_words(texts[start:end])
            start = end
        return found

    def _encode_words(self, texts: pa.StringArray) -> list[bytes]:
        # A mark behind an ASCII letter begins a token, so that a word is the same with and without it.
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z])([.,;:!?])", r"\1 \2"))
        words = lists.flatten().dictionary_encode()
        names, which = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [name for name in names if name not in self.known]
        ids = self._encode(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))))
        number = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[which]
        size = self.ends[number + 1] - self.ends[number]
        ends = np.concatenate(([0], np.cumsum(size)))
        data = self.ids[np.repeat(self.ends[number] - ends[:-1], size) + np.arange(ends[-1])].astype("<u4").tobytes()
        cuts = (4 * ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]).tolist()
        return [data[start:end] for start, end in zip(cuts, cuts[1:])]


def _parts(text: str) -> Iterator[str]:
    """A text cut at white space into parts of about ``PART_BYTES``."""
    start = 0
    while start < len(text):
        space = re.compile(r"[ \t-\r]").search(text, start + PART_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def token_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's token ids, followed by ``end_id``, in pieces of at most ``capacity``.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    numbers). All pieces of a document but the last have ``capacity`` ids. NULL and
    empty texts have only ``end_id``. Every row of ``docs`` counts as a document;
    its other columns are ignored. The tokenizer file is read on the driver and sent
    to the tasks; special strings inside texts are taken as the file says.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"source": f.read()})
    end, most = struct.pack("<I", end_id), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy, and with it the ids of known words, from task to task.
        own = shared.value
        if "encoder" not in own:
            own["encoder"] = Encoder(own["source"])
        for batch in slices(batches, 4096):
            made = [(i, n, ids[k:k + most]) for i, text in enumerate(own["encoder"].encode(batch.column(1).fill_null("")))
                    for ids in (text + end,) for n, k in enumerate(range(0, len(ids), most))]
            owner, piece, ids = zip(*made)
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(piece), pa.array(piece.astype(np.int64) * capacity),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {picked.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)
