"""Documents packed into blocks of text that later steps return to.

Steps that compare all documents send small messages between blocks and leave the
texts where they are: blocks and the answers they get are stored in tables
bucketed by block, and bringing the two together moves nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.batches import slices, utf8
from ridelens.sources.workspace import shared_root

BLOCK_BYTES = 4 << 20
#: Text in one bucket of the table of blocks.
TABLE_BUCKET_TEXT = 32 << 20


def stored_by_block(df: DataFrame, buckets: int) -> DataFrame:
    """``df`` written to the shared folder as a table bucketed by ``block``, so that
    grouping and joining by block moves nothing."""
    name = f"blocks_{uuid.uuid4().hex}"
    (df.write.bucketBy(buckets, "block").option("compression", "zstd")
     .option("path", f"{shared_root(df.sparkSession)}/ridelens/scratch/{name}").saveAsTable(name))
    return df.sparkSession.table(name)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (id, text) packed into blocks; a document is never divided."""
    ids, texts, held = [], [], 0

    def block() -> pa.RecordBatch:
        own = pa.concat_arrays(ids)
        lists = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65], pa.int64()), lists(own), lists(pa.array(list(map(len, texts)), pa.int32())),
             pa.array([b"".join(texts)], pa.binary())], names=["block", "ids", "lengths", "data"])

    for batch in slices(batches):
        ids.append(batch.column(0))
        texts += utf8(batch.column(1))
        held += sum(map(len, texts[-batch.num_rows:]))
        if held >= BLOCK_BYTES:
            yield block()
            ids, texts, held = [], [], 0
    if texts:
        yield block()
