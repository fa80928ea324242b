"""Web archives (WARC) as seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own, and each archive
ends with a seek table that gives every frame's size. With the index, which maps
a record to its archive, frame and offset inside the frame, a reader unpacks one
frame to get one record. Ordinary Zstandard tools read the archives as well; to
them the seek table is a frame to skip.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.batches import slices, utf8
from ridelens.sources.workspace import scratch_table

#: Payloads shorter than this are always stored.
MIN_SHARED_BYTES = 100
FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
#: Frames that a task reads.
TASK_FRAMES = 32

#: The seekable format's marks: a frame to skip, and the end of the seek table.
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1

INDEX = "record_id string, archive string, frame int, offset int"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all machines reach, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


def _urn(record_id: str) -> str:
    return f"<urn:page:{quote(record_id, safe='')}>"


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; one that refers to another leaves its payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Refers-To": None if refers_to is None else _urn(refers_to),
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes one archive, frame by frame."""

    def __init__(self, path: str, frame_bytes: int) -> None:
        system, at = _open(path)
        self.path, self.frame_bytes = path, frame_bytes
        self.file = system.open_output_stream(at, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.held: list[bytes] = []
        self.held_bytes = self.written = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Adds a record; its frame's number and its offset in that frame."""
        if self.held and self.held_bytes + len(data) > self.frame_bytes:
            self.end_frame()
        place = len(self.frames), self.held_bytes
        self.held.append(data)
        self.held_bytes += len(data)
        return place

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
        self.file.write(packed)
        self.frames.append((len(packed), self.held_bytes))
        self.written += len(packed)
        self.held, self.held_bytes = [], 0

    def close(self) -> None:
        if self.held:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


class ArchiveReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, path: str) -> None:
        system, at = _open(path)
        self.file = system.open_input_file(at)
        size = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != _SEEKABLE:
            raise ValueError(f"no seek table at the end of {path}")
        self.places, start = [], 0
        for packed, plain in struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)):
            self.places.append((start, packed, plain))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, plain = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=plain)


def parse(frame: bytes, offset: int) -> tuple:
    """The record at an offset of an unpacked frame, as ``RECORDS`` names its values (its id excepted)."""
    head, start = frame[offset:frame.index(b"\r\n\r\n", offset)].decode(), frame.index(b"\r\n\r\n", offset) + 4
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    block = frame[start:start + int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields["WARC-Type"], fields.get("WARC-Refers-To"), digest, length, fields.get("WARC-Target-URI"), payload


def with_revisits(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Adds ``refers_to``: for a payload stored under a smaller id, that id, else NULL.

    Only ids and digests are compared; texts move once, by their own page's id.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    slim = pages.filter(F.octet_length(payload) >= MIN_SHARED_BYTES).select(
        F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"))
    slim = scratch_table(pages.sparkSession, slim.filter("id IS NOT NULL"), "page-digests")
    firsts = slim.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last")
    firsts = scratch_table(pages.sparkSession, firsts.select("digest", "first"), "shared-payloads")
    later = slim.join(firsts, "digest").filter("id != first").select(F.col("id").alias("_later"), F.col("first").alias("refers_to"))
    return pages.join(later.distinct(), pages[id_col] == later["_later"], "left").drop("_later")


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", frame_bytes: int = FRAME_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes every page as a record to archives in ``folder``; returns their index.

    ``folder`` must be reachable from all machines. A payload of at least
    ``MIN_SHARED_BYTES`` that several pages have is stored once, under the
    smallest id; the others become revisit records. A NULL text is an empty
    payload, a NULL url leaves the field out, and a page without an id is stored
    in full under an empty one; the index keeps its NULL. Each attempt of a task writes files of its own, and the
    index names only those of the attempts that counted.
    """
    system, at = _open(folder)
    system.create_dir(at, recursive=True)
    ready = with_revisits(pages.select(id_col, url_col, html_col), id_col=id_col, html_col=html_col).select(
        F.col(id_col).cast("string"), F.col(url_col), F.col(html_col), F.col("refers_to").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in slices(batches):
            places = []
            ids, urls, refers = (batch.column(k).to_pylist() for k in (0, 1, 3))
            for page, url, payload, first in zip(ids, urls, utf8(batch.column(2)), refers):
                if writer and writer.written > archive_bytes:
                    writer.close()
                    writer = None
                writer = writer or ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                data = record(page or "", url, payload, hashlib.sha256(payload).hexdigest(), first, date)
                places.append((page, writer.path, *writer.add(data)))
            columns = zip(*places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int32()))],
                names=["record_id", "archive", "frame", "offset"])
        if writer:
            writer.close()

    return scratch_table(pages.sparkSession, ready.mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index name: any part of the index will do.

    Each needed frame is unpacked once. ``payload`` is NULL for revisit records,
    whose ``refers_to`` names the record that holds it.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = number = reader = frame = None
        for batch in slices(batches):
            rows = []
            for record_id, archive, wanted, offset in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != path:
                    path, number, reader = archive, None, ArchiveReader(archive)
                if wanted != number:
                    number, frame = wanted, reader.frame(wanted)
                kind, refers_to, digest, length, url, payload = parse(frame, offset)
                rows.append((record_id, url, kind, refers_to, digest, length, payload if kind == "response" else None))
            types = (pa.string(),) * 5 + (pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # The index is small, so that Spark would give all of it, and with it all payloads, to a few tasks.
    frames = index.select("archive", "frame").distinct().count()
    near = index.select("record_id", "archive", "frame", "offset").repartition(-(-frames // TASK_FRAMES) or 1, "archive", "frame")
    found = near.sortWithinPartitions("archive", "frame", "offset").mapInArrow(read, RECORDS)
    refers_to = F.url_decode(F.regexp_extract("refers_to", "^<urn:page:(.*)>$", 1))
    return found.withColumn("refers_to", refers_to)
