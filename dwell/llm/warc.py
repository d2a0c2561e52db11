"""Web archives as seekable Zstandard bundles.

Each task writes its pages as WARC records to bundles of its own.  A bundle
is a row of independent Zstandard frames of about a megabyte, each with
whole records, and ends in a seek table (a skippable frame, so any
Zstandard reader takes the file).  The index maps a record to its bundle,
frame, and place in the frame, so one record costs one frame to read.

Only bundles that the index names belong to the archive: a task that is
repeated after a failure writes a new bundle, and the index keeps one of them.

Defined cases: a null payload is empty; a null url gives a record without
target; among equal payloads the smallest id is the response and all larger
ids revisit it (repeated rows with the smallest id are responses too, a null
id is always one); an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.staging import read_table, stage
from dwell.sources.scratch import new_work_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

# Numbers that the seekable Zstandard format fixes.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, start int, length int"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _headers(first: str, fields: Iterable[tuple[str, object]]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields if value is not None), "", ""]
    return "\r\n".join(lines).encode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One WARC record: the response, or a revisit that keeps its headers only."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if revisit else http + payload
    target = None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", written),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", digest),
        ("WARC-Refers-To", _record_id(refers_to) if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The columns of RECORD; a response whose payload doesn't match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (
        _page_id(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        payload if refers_to is None else None,
        size,
        digest,
        fields["WARC-Type"],
        _page_id(refers_to) if refers_to else None,
    )


class Bundle:
    """A seekable Zstandard file that is being written."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"bundle-{uuid.uuid4().hex}.warc.zst"
        self.uri = f"{folder}/{name}"
        self.file = store.open_output_stream(f"{path}/{name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open_frame = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Write a record; returns its frame, and its start and length there."""
        place = len(self.frames), len(self.open_frame), len(record)
        self.open_frame += record
        if len(self.open_frame) >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(bytes(self.open_frame))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.open_frame)))
        self.size += len(packed)
        self.open_frame.clear()

    def close(self) -> None:
        """End the file with its seek table."""
        if self.open_frame:
            self._end_frame()
        table = b"".join(ENTRY.pack(*frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


class SeekTable(NamedTuple):
    """Where each frame of a bundle begins, and its packed length."""

    starts: list[int]
    lengths: list[int]


def read_seek_table(file: pa.NativeFile) -> SeekTable:
    """The seek table at the end of an open bundle."""
    size = file.size()
    count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    table = file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
    lengths = [packed for packed, _ in ENTRY.iter_unpack(table)]
    starts = [0]
    for length in lengths:
        starts.append(starts[-1] + length)
    return SeekTable(starts[:-1], lengths)


@lru_cache(16)
def _opened(uri: str) -> tuple[pa.NativeFile, SeekTable]:
    store, path = fs.FileSystem.from_uri(uri)
    file = store.open_input_file(path)
    return file, read_seek_table(file)


def read_frame(bundle: str, frame: int) -> bytes:
    """The records of one frame, without reading the rest of the bundle."""
    file, table = _opened(bundle)
    return zstandard.ZstdDecompressor().decompress(file.read_at(table.lengths[frame], table.starts[frame]))


def with_revisits(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """Pages (page_id, url, html) with ``refers_to``: the smallest id with the same payload, if that is another.

    Payloads under ``min_payload`` bytes never refer to others.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sha1"))
    ids = hashed.where(F.octet_length(html) >= min_payload).select("page_id", "sha1")
    firsts = ids.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = ids.join(firsts, "sha1").where("page_id > refers_to").distinct()
    return hashed.join(later, ["page_id", "sha1"], "left").drop("sha1")


def write_archive(pages: DataFrame, folder: str, written: datetime | None = None) -> DataFrame:
    """Write pages (page_id, url, html, refers_to) to bundles in ``folder``, a URI that all executors reach.

    Returns the archive's index, stored beside the bundles.
    """
    stamp = (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if bundle is None or bundle.size >= BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = Bundle(folder)
                payload = (page["html"] or "").encode()
                record = format_record(page["page_id"], page["url"], payload, page["refers_to"], stamp)
                rows.append((page["page_id"], bundle.uri, *bundle.add(record)))
            yield _batch(rows, INDEX)
        if bundle:
            bundle.close()

    index = pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    arrays = [pa.array(column, _ARROW[kind]) for column, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def read_archive(index: DataFrame) -> DataFrame:
    """All records that the index lists, read and parsed frame by frame; see RECORD."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                frame = read_frame(row["bundle"], row["frame"])
                yield _batch([parse_record(frame[p["start"] : p["start"] + p["length"]]) for p in row["places"]], RECORD)

    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    return frames.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back, equal payloads stored once."""
    pages = with_revisits(read_table(spark, root, "pages"))
    index = write_archive(pages, new_work_dir(spark, "web-archive"))
    return read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
