"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames of about ``FRAME_BYTES``, each compressed on its own, and the file ends with a seek table in
the Zstandard seekable format.  An index gives each record's bundle, frame and place within the frame, so one record costs
one short read.  Any Zstandard tool can still decompress a whole bundle.

Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest id is stored; the others become
revisit records that name it.

Tasks write files of their own with unique names.  The index lists those of the tasks that succeeded and is stored before
it is used, so a repeated task leaves at most an unlisted file.

Defined results: a null page has an empty payload; a null URL becomes ``about:blank``; characters that may not stand in a
header are percent-encoded; a null id stays null, and such pages are revisits of an equal page that has one.  Rows that repeat an id and payload get equal records.  An empty table gives no bundles.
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
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.common import measured
from tillroll.llm.files import storage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
LEAST_SHARED = 100
DATE = "1970-01-01T00:00:00Z"

# Zstandard seekable format: the table is a skippable frame with one entry a frame, then the number of frames, a
# descriptor byte and the closing magic number, all little-endian.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

INDEX = "page_id bigint, bundle string, frame bigint, frame_start bigint, frame_bytes bigint, start bigint, bytes bigint"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
          "payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[dict]:
    """The records of a frame.  Length and digest of stored payloads are taken from the payload, not the header."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        http, _, payload = data[start:at].partition(b"\r\n\r\n")
        at += 4
        number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
        stored = fields["WARC-Type"] == "response"
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        yield {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
               "refers_to": number("WARC-Refers-To"), "payload_bytes": len(payload) if stored else size,
               "payload_digest": hashlib.sha256(payload).hexdigest() if stored
               else fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload": payload if stored else None}


class Bundle:
    """A bundle being written; ``add`` returns index rows when it closes a frame."""

    def __init__(self, folder: str) -> None:
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = storage(self.uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.size, self.frames, self.waiting, self.held = files.open_output_stream(path, compression=None), 0, [], [], 0

    def add(self, page_id: int, data: bytes) -> list[tuple]:
        self.waiting.append((page_id, data))
        self.held += len(data)
        return self.flush() if self.held >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(data for _, data in self.waiting))
        self.file.write(packed)
        rows, start = [], 0
        for page_id, data in self.waiting:
            rows.append((page_id, self.uri, len(self.frames), self.size, len(packed), start, len(data)))
            start += len(data)
        self.frames.append((len(packed), self.held))
        self.size += len(packed)
        self.waiting, self.held = [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(ENTRY.pack(*frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()
        return rows


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


INDEX_SCHEMA = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in INDEX.split(", ")])
RECORD_SCHEMA = pa.schema([(c.split()[0], {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[
    c.split()[1]]) for c in RECORD.split(", ")])


def write_bundles(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes all pages to bundles below ``folder`` and returns the index: where each record is."""
    payload = F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(f"`{key}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = rows.join(measured(shared), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            done = []
            for page_id, address, body, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or Bundle(folder)
                done += bundle.add(page_id, record(page_id, address, body, digest, refers_to))
                if bundle.size >= BUNDLE_BYTES:
                    done += bundle.close()
                    bundle = None
            yield _batch(done, INDEX_SCHEMA)
        if bundle:
            yield _batch(bundle.close(), INDEX_SCHEMA)

    return known.mapInArrow(write, INDEX).checkpoint()


def seek_table(uri: str) -> list[tuple[int, int, int]]:
    """Start, compressed and full size of each frame, read from the end of a bundle."""
    files, path = storage(uri)
    with files.open_input_file(path) as file:
        size = file.size()
        file.seek(size - FOOTER.size)
        count, _, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        file.seek(size - FOOTER.size - count * ENTRY.size)
        table, at, frames = file.read(count * ENTRY.size), 0, []
    for packed, full in ENTRY.iter_unpack(table):
        frames.append((at, packed, full))
        at += packed
    return frames


def read_frame(uri: str, start: int, size: int) -> bytes:
    files, path = storage(uri)
    with files.open_input_file(path) as file:
        file.seek(start)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def read_record(entry: dict) -> dict:
    """One record, by its row of the index."""
    frame = read_frame(entry["bundle"], entry["frame_start"], entry["frame_bytes"])
    return next(parse(frame[entry["start"]:entry["start"] + entry["bytes"]]))


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the bundles named in column ``bundle``; frames are read side by side."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                table = seek_table(uri)
                yield pa.RecordBatch.from_pydict({
                    "bundle": pa.array([uri] * len(table), pa.string()),
                    "start": pa.array([f[0] for f in table], pa.int64()),
                    "size": pa.array([f[1] for f in table], pa.int64())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = read_frame(row["bundle"], row["start"], row["size"])
                yield _batch([tuple(found.values()) for found in parse(data)], RECORD_SCHEMA)

    listed = bundles.select("bundle").distinct().mapInArrow(frames, "bundle string, start bigint, size bigint")
    return listed.repartition(F.xxhash64("bundle", "start")).mapInArrow(records, RECORD)
