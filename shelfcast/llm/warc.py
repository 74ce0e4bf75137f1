"""Web archives as seekable Zstandard bundles: records grouped into frames that can be read alone.

Each task writes bundles of its own. A bundle is a row of independent frames of about a
megabyte, followed by a seek table in a frame that ordinary readers skip. The index maps
every record to its bundle, its frame and its place in that frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import written
from shelfcast.session import run_dir

# The published seekable format: a skippable frame that ends in a count, a descriptor and a magic number.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
RECORD_ID = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One archive record: a response with its payload, or a revisit that names the page holding it."""
    name = f"{RECORD_ID}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {quote(url or name, safe=':/?#[]@!$&()*+,;=%~')}",
             "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """The record at ``start``: its headers, HTTP head and payload, and where the next one starts."""
    head_end = data.index(b"\r\n\r\n", start)
    headers = dict(line.split(": ", 1) for line in data[start:head_end].decode().split("\r\n")[1:])
    begin, size = head_end + 4, int(headers["Content-Length"])
    http, _, payload = data[begin:begin + size].partition(b"\r\n\r\n")
    return headers, http, payload, begin + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame that lists each frame's size, compressed and not."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + FOOTER.pack(len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Offset, compressed size and full size of each frame of a bundle."""
    size = file.size()
    number, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    table = file.read_at(8 * number, size - FOOTER.size - 8 * number)
    frames, offset = [], 0
    for compressed, full in struct.iter_unpack("<II", table):
        frames.append((offset, compressed, full))
        offset += compressed
    return frames


class Bundle:
    """A bundle being written; it yields index rows of ids, frames and places."""

    def __init__(self, folder: str) -> None:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"bundle-{uuid.uuid4().hex}.warc.zst"
        self.uri, self.file = f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.offset = 0
        self.open: list[bytes] = []
        self.rows: list[tuple[int | None, str, int, int, int]] = []
        self.filled = 0

    def add(self, page_id: int | None, data: bytes) -> None:
        self.rows.append((page_id, self.uri, self.offset, self.filled, len(data)))
        self.open.append(data)
        self.filled += len(data)
        if self.filled >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.file.write(packed)
            self.frames.append((len(packed), self.filled))
            self.offset += len(packed)
            self.open, self.filled = [], 0

    def close(self) -> list[tuple[int | None, str, int, int, int]]:
        self.end_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()
        return self.rows


INDEX = "page_id long, bundle string, frame_offset long, place long, length long"
RECORD = "page_id long, url string, payload binary, payload_digest string, payload_bytes long, record_type string, refers_to long"
RECORD_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()),
                           ("payload_bytes", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as bundles below ``folder``; returns the stored index.

    Of equal payloads of ``min_bytes`` or more, the page with the largest id holds the
    payload and the others refer to it; rows repeated with that id each hold it. A null
    html is an empty payload, a null url is replaced by the record's name, and a page
    without an id never holds a payload for others. Other columns are left out.

    A task that is repeated writes new bundles; only those in the index count.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    digested = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    copied = (digested.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.count("*").alias("n"), F.max("page_id").alias("holder"))
              .where("n > 1 AND holder IS NOT NULL").select("digest", "holder"))
    rows = digested.join(written(copied, "repeated_payloads"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def indexed(done: Bundle) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done.close(), strict=True),
                                                (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["page_id", "bundle", "frame_offset", "place", "length"])

        bundle = None
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or Bundle(folder)
                bundle.add(page_id, record(page_id, url, (html or "").encode(), digest, refers_to))
                if bundle.offset >= BUNDLE_BYTES:
                    yield indexed(bundle)
                    bundle = None
        if bundle:
            yield indexed(bundle)

    return written(rows.mapInArrow(write, INDEX), "archive_index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles in ``index``, a frame at a time as their seek tables list them.

    Columns: ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_digest`` (SHA-1 in
    hexadecimal), ``payload_bytes``, ``record_type`` and ``refers_to``. A payload that doesn't
    match its digest is an error.
    """
    def list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    frames = read_seek_table(file)
                columns = [pa.array([f[k] for f in frames], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array([uri] * len(frames)), *columns], names=["bundle", "at", "size", "full"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, at, size, full in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, at), max_output_size=full)
                rows, start = [], 0
                while start < len(data):
                    headers, http, payload, start = parse(data, start)
                    rows.append(described(headers, http, payload))
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_FIELDS)

    frames = index.select("bundle").distinct().mapInArrow(list_frames, "bundle string, at long, size long, full long")
    return frames.repartition("bundle", "at").mapInArrow(read, RECORD)


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, in the columns of ``read_archives``.

    Give it the index rows of the pages you want: only their frames are read, each once and
    no further than its last wanted record. Repeated rows give repeated records.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for uri, at, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    file.seek(at)
                    data = zstandard.ZstdDecompressor().stream_reader(file).read(max(r["place"] + r["length"] for r in records))
                rows += [described(*parse(data, r["place"])[:3]) for r in records]
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_FIELDS)

    # A frame holds about a megabyte, so its index rows are few.
    frames = index.groupBy("bundle", "frame_offset").agg(F.collect_list(F.struct("place", "length")).alias("records"))
    return frames.mapInArrow(read, RECORD)


def described(headers: dict[str, str], http: bytes, payload: bytes) -> dict:
    """A record's fields, checked against its digest."""
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't match its digest")

    def page(name: str) -> int | None:
        number = headers.get(name, "").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number.lstrip("-").isdigit() else None

    return {"page_id": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "payload": None if revisit else payload,
            "payload_digest": digest, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back, and lists what each record says of its payload."""
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), run_dir(spark, "archives"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
