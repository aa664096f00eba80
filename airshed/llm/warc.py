"""Web archives with a two-level capture index.

Pages become WARC records, each its own gzip member, in archives of bounded size.
Of records with equal payloads one is a full response and the others revisit it.

The capture index has two levels.  Captures are sorted by URL key (the host name
reversed, so pages of a site lie together) and compressed in blocks; a sparse
directory holds the first key and the place of every block.  A look-up searches
the directory by bisection, reads the byte range of one block, and then the byte
range of one record.

Archives and index lie in a folder that all executors share.  A task writes files
of its own and reports their contents, so what a lost or repeated task left
behind is never referred to.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.workspace import Workspace

ARCHIVE_BYTES = 256 << 20
BLOCK_LINES = 3000
#: Entries of the directory, at most; larger collections get longer blocks.
DIRECTORY_ENTRIES = 100_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, page_id long, file string, offset long, length long"
ENTRY = "first_key string, file string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    payload: bytes


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``com,example,www:8080)/path?query``.  Scheme and fragment don't count; null gives ``)/``."""
    try:
        parts = urlsplit(url or "")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not a URL by the standard; keep it whole
        return f"){url}"
    host = ",".join(reversed((parts.hostname or "").split(".")))
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; ``first`` is the page it revisits, if any."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "WARC-Refers-To-Page-ID": first,
        "WARC-Profile": PROFILE if first is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def decode_record(member: bytes) -> Record:
    """Read a record back.  A response's digest and length are those of the payload found in it."""
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page_id, first = (None if fields.get(k) is None else int(fields[k]) for k in ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rsplit(b": ", 1)[1]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return Record(page_id, fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], first, payload)


class _Appender:
    """Appends to files of a shared folder, starting a new one when the last is full."""

    def __init__(self, folder: str, suffix: str) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.suffix, self.out, self.size = suffix, None, 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Write ``data``; returns its file, offset and length."""
        if self.out is None or self.size + len(data) > ARCHIVE_BYTES:
            self.close()
            self.name, self.size = f"{self.folder}/{uuid.uuid4().hex}{self.suffix}", 0
            self.store.create_dir(self.folder)
            self.out = self.store.open_output_stream(self.name, compression=None)
        self.out.write(data)
        self.size += len(data)
        return self.name, self.size - len(data), len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


class _Ranges:
    """Reads byte ranges, keeping the last file open."""

    def __init__(self, folder: str) -> None:
        self.store, self.name, self.file = fs.FileSystem.from_uri(folder)[0], None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.close()
            self.name, self.file = name, self.store.open_input_file(name)
        self.file.seek(offset)
        return self.file.read(length)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into archives under ``folder``.

    Of equal payloads of at least ``least_bytes``, the one with the smallest
    ``page_id`` is the response and the others revisit it; shorter ones are all
    responses.  A null ``html`` is an empty payload.  Returns the captures: URL
    key, page, and place of the record.  Store them before use: every evaluation
    writes the archives again.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    firsts = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = Workspace(pages.sparkSession, "warc-digests").store(firsts.where("n > 1").drop("n"))
    linked = rows.join(repeated, "digest", "left").withColumn("first", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Appender(folder, ".warc.gz")
        for batch in batches:
            found = []
            for page_id, url, html, digest, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "first")), strict=True):
                page, address = page_id.as_py(), url.as_py()
                record = encode_record(page, address, html.as_buffer().to_pybytes(), digest.as_py(), first.as_py(), date)
                found.append((url_key(address), page, *archive.add(record)))
            yield _batch(found, CAPTURE)
        archive.close()

    return linked.select("page_id", "url", "html", "digest", "first").mapInArrow(write, CAPTURE)


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted, compressed blocks under ``folder``; returns the directory, one row per block.

    Store the directory before use, as every evaluation writes the blocks again.
    """
    lines = max(BLOCK_LINES, captures.count() // DIRECTORY_ENTRIES + 1)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, held = _Appender(folder, ".cdx.z"), []

        def block(rows: list[tuple]) -> tuple:
            return rows[0][0], *index.add(zlib.compress("\n".join("\t".join(map(str, r)) for r in rows).encode()))

        entries = []
        for batch in batches:
            held += zip(*(batch.column(c).to_pylist() for c in ("url_key", "page_id", "file", "offset", "length")), strict=True)
            while len(held) >= lines:
                entries.append(block(held[:lines]))
                held = held[lines:]
        if held:
            entries.append(block(held))
        index.close()
        yield _batch(entries, ENTRY)

    escaped = captures.withColumn("url_key", F.regexp_replace("url_key", r"[\x00-\x20]", "%20"))
    return escaped.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(write, ENTRY)


def _captures(block: bytes) -> list[tuple[str, int | None, str, int, int]]:
    rows = (line.split("\t") for line in zlib.decompress(block).decode().split("\n"))
    return [(key, None if page == "None" else int(page), file, int(offset), int(length)) for key, page, file, offset, length in rows]


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Read every capture of an index: its blocks, then the byte range of each record, in archive order."""

    def captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = _Ranges(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                yield _batch(_captures(ranges.read(entry["file"], entry["offset"], entry["length"])), CAPTURE)
        ranges.close()

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = _Ranges(folder)
        for batch in batches:
            yield _batch([decode_record(ranges.read(c["file"], c["offset"], c["length"]))[:6] for c in batch.to_pylist()], RECORD)
        ranges.close()

    found = directory.repartition("first_key", "offset").mapInArrow(captures, CAPTURE)
    return found.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(records, RECORD)


def look_up(directory: DataFrame, folder: str, url: str) -> list[Record]:
    """All captures of one URL, with their payloads (a revisit's own payload is empty)."""
    entries = sorted(directory.collect())
    key = "".join("%20" if c <= " " else c for c in url_key(url))
    at = max(0, bisect_left([e.first_key for e in entries], key) - 1)
    ranges, found = _Ranges(folder), []
    while at < len(entries) and entries[at].first_key <= key:
        rows = _captures(ranges.read(*entries[at][1:]))
        i = bisect_left(rows, key, key=lambda r: r[0])
        while i < len(rows) and rows[i][0] == key:
            found.append(decode_record(ranges.read(*rows[i][2:])))
            i += 1
        at += 1
    ranges.close()
    return found


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table, index it, and read every record back through the index."""
    work = Workspace(spark, "warc")
    captures = work.store(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{work.root}/archives"))
    directory = work.store(build_index(captures, f"{work.root}/index"))
    return read_archives(directory, f"{work.root}/archives").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
