"""WARC archives in which a payload is stored once and later copies are revisit records.

Payload digests are grouped over all pages to find each payload's response. A payload with many copies is
dealt to several tasks when pages meet their response's id. The pages are then written
with fresh headers, each task to files of its own in shared storage, one gzip member per record. A list
of the finished files, itself a table, is what readers go by, so files of lost tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.stored import stored
from assay.operators.lookup import hot_keys, lookup_join

#: Copies of one payload that a task takes, about.
COPIES_TOGETHER = 2000
#: A task begins another file after this many bytes.
FILE_BYTES = 256 << 20
#: Rows handed back to Spark together when reading.
BATCH_ROWS = 4096
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long"


def resolve_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                     min_bytes: int = 0, copies_together: int = COPIES_TOGETHER) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``response``, the page whose record holds the payload.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is the response;
    ``response`` is null for it and for every smaller payload. A null payload is empty. Rows that share
    the largest id are all responses, and rows without an id are revisits if any copy has one.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8")
    records = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                           payload.alias("payload"), F.sha1(payload).alias("digest"))
    digests = stored(records.where(F.length("payload") >= min_bytes).select("digest", "page_id"), "payload-digests")
    copies = digests.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = lookup_join(records, copies, "digest", hot=hot_keys(digests, "digest", copies_together))
    return found.select(*records.columns, F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("response"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, response: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, and so the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if response is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if response is not None:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{response}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``resolve_revisits`` below ``folder``, a shared path or URI; one row per file.

    The result lists ``path`` and ``records`` of each finished file. Tasks without rows write no file.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        out, path, count = None, "", 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    files.create_dir(root, recursive=True)
                    path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(path, compression=None)
                out.write(gzip.compress(record(*[value.as_py() for value in row], date), 1, mtime=0))
                count += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stored(records.mapInArrow(write, "path string, records long"), "warc-files")


def _headers(file: BinaryIO) -> dict[bytes, bytes]:
    """The header lines up to the next empty one, by lower-case name; none at the file's end."""
    found = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(urn: bytes | None) -> int | None:
    number = (urn or b"").strip(b"<>").removeprefix(b"urn:page:")
    return int(number) if number else None


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """The rows, as in ``READ``, of the records in an unpacked archive; a damaged payload is an error."""
    while headers := _headers(file):
        left = int(headers[b"content-length"])
        http = []
        while line := file.readline():
            left -= len(line)
            if line == b"\r\n":
                break
            http.append(line.partition(b": "))
        length = next(int(value) for name, _, value in http if name.lower() == b"content-length")
        digest = headers[b"warc-payload-digest"].removeprefix(b"sha1:").decode()
        kind = headers[b"warc-type"].decode()
        if kind == "response":
            payload = file.read(left)
            if len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload in record {headers[b'warc-record-id'].decode()}")
        else:
            file.read(left)
        file.read(4)
        yield (_page(headers[b"warc-record-id"]), headers[b"warc-target-uri"].decode(), kind, digest, length,
               _page(headers.get(b"warc-refers-to")))


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record, as in ``READ``, of the files that ``write_archives`` listed for ``folder``."""
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder)
        for path in (path for paths in batches for path in paths.column(0).to_pylist()):
            with store.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as file:
                rows = []
                for row in read_records(file):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, READ)
