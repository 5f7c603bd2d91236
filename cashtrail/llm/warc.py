"""WARC archives of web pages: written by tasks, read back record by record.

Each record is a gzip member of its own.  Pages whose payload another page has
too are revisits of that page and carry HTTP headers only.  Tasks write archives
under names of their own and return them; only archives named in the result of
finished tasks count, so a lost or repeated task leaves no half-written record
in any later reading.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.llm.tables import stored
from cashtrail.sources.store import shared_work_dir

ARCHIVE_BYTES = 64_000_000  # compressed, about
#: Archives that a task reads at most, about, however small they are.
READ_FILES = 8
READ_BYTES = 1 << 20
_DATE = "2026-01-01T00:00:00Z"  # pages carry no time of their own


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id, url: str | None, payload: bytes, refers_to, revisit: bool) -> bytes:
    """One WARC response or revisit record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": _DATE, "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Content of each gzip member of a stream, read a piece at a time."""
    unpack, parts, data = zlib.decompressobj(31), [], stream.read(READ_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        if unpack.eof:
            yield b"".join(parts)
            data = unpack.unused_data or stream.read(READ_BYTES)
            unpack, parts = zlib.decompressobj(31), []
        else:
            data = stream.read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(record: bytes) -> dict:
    """Header fields, HTTP headers and payload of a record; its length and digests are verified."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    size = int(fields["Content-Length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: wrong content length")
    if f"sha1:{digest(block)}" != fields["WARC-Block-Digest"]:
        raise ValueError(f"{fields['WARC-Record-ID']}: the block has another digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response" and f"sha1:{digest(payload)}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload has another digest")
    return {"fields": fields, "http": dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), "payload": payload}


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, size, n = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64()), pa.array([size], pa.int64())],
                                              names=["file", "records", "bytes"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to", "revisit")), strict=True):
                if out is None:
                    path, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                page_id, url, html, refers_to, revisit = row
                record = _record(page_id, url, (html or "").encode(), refers_to, revisit)
                out.write(record)
                size, n = size + len(record), n + 1
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and list the archives: file, records, bytes.

    ``folder`` is a URI all executors can write to.  Of pages with equal payloads
    of ``least_bytes`` or more, the one with the largest page_id is stored as a
    response and the others as revisits.  A null html is an empty payload; rows
    with a null page_id are responses.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    keyed = pages.withColumn("key", F.sha2(F.coalesce("html", F.lit("")), 256))
    repeated = keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy("key").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    revisit = F.coalesce(F.col("page_id") < F.col("refers_to"), F.lit(False))
    rows = keyed.join(repeated, "key", "left").select("page_id", "url", "html", "refers_to", revisit.alias("revisit"))
    return stored(rows.mapInArrow(_write(folder), "file string, records long, bytes long"))


def read_archives(archives: DataFrame, folder: str, payload: bool = False) -> DataFrame:
    """One row per record of the listed archives (file, bytes), with the payload if asked for.

    Archives are read from start to end, a megabyte at a time; a record with a
    wrong length or digest stops the reading with an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows = []
                    for record in map(parse, members(stream)):
                        fields = record["fields"]
                        rows.append({
                            "page_id": _number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                            "payload_bytes": int(record["http"]["Content-Length"]),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
                            "refers_to": _number(fields.get("WARC-Refers-To", ""))} | ({"payload": record["payload"]} if payload else {}))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payload else [])])
    kinds = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
             + ", payload binary" * payload)
    files, size = archives.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return archives.repartition(1 + files // READ_FILES + size // ARCHIVE_BYTES).mapInArrow(run, kinds)


def _number(urn: str) -> int | None:
    """The page id in a record id; none if it is missing."""
    digits = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def archive_folder(spark) -> str:
    """A new folder for archives in the cluster's shared work folder."""
    root = shared_work_dir(spark)
    return f"{root if '://' in root or root.startswith('file:') else f'file://{root}'}/archives/{uuid.uuid4().hex}"
