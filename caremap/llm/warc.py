"""Write pages as WARC archives and read archives back.

Archives follow WARC/1.1 with one gzip member for each record. A page whose payload equals that of
an earlier page becomes a revisit record, which names the earlier record and keeps only the HTTP
header. The reader goes through an archive once: it decompresses member by member, frames each
record by its Content-Length and checks the payload against its digest.

Archives lie in a folder that all machines share. Each task writes files of its own under new names
and reports them, and only reported files are read, so a task that is lost and run again leaves no
record twice.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.sources.files import FileInfo
from caremap.session import ensure_checkpoint_dir, scratch_path

ARCHIVE_BYTES, CHUNK_BYTES, GZIP_LEVEL = 256 << 20, 1 << 20, 3
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(FileInfo(path, path.rsplit("/", 1)[-1], 0).uri)


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record. For a revisit only the HTTP header of the payload is kept."""
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or f"{PAGE_ID}{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_ID}{page_id}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        header += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{PAGE_ID}{refers_to}>"]
    return ("\r\n".join([*header, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """The decompressed content of each gzip member, read a chunk at a time."""
    data = stream.read(CHUNK_BYTES)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else stream.read(CHUNK_BYTES)
        yield b"".join(parts)
        data = data or stream.read(CHUNK_BYTES)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in pairs}


def parse_record(member: bytes) -> dict:
    """Fields of a record. Raises ValueError if its length or its payload's digest is wrong."""
    head, found, rest = member.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError("no WARC header")
    warc = _headers(head)
    length = int(warc["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{warc['warc-record-id']} does not end after {length} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"{warc['warc-record-id']} has a payload of another digest")
    page = lambda name: int(warc[name].removeprefix(f"<{PAGE_ID}").removesuffix(">"))
    return {
        "page_id": page("warc-record-id"), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
        "refers_to": page("warc-refers-to") if revisit else None,
        "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write page_id, url and html as archives under folder and return their paths and record counts.

    A null html is an empty payload, a null url becomes the page's own name. Rows without a page_id
    cannot be named and raise an error. Of equal payloads of at least min_revisit_bytes bytes the
    smallest page_id is a response and the others revisit it; rows that repeat it are responses too.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    first = (
        pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
        .where(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.sha1("payload").alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first"))
    named = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        out, path, size, n = None, "", 0, 0
        done = lambda: pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [n], "bytes": [size]})
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{path}", compression=None)
                packer = zlib.compressobj(GZIP_LEVEL, wbits=31)
                record = packer.compress(format_record(page_id, url, payload, refers_to, date)) + packer.flush()
                out.write(record)
                size, n = size + len(record), n + 1
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    ensure_checkpoint_dir(pages.sparkSession)
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    return named.mapInArrow(write, "path string, records long, bytes long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose paths are given, each archive read by one task in order."""

    def batch(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(records, schema=pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))

    def records(paths: Iterable[str]) -> Iterator[dict]:
        for path in paths:
            system, name = _open(path)
            with system.open_input_stream(name, compression=None) as stream:
                yield from map(parse_record, gzip_members(stream))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for record in records(p for b in batches for p in b["path"].to_pylist()):
            held.append(record)
            size += len(record["payload"] or b"")
            if size >= CHUNK_BYTES or len(held) >= 5_000:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    # Paths are few bytes, so only a stated number keeps Spark from reading them all in one task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the folder and list the records found in the archives."""
    ensure_checkpoint_dir(spark)
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
