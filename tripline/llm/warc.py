"""Web archives: writing pages as WARC records and reading archives record by record.

An archive is a series of gzip members, one for each record, so that a reader can take it
as a stream: it inflates one member at a time, finds the record's length in its header and
never holds more than one record. Digests in the headers are checked on reading.

Archives lie in any storage that both Spark's machines and ``pyarrow.fs`` reach.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.components import stored
from tripline.llm.executors import ship_package
from tripline.session import run_folder

#: An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 18
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)
PAGE = "urn:page:"


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.

    A revisit has the response's HTTP header with the full length, but no payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    header = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", url and "".join(url.split())),
        ("WARC-Page-ID", None if page_id is None else f"<{PAGE}{page_id}>"),
        ("WARC-Refers-To", None if refers_to is None else f"<{PAGE}{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header if v is not None) + "\r\n"
    packer = zlib.compressobj(5, wbits=31)
    return packer.compress(text.encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive, in order, from a stream that is read once.

    Raises ValueError if a record is cut short, has another length than it states, or
    doesn't match its block digest.
    """
    data = b""
    while data := data or source.read(READ_BYTES):
        inflater, got = zlib.decompressobj(wbits=31), bytearray()
        while not inflater.eof:
            if not data and not (data := source.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            got += inflater.decompress(data)
            data = inflater.unused_data if inflater.eof else b""
        head, end, rest = bytes(got).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or not end or length < 0 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"a record is not framed by its length: {headers.get('warc-record-id')}")
        block = rest[:length]
        if (stated := headers.get("warc-block-digest")) and stated != f"sha1:{digest(block)}":
            raise ValueError(f"a record doesn't match its digest: {headers.get('warc-record-id')}")
        yield Record(headers, block)


def page_record(record: Record) -> tuple:
    """A record of a page as a row of RECORD_SCHEMA; a response's payload digest is checked."""
    http, _, payload = record.block.partition(b"\r\n\r\n")
    own = record.headers
    number = lambda key: int(own[key].strip("<>").removeprefix(PAGE)) if key in own else None
    fields = dict(line.lower().split(b":", 1) for line in http.split(b"\r\n")[1:])
    stated, kind = own["warc-payload-digest"].removeprefix("sha1:"), own["warc-type"]
    length = int(fields[b"content-length"])
    if kind == "response" and (digest(payload) != stated or len(payload) != length):
        raise ValueError(f"a payload doesn't match its digest: {own['warc-record-id']}")
    return (
        own["warc-record-id"], number("warc-page-id"), own.get("warc-target-uri"), kind,
        number("warc-refers-to"), stated, length, payload if kind == "response" else None,
    )


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the smallest ``page_id`` with the same payload, null for that page itself.

    Payloads of fewer than ``least_bytes`` bytes are never revisits.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha1(html).alias("sha1")).where(F.length(html) >= least_bytes)
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    firsts = firsts.where("refers_to < last").drop("last")
    revisits = digests.join(firsts, "sha1").where("page_id != refers_to").distinct()
    page = pages.select("page_id", "url", "html", F.sha1(html).alias("sha1"))
    return page.join(revisits, ["page_id", "sha1"], "left").drop("sha1")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for each row to new archives in ``folder``; returns their paths and sizes.

    Takes ``page_id``, ``url``, ``html`` and ``refers_to``. A null html is an empty payload.
    Each task writes its own archives. One that is run again writes anew under other names,
    and only archives in the returned table count.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        out, path, size, records = None, "", 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": path, "bytes": size, "records": records}])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                if out is None:
                    path, size, records = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = storage.open_output_stream(path, compression=None)
                payload = (html.as_py() or "").encode()
                member = record_bytes(page_id.as_py(), url.as_py(), payload, refers_to.as_py())
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= archive_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    rows = pages.select("page_id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(write, "path string, bytes long, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives whose ``path`` is listed, as rows of RECORD_SCHEMA.

    ``folder`` names the storage. A revisit has no payload, but the digest and length of
    the payload that it refers to.
    """
    ship_package(archives.sparkSession)
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema(list(zip(names, (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()))))
        rows, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with storage.open_input_stream(path, compression=None) as source:
                    for record in read_records(source):
                        rows.append(page_record(record))
                        size += len(record.block) + 500
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(min(tasks, 100_000)).mapInArrow(read, RECORD_SCHEMA)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Writes pages to archives in the session's shared folder and returns the records read back."""
    folder = run_folder(spark, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    return read_archives(write_archives(with_revisits(pages), folder), folder)
