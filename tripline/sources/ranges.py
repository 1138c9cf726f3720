"""Landing one very large file: ranges fetched side by side, then put together.

Every range is fetched by a task of its own and kept as a file until all are there. A range
that fails is fetched again alone. The landed file takes the place of an older one only when
it is complete.
"""

from __future__ import annotations

import hashlib
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.landing import CHUNK_BYTES, make_filesystem

RANGE_BYTES = 64 << 20


class IncompleteLanding(RuntimeError):
    """A source could not be fetched whole."""


def make_reader(timeout_s: float):
    """Functions for the size of a source and for its bytes from one place to another."""
    filesystem = make_filesystem()

    def is_web(url):
        return urllib.parse.urlparse(url).scheme in ("http", "https")

    def size_of(url):
        if is_web(url):
            with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=timeout_s) as answer:
                return int(answer.headers["Content-Length"])
        source, path = filesystem(url)
        return source.get_file_info(path).size

    def read(url, start, end):
        if is_web(url):
            asked = urllib.request.Request(url, headers={"Range": f"bytes={start}-{end - 1}"})
            with urllib.request.urlopen(asked, timeout=timeout_s) as answer:
                if answer.status != 206 and (start, end) != (0, int(answer.headers.get("Content-Length") or -1)):
                    raise OSError("the source does not serve ranges")
                while chunk := answer.read(1 << 20):
                    yield chunk
            return
        source, path = filesystem(url)
        with source.open_input_file(path) as file:
            file.seek(start)
            while start < end and (chunk := file.read(min(1 << 20, end - start))):
                start += len(chunk)
                yield chunk

    return size_of, read


def _ranges(spark: SparkSession, size: int, range_bytes: int) -> DataFrame:
    """``range_start`` and ``range_end`` of every range, dealt to many tasks."""
    count = -(-size // range_bytes)
    start = F.col("id") * range_bytes
    tasks = max(1, min(count, 4 * spark.sparkContext.defaultParallelism))
    ranges = spark.range(0, count, 1, tasks)
    return ranges.select(start.alias("range_start"), F.least(start + range_bytes, F.lit(size)).alias("range_end"))


def land_in_ranges(
    spark: SparkSession, url: str, raw_root: str, file_name: str, range_bytes: int = RANGE_BYTES, attempts: int = 3, timeout_s: float = 60.0
) -> str:
    """Lands the file at ``url`` as ``file_name`` under ``raw_root`` and returns its path.

    Web servers must serve ranges. A range that fails ``attempts`` times, or a size other than
    the source's, raises :class:`IncompleteLanding` and leaves an older copy as it is.
    """
    size_of, read = make_reader(timeout_s)
    filesystem = make_filesystem()
    size = size_of(url)
    target = f"{raw_root.rstrip('/')}/{file_name}"
    parts = f"{target}.ranges-{uuid.uuid4().hex}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = filesystem(parts)
        store.create_dir(folder, recursive=True)
        for batch in batches:
            errors = []
            for start, end in zip(batch["range_start"], batch["range_end"]):
                part = f"{folder}/{start}"
                written = 0
                try:
                    # A repeated task may write the same part at the same time.
                    own = f"{part}.{uuid.uuid4().hex}"
                    with store.open_output_stream(own) as out:
                        for chunk in read(url, int(start), int(end)):
                            out.write(chunk)
                            written += len(chunk)
                    if written != end - start:
                        raise OSError(f"{written} bytes instead of {end - start}")
                    store.move(own, part)
                    errors.append(None)
                except Exception as error:
                    errors.append(f"{type(error).__name__}: {error}")
            yield batch.assign(error=errors)

    waiting = _ranges(spark, size, range_bytes)
    for _ in range(attempts):
        fetched = waiting.mapInPandas(fetch, "range_start long, range_end long, error string")
        failed = [tuple(r) for r in fetched.where("error is not null").collect()]
        if not failed:
            break
        waiting = spark.createDataFrame([f[:2] for f in failed], "range_start long, range_end long").repartition(len(failed))

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            store, folder = filesystem(parts)
            path = filesystem(target)[1]
            whole, written = f"{path}.part-{uuid.uuid4().hex}", 0
            with store.open_output_stream(whole) as out:
                for start in range(0, size, range_bytes):
                    with store.open_input_stream(f"{folder}/{start}") as part:
                        while chunk := part.read(CHUNK_BYTES):
                            out.write(chunk)
                            written += len(chunk)
            if written == size == size_of(url):
                store.move(whole, path)
            else:
                store.delete_file(whole)
            yield pd.DataFrame({"written": [written], "size": [size_of(url)]})

    try:
        if failed:
            raise IncompleteLanding(f"{len(failed)} ranges of {url} failed, the first with {failed[0][2]}")
        written, now = spark.range(1).coalesce(1).mapInPandas(assemble, "written long, size long").first()
        if not written == size == now:
            raise IncompleteLanding(f"{written} bytes of {url} were fetched; it had {size} and has {now}")
    finally:
        store, folder = filesystem(parts)
        if size:
            store.delete_dir(folder)
    return target


def range_digests(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``range_start``, ``bytes`` and the SHA-256 of each range of a landed file."""
    size_of, read = make_reader(60.0)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for start, end in zip(batch["range_start"], batch["range_end"]):
                found, length = hashlib.sha256(), 0
                for chunk in read(path, int(start), int(end)):
                    found.update(chunk)
                    length += len(chunk)
                rows.append((start, length, found.hexdigest()))
            yield pd.DataFrame(rows, columns=["range_start", "bytes", "sha256"])

    return _ranges(spark, size_of(path), range_bytes).mapInPandas(digest, "range_start long, bytes long, sha256 string")
