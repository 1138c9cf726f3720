"""Drawing the documents that resemble a target set, by hashed runs of words.

Every run of one to three words falls into a bucket by its CRC-32. How much more often the
target's runs fall into a bucket than those of all documents is the bucket's gain. A
document's weight is the sum of its runs' gains, and noise added to it makes a draw without
replacement, in proportion to the weights, of the highest scores.

A CRC-32 is linear: each byte adds (by exclusive or) something that depends only on its value
and its distance from the end. So the checksums of all runs of a group of texts come from one
table look-up per byte and one reduction. Runs longer than the table are folded in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import stored
from tripline.llm.executors import ship_package
from tripline.llm.numbering import numbered

RUN_WORDS = 3
#: Distances from a run's end that the position table holds.
REACH = 256
#: Bytes of text, and of runs, worked on together.
GROUP_BYTES, RUN_BYTES = 2 << 20, 1 << 20
BLANK = 32
POLYNOMIAL = 0xEDB88320


class Tables(NamedTuple):
    contribution: np.ndarray  #: by distance from the end and byte, flat
    begun: np.ndarray  #: the register's initial value after so many bytes


@lru_cache(maxsize=1)
def tables() -> Tables:
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, (last >> 1) ^ np.uint32(POLYNOMIAL), last >> 1)
    moved = lambda register: last[register & 255] ^ (register >> 8)
    contribution, begun = [last], [np.uint32(0xFFFFFFFF)]
    for _ in range(REACH):
        contribution.append(moved(contribution[-1]))
        begun.append(moved(begun[-1]))
    return Tables(np.concatenate(contribution[:REACH]), np.array(begun, np.uint32))


def _contributions(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the bytes of each span add to a checksum; spans have 1 to REACH bytes."""
    table, found = tables().contribution, np.zeros(len(starts), np.uint32)
    lengths = ends - starts
    total = np.cumsum(lengths)
    at = 0
    while at < len(starts):
        done = total[at] - lengths[at]
        to = max(at + 1, int(np.searchsorted(total, done + RUN_BYTES, "right")))
        length = lengths[at:to]
        first = total[at:to] - length - done
        place = np.arange(int(length.sum()))
        from_end = np.repeat(first + length - 1, length) - place
        byte = data[place + np.repeat(starts[at:to] - first, length)]
        found[at:to] = np.bitwise_xor.reduceat(table[(from_end << 8) | byte], first)
        at = to
    return found


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of data, none of them empty."""
    table, begun = tables()
    lengths = ends - starts
    found = np.zeros(len(starts), np.uint32)
    short = lengths <= REACH
    found[short] = _contributions(data, starts[short], ends[short]) ^ begun[lengths[short]]
    if not short.all():
        spans = np.flatnonzero(~short)
        spans = spans[np.argsort(-lengths[spans], kind="stable")]
        blocks = -(-lengths[spans] // REACH)
        first = np.cumsum(blocks) - blocks
        # All blocks but a span's first are full, so each step moves the register equally far.
        later = np.repeat(blocks - 1, blocks) - (np.arange(blocks.sum()) - np.repeat(first, blocks))
        block_ends = np.repeat(ends[spans], blocks) - later * REACH
        block_starts = np.maximum(block_ends - REACH, np.repeat(starts[spans], blocks))
        values = _contributions(data, block_starts, block_ends)
        register = values[first] ^ begun[lengths[spans] - (blocks - 1) * REACH]
        for step in range(1, int(blocks[0])):
            active = int(np.searchsorted(-blocks, -step, "left"))
            moved = np.zeros(active, np.uint32)
            for byte in range(4):
                moved ^= table[((REACH - 1 - byte) << 8) | (register[:active] >> np.uint32(8 * byte) & 255)]
            register[:active] = moved ^ values[first[:active] + step]
        found[spans] = register
    return found ^ np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=1)
def word_bytes() -> np.ndarray:
    """What each byte counts as: digits, letters and all non-ASCII as words, the rest as a blank."""
    kept = np.arange(256, dtype=np.uint8)
    is_word = (kept >= 128) | ((kept >= 48) & (kept <= 57)) | ((kept >= 97) & (kept <= 122))
    capital = (kept >= 65) & (kept <= 90)
    return np.where(capital, kept + np.uint8(32), np.where(is_word, kept, np.uint8(BLANK)))


class Runs(NamedTuple):
    """Some texts' words, and for each run length the runs' texts and checksums."""

    rows: slice
    n_words: np.ndarray
    runs: Iterator[tuple[np.ndarray, np.ndarray]]


def word_runs(texts: pa.Array) -> Iterator[Runs]:
    """All runs of up to RUN_WORDS words, joined by a blank; null texts have none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        own = offsets[row : to + 1] - offsets[row]
        # A blank after each text ends its last word.
        part = np.insert(word_bytes()[data[offsets[row] : offsets[to]]], own[1:], BLANK)
        is_blank = part == BLANK
        ends_word = is_blank & ~np.concatenate([[True], is_blank[:-1]])
        n_words = np.diff(np.searchsorted(np.flatnonzero(ends_word), own + np.arange(len(own))))
        yield Runs(slice(row, to), n_words, _runs(part[~is_blank | ends_word], n_words))
        row = to


def _runs(joined: np.ndarray, n_words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ends = np.flatnonzero(joined == BLANK)
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    text = np.repeat(np.arange(len(n_words)), n_words)
    for more in range(min(RUN_WORDS, len(ends))):
        within = np.flatnonzero(text[: len(text) - more] == text[more:])
        yield text[within], checksums(joined, starts[within], ends[within + more])


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all ``text`` values fall into each bucket; each task adds up its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in word_runs(batch.column(0)):
                for _, sums in group.runs:
                    found += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # at most one row per bucket
        found[bucket] = n
    return found


def bucket_gains(target: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    size, all_target, all_documents = len(target), int(target.sum()), int(documents.sum())
    ratio = lambda t, s: float(t + 1) * float(all_documents + size) / (float(s + 1) * float(all_target + size))
    return np.array([math.floor(1000 * math.log(ratio(int(t), int(s)))) for t, s in zip(target, documents)], np.int64)


def importance_sample(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draws ``percent`` of the documents, those like the target with a higher chance.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns don't
    matter. Words are runs of digits, letters (A to Z made lower-case) and all characters
    beyond ASCII. Returns a row per row: ``doc_id``, ``n_words``, ``n_features`` (runs of words),
    ``weight``, ``score`` and ``rank``, from 1 for the highest score; equal scores rank by
    smaller ``doc_id``. ``rank`` is null for rows that aren't drawn, among them all with fewer
    than ``least_words`` words. The noise depends on the seed and ``doc_id`` alone, so repeated
    rows have equal scores and are drawn side by side. Null texts have no words; a null
    ``doc_id`` counts as an empty one and comes first among equals. Without any target text
    the rarer buckets gain.
    """
    ship_package(documents.sparkSession)
    gains = bucket_gains(bucket_counts(target, buckets), bucket_counts(documents, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(len(batch), np.int64) for _ in range(3))
            for group in word_runs(batch.column(1)):
                words[group.rows] = group.n_words
                for text, sums in group.runs:
                    features[group.rows] += np.bincount(text, minlength=len(group.n_words))
                    weights[group.rows] += np.bincount(text, gains[sums % np.uint32(buckets)], len(group.n_words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weights))], ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "importance")

    # Only rows near the top are sorted: the approximate quantile leaves a margin of 1% of all.
    able = scored.where(F.col("n_words") >= least_words)
    least = F.percentile_approx("score", max(0.0, 1 - percent / 100 - 0.01), 10_000)
    n, cutoff = able.agg(F.count("*"), least).first()
    top = able.where(F.col("score") >= (cutoff or 0)).select("doc_id", "n_words", "n_features", "weight", "score")
    ranked = numbered(top, [F.desc("score"), F.asc_nulls_first("doc_id")], "rank").withColumn("rank", F.col("rank") + 1)
    drawn = F.when(F.col("rank") <= n * percent // 100, F.col("rank"))
    rest = scored.where((F.col("n_words") < least_words) | (F.col("score") < (cutoff or 0)))
    return ranked.withColumn("rank", drawn).unionByName(rest.withColumn("rank", F.lit(None).cast("long")))
