"""Removal of word passages that occur more than once in a corpus.

A passage of n words can only repeat if the shorter runs in it do. So the search goes by
levels, from short runs to the asked length, each level about twice as long as the one
before, and only where a run repeats is the longer one looked at. A level below the last
needs few runs: of all that lie in a window, the one with the smallest hash stands for it,
which is the same one wherever the window occurs.

Texts that occur several times go through the search once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.columns import brought_back, set_aside
from tripline.llm.components import stored
from tripline.llm.executors import ship_package
from tripline.llm.words import Words, run_hashes, words_of

#: The first level is the shortest half, quarter, ... of the length that has so many words.
SHORTEST_LEVEL = 12
SPACE = np.uint8(32)
RUNS = "run array<long>, first array<int>, last array<int>"


def levels(length: int) -> list[int]:
    """Run lengths to look at, each at most twice the one before."""
    found = [length]
    while (half := (found[0] + 1) // 2) >= SHORTEST_LEVEL:
        found.insert(0, half)
    return found


def standing_runs(words: np.ndarray, level: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``level`` words that stand for windows of ``length`` words.

    Returns each run's hash and the first and last start of the windows it stands for.
    """
    hashes = run_hashes(words, level)
    if len(words) < length:
        return hashes[:0], np.zeros(0, int), np.zeros(0, int)
    if level == length:
        starts = np.arange(len(hashes))
        return hashes, starts, starts
    # argmin takes the first of equal hashes, so that every repeat has a run of its own.
    windows = np.lib.stride_tricks.sliding_window_view(hashes, length - level + 1)
    at = np.concatenate([windows[k : k + 65536].argmin(axis=1) + np.arange(k, min(k + 65536, len(windows))) for k in range(0, len(windows), 65536)])
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return hashes[at[first]], first, np.r_[first[1:], len(at)] - 1


def covered(count: int, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Which of a text's words lie in a window that starts from ``first`` to ``last``."""
    change = np.zeros(count + 1, int)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(last + length, count), -1)
    return np.cumsum(change[:-1]) > 0


def joined_words(group: Words, row: int, keep: np.ndarray | None = None) -> bytes:
    """A text's words, or those to keep, joined by single blanks."""
    own = slice(group.first[row], group.first[row + 1])
    starts, ends = group.starts[own], group.ends[own]
    if keep is not None:
        starts, ends = starts[keep], ends[keep]
    if not len(starts):
        return b""
    lengths = ends - starts + 1
    to = np.cumsum(lengths)
    places = np.arange(to[-1]) + np.repeat(starts - (to - lengths), lengths)
    text = group.data[np.minimum(places, len(group.data) - 1)]
    text[to - 1] = SPACE
    return text[:-1].tobytes()


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows) if rows else [], kind))


def _starts(ranges: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each row's first and last window starts."""
    at = ranges.offsets.to_numpy() - ranges.offsets[0].as_py()
    first, last = (x.to_numpy() for x in ranges.flatten().flatten())
    return [(first[a:b], last[a:b]) for a, b in zip(at[:-1], at[1:])]


def _described(level: int, length: int):
    """Per text: number of words, SHA-256 of them joined by blanks, and the first level's runs."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, runs = [], [], []
            for group in words_of(batch.column("text")):
                for row, (a, b) in enumerate(zip(group.first[:-1], group.first[1:])):
                    counts.append(int(b - a))
                    digests.append(hashlib.sha256(joined_words(group, row)).hexdigest())
                    runs.append(standing_runs(group.hashes[a:b], level, length))
            hashes, first, last = zip(*runs) if runs else ((), (), ())
            lists = [_lists([x.view(np.int64) for x in hashes], pa.int64()), _lists([*first], pa.int32()), _lists([*last], pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), *lists],
                ["doc_id", "key", "n_words", "words_sha256", "run", "first", "last"],
            )

    return describe


def _next_runs(level: int, length: int):
    """The runs of a level, of those texts and windows in which the level before repeats."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = _starts(batch.column("ranges"))
            out = []
            for group in words_of(batch.column("text")):
                for a, b, own in zip(group.first[:-1], group.first[1:], ranges[group.rows]):
                    hashes, first, last = standing_runs(group.hashes[a:b], level, length)
                    asked = covered(max(1, b - a), *own, 1)
                    upto = np.r_[0, np.cumsum(asked)]
                    keep = upto[last + 1] > upto[first]
                    out.append((hashes[keep].view(np.int64), first[keep], last[keep]))
            hashes, first, last = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), _lists([*hashes], pa.int64()), _lists([*first], pa.int32()), _lists([*last], pa.int32())],
                ["key", "run", "first", "last"],
            )

    return emit


def _cut(length: int):
    """Texts without the words of repeated windows, and the number of words removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = _starts(batch.column("ranges"))
            texts, removed = [], []
            for group in words_of(batch.column("text")):
                for row, own in enumerate(ranges[group.rows]):
                    count = int(group.first[row + 1] - group.first[row])
                    gone = covered(count, *own, length)
                    removed.append(int(gone.sum()))
                    texts.append(joined_words(group, row, ~gone).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["key", "n_removed", "kept_text"]
            )

    return cut


def _repeated(runs: DataFrame) -> DataFrame:
    """Per text, the windows whose runs occur more than once: ``key`` and ``ranges``.

    Occurrences are counted before they are shuffled, and joined to the few runs that
    repeat, so that a passage in very many texts isn't gathered in one task.
    """
    single = runs.select("key", F.explode(F.arrays_zip("run", "first", "last")).alias("r")).select("key", "r.*")
    repeated = single.groupBy("run").count().where("count > 1").select("run")
    return single.join(repeated, "run").groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def _judged(keyed: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """What is known of each row, and what is left of each text of which something is removed."""
    first, *longer = levels(length)
    schema = f"doc_id long, key binary, n_words long, words_sha256 string, {RUNS}"
    described = stored(keyed.select("doc_id", "text", "key").mapInArrow(_described(first, length), schema), "runs")
    texts = described.where(F.col("n_words") >= length).groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    texts = stored(texts, "texts")
    # One row of each text: those with the same text and id are equal, and rare.
    same = lambda a, b: (a["key"] == b["key"]) & a["doc_id"].eqNullSafe(b["doc_id"])
    once = described.join(texts, same(described, texts), "left_semi").dropDuplicates(["key"])
    ranges = _repeated(once.select("key", "run", "first", "last"))
    asked = stored(ranges.join(texts, "key"), "ranges")
    found = keyed.join(asked, same(keyed, asked)).select(keyed["key"], "text", "ranges", "copies")
    found = stored(found.dropDuplicates(["key"]), "candidates")
    for level in longer:
        ranges = _repeated(found.drop("copies").mapInArrow(_next_runs(level, length), f"key binary, {RUNS}"))
        if level != length:
            found = stored(found.drop("ranges").join(ranges, "key"), "candidates")
    if not longer:
        found = found.drop("ranges")
    cut = found.where("copies = 1").select("key", "text").join(ranges, "key")
    cut = cut.mapInArrow(_cut(length), "key binary, n_removed long, kept_text string")
    copied = texts.where("copies > 1").select("key", F.lit(None).cast("long").alias("n_removed"), F.lit("").alias("kept_text"))
    return described, cut.union(copied)


def _keyed(documents: DataFrame) -> DataFrame:
    ship_package(documents.sparkSession)
    return documents.withColumn("key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def find_repeats(documents: DataFrame, length: int = 35) -> DataFrame:
    """Finds the words covered by windows of ``length`` words that also start anywhere else.

    Takes ``doc_id`` and ``text``. Returns a row per row: ``doc_id``; ``n_words`` and
    ``n_removed``; ``kept_text``, the words that are left, joined by single blanks, or null
    if none are removed; ``words_sha256`` of all words joined so. Windows are judged on the
    texts as given. Null texts have no words. Ids may be null or repeated: texts are told
    apart by what they say.
    """
    described, cuts = _judged(_keyed(documents.select("doc_id", "text")), length)
    return described.join(cuts, "key", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("kept_text").isNull(), 0).otherwise(F.coalesce("n_removed", "n_words")).alias("n_removed"),
        "kept_text",
        "words_sha256",
    )


def remove_repeats(documents: DataFrame, length: int = 35) -> DataFrame:
    """The documents without the words that :func:`find_repeats` finds.

    Texts of which nothing is removed stay as they are. Documents of which nothing is left
    are gone. Other columns are kept, but a ``n_chars`` is brought up to date.
    """
    counted = ["n_chars"] if "n_chars" in documents.columns else []
    keyed = _keyed(set_aside(documents, "doc_id", "text", *counted))
    _, cuts = _judged(keyed, length)
    left = keyed.join(cuts, "key", "left").where("kept_text is null or kept_text != ''")
    for name in counted:
        n_chars = F.when(F.col("kept_text").isNull(), F.col(name)).otherwise(F.length("kept_text"))
        left = left.withColumn(name, n_chars.cast(documents.schema[name].dataType))
    return brought_back(left.withColumn("text", F.coalesce("kept_text", "text")), documents.columns)
