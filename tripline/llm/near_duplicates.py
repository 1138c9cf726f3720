"""Near-duplicate documents, by the words they share.

Two documents are linked if the sets of their five-word shingles are similar enough
(Jaccard). Circulant MinHash finds the candidates: one permutation spreads the shingles, a
second one, shifted by one place for each coordinate, gives the whole signature. Documents
that agree in a band of coordinates are candidates; their full sets decide.

Documents with equal sets are one class from the start, so copies cost next to nothing.
Candidates form groups, and each group's sets are compared in one task, or block by block
if it is large. A group's links are never written out in full: what matters is which
documents they join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import connected_components, stored
from tripline.llm.executors import ship_package
from tripline.llm.words import LETTER, PAIR, mixed, run_hashes, words_of

SHINGLE_WORDS = 5
#: With 24 bands of 6, documents at similarity 0.85 are missed once in 85,000 times.
BANDS, BAND_ROWS = 24, 6
RING_BITS = 20
#: Documents of a candidate group that one task compares with each other or another such block.
BLOCK_DOCUMENTS = 4096


@lru_cache(maxsize=1)
def ring() -> np.ndarray:
    """The second permutation, its beginning repeated so that each shift is a slice."""
    order = np.random.default_rng(7).permutation(1 << RING_BITS).astype(np.uint32)
    return np.concatenate([order, order[: BANDS * BAND_ROWS]])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, as sorted hashes; shorter texts have one of all their words."""
    for group in words_of(texts, lower=True):
        shingles = run_hashes(group.hashes, SHINGLE_WORDS)
        for first, end in zip(group.first[:-1], group.first[1:]):
            if end - first >= SHINGLE_WORDS:
                yield np.unique(shingles[first : end - SHINGLE_WORDS + 1])
            elif end > first:
                yield mixed(run_hashes(group.hashes[first:end], int(end - first)) + np.uint64(end - first))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each shifted permutation over a set of shingles."""
    windows = np.lib.stride_tricks.sliding_window_view(ring(), BANDS * BAND_ROWS)
    least = np.full(BANDS * BAND_ROWS, 1 << RING_BITS, np.uint32)
    places = (mixed(shingles ^ PAIR) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    for at in range(0, len(places), 4096):
        np.minimum(least, windows[places[at : at + 4096]].min(axis=0), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; bands have different keys for equal values."""
    values = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for k in range(BAND_ROWS):
        keys = mixed(keys * PAIR + values[:, :, k])
    return keys.view(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, others, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64))
            others.append(mixed(shingles ^ LETTER).sum(dtype=np.uint64))
            signatures.append(signature(shingles))
        keys = band_keys(np.array(signatures, np.uint32).reshape(-1, BANDS * BAND_ROWS))
        columns = [np.array(x, np.uint64).view(np.int64) for x in (sizes, sums, others)]
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), bands], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "blocks")), sets], ["doc_id", "blocks", "shingles"])


def joined_documents(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document, the smallest id that links lead to within these documents.

    The document with the most links among a few tried is taken as done with all it is
    linked to; each document left is compared with all others. So every link is followed
    but those between two documents that the first one already joins.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(shingles.max()) + 1, bool)

    def linked(k: int) -> np.ndarray:
        own = shingles[at[k] : at[k + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[shingles], at[:-1], dtype=np.int64)
        marked[own] = False
        return 100 * shared >= percent * (sizes + sizes[k] - shared)

    joined = np.argsort(np.argsort(ids, kind="stable"), kind="stable")  # places in order of ids
    in_order = np.sort(ids)

    def join(links: np.ndarray) -> None:
        nonlocal joined
        groups = np.unique(joined[links])
        if len(groups) > 1:
            joined = np.where(np.isin(joined, groups), groups[0], joined)

    tried = {int(k): linked(int(k)) for k in np.unique(np.linspace(0, len(ids) - 1, 8).astype(int))}
    for links in tried.values():
        join(links)
    done = max(tried.values(), key=np.count_nonzero)
    for k in np.flatnonzero(~done):
        if int(k) not in tried:
            join(linked(int(k)))
    return in_order[joined]


def _join_groups(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("shingles")
        ids = rows["doc_id"].to_numpy()
        found = joined_documents(ids, [np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": found})[ids != found]

    return compare


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups documents whose shingle sets have 100 * intersection >= percent * union.

    Takes ``doc_id`` and ``text``. Returns a row per row: ``doc_id``; ``n_shingles``, the
    size of its set; ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included; ``kept``, true for that document. Words are lower-cased (A to Z only). A text
    of fewer than five words has one shingle of all of them. Null and empty texts have none
    and are linked with nothing.

    A row with a null ``doc_id`` is grouped by its text alone and kept only if no document
    with an id has the same words. Rows that share a ``doc_id`` count as one document when
    links are followed.
    """
    ship_package(documents.sparkSession)
    described = stored(
        documents.select("doc_id", "text").mapInArrow(
            _described, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        "signatures",
    )
    classes = stored(described.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")
    links = _links(documents, described, classes, percent)
    components = connected_components(links).withColumnRenamed("node", "class_id")
    named = classes.join(components, "class_id", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        described.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named, ["n_shingles", "set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _links(documents: DataFrame, described: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links that join the classes: few for each document, whatever the size of a group."""
    first = described.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    bands = first.where("n_shingles > 0").select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    candidates = bands.join(shared, "band").where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(candidates)
    # The documents of a large group are dealt into blocks, and each pair of blocks is compared.
    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS)
    own = F.pmod(F.xxhash64("node"), blocks)
    members = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component").select(
        F.col("node").alias("doc_id"),
        F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda x: F.struct(F.col("component").alias("component"), F.least(x, own).alias("i"), F.greatest(x, own).alias("j"))).alias("blocks"),
    )
    sets = documents.select("doc_id", "text").join(stored(members, "candidates"), "doc_id").mapInArrow(
        _with_sets, "doc_id long, blocks array<struct<component:long,i:long,j:long>>, shingles binary"
    )
    dealt = sets.select(F.explode("blocks").alias("block"), "doc_id", "shingles").where("length(shingles) > 0")
    return dealt.groupBy("block").applyInPandas(_join_groups(percent), "a long, b long")
