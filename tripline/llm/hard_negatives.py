"""Hard negatives: vectors of other labels that are close to an anchor, but not too close.

All vectors are written in the order of a Hilbert curve through their main axes and cut into
blocks of near ones. A zone map holds each block's least and greatest value in every
dimension. By interval arithmetic these bound the scores that an anchor can have in a block,
so an anchor reads only the blocks that can hold a score in one of its windows.

A score is the inner product of components made whole by floor(256 * x).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.components import stored
from tripline.llm.executors import ship_package
from tripline.llm.hilbert import curve_places
from tripline.llm.numbering import numbered
from tripline.llm.vectors import matrix, usable

#: Main axes that the curve runs through, and how finely each is cut.
AXES, AXIS_BITS = 6, 8
SAMPLE = 20_000
BLOCK_VECTORS, GROUP_ANCHORS = 1024, 4096
#: Blocks that one task reads for a group of anchors, and parts that the blocks make at least.
PART_BLOCKS, LEAST_PARTS = 128, 16
#: Scores held at a time.
CELLS = 1 << 20
ANY = 1 << 62
WINDOWS = "array<struct<positive_id:bigint,positive_score:bigint,low:bigint,high:bigint>>"


def whole(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) in double precision, which adds up such products exactly."""
    return np.floor(256 * vectors)


class Windows(NamedTuple):
    """Windows of scores that some anchors look for, one after the other."""

    anchor: np.ndarray  #: place of each window's anchor
    positive_id: np.ndarray
    positive_score: np.ndarray
    low: np.ndarray
    high: np.ndarray


def windows_of(anchors: pa.Table) -> Windows:
    column = anchors["windows"].combine_chunks()
    flat = column.flatten()
    fields = [flat.field(k).to_numpy(zero_copy_only=False) for k in range(4)]
    return Windows(np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False)), *fields)


def score_bounds(anchors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with vectors between two corners."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ least.T + down @ greatest.T, up @ greatest.T + down @ least.T


def best_in_windows(windows: Windows, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and places of their k best scores: the highest first, then the smallest ids.

    ``scores`` and ``allowed`` have a row per anchor; ``ids`` are in ascending order.
    """
    found = []
    step = max(1, CELLS // max(1, scores.shape[1]))
    for at in range(0, len(windows.anchor), step):
        part = slice(at, at + step)
        own = scores[windows.anchor[part]]
        own = np.where(allowed[windows.anchor[part]] & (own >= windows.low[part, None]) & (own <= windows.high[part, None]), own, -np.inf)
        if own.shape[1] > k:
            least = np.partition(own, own.shape[1] - k, axis=1)[:, own.shape[1] - k]
            window, place = np.nonzero((own >= least[:, None]) & (own > -np.inf))
        else:
            window, place = np.nonzero(own > -np.inf)
        order = np.lexsort((place, -own[window, place], window))
        window, place = window[order], place[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        found.append((window[rank < k] + at, place[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _to_each(name: str, n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)


class Shelves(NamedTuple):
    """All vectors in blocks, and their zone map."""

    blocks: DataFrame
    zones: DataFrame
    parts: int  #: groups of blocks that are read together
    groups: int  #: groups of anchors

    def read(self, anchors: DataFrame, same_label: bool, k: int, nearest: bool = False) -> DataFrame:
        """The k best vectors for each window of each anchor, of its label or of others.

        With ``nearest``, an anchor asks only for the block of each part that promises the
        highest score. Other anchors of its group look through that block too.
        """

        def choose(asking: pa.Table, zones: pa.Table) -> pa.Table:
            names = ["group", "part", "block"]
            if not len(asking) or not len(zones):
                return pa.table([pa.array([], pa.int32())] * 2 + [pa.array([], pa.int64())], names)
            windows, label = windows_of(asking), asking["label"].to_numpy()
            least, greatest = score_bounds(whole(matrix(asking["embedding"])), matrix(zones["least"]), matrix(zones["greatest"]))
            first, last = zones["first_label"].to_numpy(), zones["last_label"].to_numpy()
            inside = (first <= label[:, None]) & (label[:, None] <= last)
            able = inside if same_label else ~inside | (first < last)
            if nearest:
                best = np.where(able, greatest, -np.inf).argmax(axis=1)
                needed = np.zeros(len(first), bool)
                needed[best[able.any(axis=1)]] = True
            else:
                needed = np.zeros(len(first), bool)
                step = max(1, CELLS // len(first))
                for at in range(0, len(windows.anchor), step):
                    own = windows.anchor[at : at + step]
                    low, high = windows.low[at : at + step, None], windows.high[at : at + step, None]
                    needed |= (able[own] & (greatest[own] >= low) & (least[own] <= high)).any(axis=0)
            blocks = np.unique(zones["block"].to_numpy()[needed])
            return pa.table([np.full(len(blocks), asking["group"][0].as_py(), np.int32), np.full(len(blocks), asking["part"][0].as_py(), np.int32), blocks], names)

        def match(asking: pa.Table, given: pa.Table) -> pa.Table:
            names = ["anchor", "anchor_id", "positive_id", "positive_score", "vec_id", "score"]
            if not len(asking) or not len(given):
                return pa.table([pa.array([], pa.int64())] * 6, names)
            given = given.sort_by("vec_id")
            ids, label, vectors = given["vec_id"].to_numpy(), given["label"].to_numpy(), whole(matrix(given["embedding"]))
            found = []
            step = max(1, CELLS // len(ids))
            for at in range(0, len(asking), step):
                some = asking.slice(at, step)
                windows = windows_of(some)
                anchor_ids = some["vec_id"].to_numpy()
                scores = whole(matrix(some["embedding"])) @ vectors.T
                allowed = ((some["label"].to_numpy()[:, None] == label) == same_label) & (anchor_ids[:, None] != ids)
                window, place = best_in_windows(windows, scores, allowed, ids, k)
                anchor = windows.anchor[window]
                columns = [some["anchor"].to_numpy()[anchor], anchor_ids[anchor], windows.positive_id[window], windows.positive_score[window], ids[place], scores[anchor, place]]
                found.append([np.asarray(c, np.int64) for c in columns])
            return pa.table([np.concatenate(c) for c in zip(*found)], names)

        keys = ["group", "part"]
        asking = stored(anchors.select("*", _to_each("part", self.parts)), "asking")
        zones = self.zones.select("*", _to_each("group", self.groups))
        chosen = asking.groupBy(*keys).cogroup(zones.groupBy(*keys)).applyInArrow(choose, "group int, part int, block long")
        given = self.blocks.drop("part").join(stored(chosen, "chosen-blocks"), "block")
        schema = "anchor long, anchor_id long, positive_id long, positive_score long, vec_id long, score long"
        found = asking.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(match, schema)
        ranked = Window.partitionBy("anchor", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def _on_curve(rows: DataFrame) -> DataFrame:
    """Adds ``place``, where the curve passes each vector. The axes are fitted on a sample."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not len(sample):
        return rows.withColumn("place", F.lit(0).cast("long"))
    seen = matrix(sample["embedding"])
    scale = max(float(np.abs(seen).max()), 1e-300)
    spread = np.atleast_2d(np.cov((seen / scale).T)) if len(seen) > 1 else np.eye(seen.shape[1])
    axes = np.linalg.eigh(spread)[1][:, ::-1][:, :AXES]
    edges = np.quantile(seen / scale @ axes, np.linspace(0, 1, (1 << AXIS_BITS) + 1)[1:-1], axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = matrix(batch.column("embedding")) / scale @ axes
            cells = np.stack([np.searchsorted(edges[:, k], along[:, k]) for k in range(along.shape[1])], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_places(cells, AXIS_BITS))], [*batch.schema.names, "place"])

    return rows.mapInArrow(place, rows.withColumn("place", F.lit(0).cast("long")).schema)


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bounds of each block, or of each piece of a block that two batches share."""
    for batch in batches:
        block = batch.column("block").to_numpy()
        if not len(block):
            continue
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        vectors, label = whole(matrix(batch.column("embedding"))), batch.column("label").to_numpy()
        corners = [pa.array(list(f.reduceat(vectors, first, axis=0))) for f in (np.minimum, np.maximum)]
        labels = [pa.array(f.reduceat(label, first)) for f in (np.minimum, np.maximum)]
        names = ["block", "part", "first_label", "last_label", "least", "greatest"]
        yield pa.RecordBatch.from_arrays([pa.array(block[first]), batch.column("part").take(pa.array(first)), *labels, *corners], names)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels in a window.

    Takes ``vec_id``, ``embedding`` and a whole number ``label``; ``is_anchor`` is a condition on
    ``vec_id``. An anchor's positives are the ``positives`` best other vectors of its label. A
    negative's score lies between ``least_percent`` and ``most_percent`` of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Higher scores come first, then smaller ids.

    Rows with a null id or label, and vectors that are null, empty or hold null or non-finite
    components take no part. Vectors must have one length. Rows that share an id are never each
    other's positives or negatives, and each of them is an anchor of its own. An anchor alone
    with its label, or without anything in its windows, gives no rows.
    """
    ship_package(vectors.sparkSession)
    known = vectors.where("label is not null").select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    rows = stored(_on_curve(usable(known, "label")), "placed")
    in_order = [F.col(c) for c in ("label", "place", "vec_id")]
    n = rows.count()
    parts = max(min(LEAST_PARTS, -(-n // BLOCK_VECTORS)), -(-n // (BLOCK_VECTORS * PART_BLOCKS)), 1)
    block = F.expr(f"number div {BLOCK_VECTORS}")
    blocks = numbered(rows, in_order, "number").select("vec_id", "embedding", "label", block.alias("block"))
    blocks = stored(blocks.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")), "blocks")
    corners = "first_label long, last_label long, least array<double>, greatest array<double>"
    zones = stored(blocks.mapInArrow(_zones, f"block long, part int, {corners}"), "zone-map")

    anchors = numbered(rows.where(is_anchor), in_order, "anchor").withColumn("group", F.expr(f"anchor div {GROUP_ANCHORS}").cast("int"))
    anchors = stored(anchors.select("anchor", "group", "vec_id", "label", "embedding"), "anchors")
    shelves = Shelves(blocks, zones, parts, -(-anchors.count() // GROUP_ANCHORS) or 1)
    window = lambda low, high: F.array(F.struct(F.lit(0), F.lit(0), low, high)).cast(WINDOWS)

    # What an anchor's likeliest blocks hold tells how good its best positives are at least.
    first = shelves.read(anchors.withColumn("windows", window(F.lit(-ANY), F.lit(ANY))), same_label=True, k=positives, nearest=True)
    least = first.where(F.col("rank") == positives).select("anchor", F.col("score").alias("least"))
    asking = anchors.join(least, "anchor", "left").withColumn("windows", window(F.coalesce("least", F.lit(-ANY)), F.lit(ANY))).drop("least")
    positive = shelves.read(asking, same_label=True, k=positives)

    percent = lambda share, round_up: F.expr(f"cast({'ceil' if round_up else 'floor'}(cast(score as decimal(20)) * {share} / 100) as bigint)")
    own = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), percent(least_percent, True).alias("low"), percent(most_percent, False).alias("high"))
    wanted = positive.groupBy("anchor").agg(F.collect_list(own).cast(WINDOWS).alias("windows"))
    found = shelves.read(anchors.join(wanted, "anchor"), same_label=False, k=negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
