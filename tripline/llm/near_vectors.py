"""Near-duplicate embeddings: all pairs above a cosine, found without comparing all pairs.

For unit vectors a cosine is a squared distance. The vectors are rotated and their
dimensions cut into blocks; each block gets a share of the allowed squared distance in
proportion to its variance. If two vectors are near, at least one block is within its
share, so it is enough to look for neighbours in each block and to verify what is found.

In each block the vectors are dealt into cells by a tree of splits, and every vector also
visits the cells that its share of the distance reaches. Rotation and splits are fitted on
a bounded sample; they decide how much work there is, not what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import connected_components, stored
from tripline.llm.executors import ship_package
from tripline.llm.vectors import is_zero, matrix, usable

BLOCKS = 4
CELL_VECTORS, VISITORS = 4096, 16_384
SAMPLE = 20_000
#: Distances held at a time.
CELLS = 1 << 21
#: Added to a share when looking for candidates, for the rounding of single precision.
SLACK = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in steps that neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


class Cells:
    """A tree of splits of one block's coordinates, and who visits which leaf."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.splits: dict[int, tuple[int, float]] = {}
        self.leaves = 1 << depth
        self._split(sample, 1)

    def _split(self, sample: np.ndarray, node: int) -> None:
        if node >= self.leaves:
            return
        dim = int(np.argmax(sample.var(axis=0))) if len(sample) else 0
        at = float(np.median(sample[:, dim])) if len(sample) else 0.0
        self.splits[node] = dim, at
        above = sample[:, dim] > at
        self._split(sample[~above], 2 * node)
        self._split(sample[above], 2 * node + 1)

    def visits(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Point, leaf and whether it is the point's own leaf, for each leaf within sqrt(reach)."""
        found = []

        def descend(node: int, rows: np.ndarray, away: np.ndarray, home: np.ndarray) -> None:
            if not len(rows):
                return
            if node >= self.leaves:
                found.append((rows, np.full(len(rows), node - self.leaves), home))
                return
            dim, at = self.splits[node]
            beyond = points[rows, dim] - at
            for child, far in ((2 * node, beyond > 0), (2 * node + 1, beyond <= 0)):
                distance = away.copy()
                distance[far, dim] = np.maximum(distance[far, dim], np.abs(beyond[far]))
                near = np.einsum("ij,ij->i", distance, distance) <= reach
                descend(child, rows[near], distance[near], (home & ~far)[near])

        descend(1, np.arange(len(points)), np.zeros_like(points), np.ones(len(points), bool))
        return tuple(np.concatenate(x) for x in zip(*found))


class Blocks:
    """Rotation, blocks of dimensions, their shares of the distance, and their cells."""

    def __init__(self, sample: np.ndarray, vectors: int, cosine: float):
        variance, axes = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1) if len(sample) > 1 else np.eye(sample.shape[1]))
        order = np.argsort(-variance)
        count = min(BLOCKS, len(order))
        # Wide and narrow axes in each block, and the blocks' dimensions side by side.
        dims = [order[k::count] for k in range(count)]
        self.rotation = axes[:, np.concatenate(dims)]
        self.edges = np.cumsum([0, *map(len, dims)])
        weight = np.array([max(variance[d].sum(), 1e-12) for d in dims])
        self.shares = 2 * (1 - cosine) * weight / weight.sum()
        rotated = sample @ self.rotation
        depth = max(0, math.ceil(math.log2(max(1, vectors) / CELL_VECTORS)))
        self.cells = [Cells(self.of(rotated, b), depth) for b in range(count)]
        self.salts = []
        for b, cells in enumerate(self.cells):
            _, leaf, home = cells.visits(self.of(rotated, b), self.shares[b] + SLACK)
            visitors = np.bincount(leaf[~home], minlength=cells.leaves) * vectors / max(1, len(sample))
            self.salts.append(np.maximum(1, np.ceil(visitors / VISITORS)).astype(int))

    def of(self, rotated: np.ndarray, block: int) -> np.ndarray:
        return rotated[:, self.edges[block] : self.edges[block + 1]]


def _smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place, the smallest id that the links between places a and b lead to."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, least[a])
        if (least == before).all():
            return least


def cell_links(blocks: Blocks, block: int, own: np.ndarray, others: np.ndarray, cosine: float, among: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors at or above the cosine that this block is the first to find.

    Pairs of a cell's own vectors with its visitors, and, if ``among``, with each other;
    places of visitors come after those of the cell's own.
    """
    all_vectors = np.concatenate([own, others])
    rotated = np.einsum("ij,jk->ik", all_vectors, blocks.rotation)
    part = blocks.of(rotated, block).astype(np.float32)
    squares = np.einsum("ij,ij->i", part, part)
    first = 0 if among else len(own)
    pairs = []
    step = max(1, CELLS // max(1, len(part) - first))
    for at in range(0, len(own), step):
        to = min(len(own), at + step)
        near = part[at:to] @ part[first:].T
        near *= -2
        near += squares[first:]
        i, j = np.nonzero(near <= (np.float32(blocks.shares[block] + SLACK) - squares[at:to])[:, None])
        i, j = i + at, j + first
        i, j = i[j > i], j[j > i]
        for k in range(0, len(i), 65536):
            x, y = i[k : k + 65536], j[k : k + 65536]
            linked = np.einsum("ij,ij->i", all_vectors[x], all_vectors[y]) >= cosine
            x, y = x[linked], y[linked]
            apart = (rotated[x] - rotated[y]) ** 2
            within = np.stack([blocks.of(apart, b).sum(axis=1) <= blocks.shares[b] + SLACK / 2 for b in range(block + 1)])
            earliest = within[block] & ~within[:block].any(axis=0)
            pairs.append((x[earliest], y[earliest]))
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))


def _links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Per vector and task: how many links were found, and the smallest id that they lead to."""
    count = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    if count < 2:
        return vectors.sparkSession.createDataFrame([], "vec_id long, links long, reached long")
    blocks = vectors.sparkSession.sparkContext.broadcast(Blocks(unit(matrix(sample["embedding"])), count, cosine))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan: Blocks = blocks.value
        for batch in batches:
            rotated = unit(matrix(batch.column("embedding"))) @ plan.rotation
            for b, cells in enumerate(plan.cells):
                row, leaf, home = cells.visits(plan.of(rotated, b), plan.shares[b] + SLACK)
                own_leaf = np.zeros(len(rotated), int)
                own_leaf[row[home]] = leaf[home]
                needed = home | (leaf < own_leaf[row])  # of two cells, the lower one compares
                row, leaf, home = row[needed], leaf[needed], home[needed]
                salts = plan.salts[b][leaf]
                copies = np.where(home, salts, 1)  # a cell's own vectors meet all its visitors
                salt = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                row, leaf, home, salts = (np.repeat(x, copies) for x in (row, leaf, home, salts))
                salt = np.where(home, salt, row % salts)
                rows = batch.take(pa.array(row))
                names = ["vec_id", "embedding", "copies", "block", "cell", "salt", "home"]
                numbers = [pa.array(np.full(len(row), b)), pa.array(leaf), pa.array(salt), pa.array(home)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names[:3]), *numbers], names)

    def compare(group: pa.Table) -> pa.Table:
        plan: Blocks = blocks.value
        group = group.sort_by([("home", "descending"), ("vec_id", "ascending")])
        own = group["home"].to_numpy().sum()
        unit_vectors, ids, copies = unit(matrix(group["embedding"])), group["vec_id"].to_numpy(), group["copies"].to_numpy()
        block, salt = group["block"][0].as_py(), group["salt"][0].as_py()
        a, b = cell_links(plan, block, unit_vectors[:own], unit_vectors[own:], cosine, among=salt == 0)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        reached = _smallest_reached(ids, a, b)
        return pa.table([ids[linked], links[linked].astype(np.int64), reached[linked]], ["vec_id", "links", "reached"])

    element = vectors.schema["embedding"].dataType.simpleString()
    dealt = vectors.mapInArrow(deal, f"vec_id long, embedding {element}, copies long, block long, cell long, salt long, home boolean")
    return dealt.groupBy("block", "cell", "salt").applyInArrow(compare, "vec_id long, links long, reached long")


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links vectors whose cosine, in double precision, is at least ``cosine``.

    Takes ``vec_id`` and ``embedding``. Returns a row per row: ``vec_id``; ``n_links``, the
    other vectors that it is linked with; ``component_id``, the smallest ``vec_id`` that
    links lead to, itself included; ``kept``, true for that vector. Equal vectors are linked
    and stand for one while others are looked for. Vectors that are null, empty, zero or hold
    null or non-finite components are linked with nothing, as are rows with a null id.
    Vectors must have one length.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors).where(~is_zero("embedding"))
    classes = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vectors")
    found = stored(_links(classes.withColumnRenamed("class_id", "vec_id"), cosine), "vector-links")
    links = found.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    described = (
        classes.join(links, "class_id", "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    told = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    return told.join(described, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
