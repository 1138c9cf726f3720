"""Exact nearest vectors by integer inner product, in three phases with a uniform threshold.

The dimensions are cut into slices, and an inner product is the sum of its slices' parts.
First, each slice lists its best vectors for every query, and the full scores of those give
a cutoff that the query's true best scores reach. A vector can only reach the cutoff if one
slice's part reaches an equal share of it. So, second, every slice collects all vectors
with such a part, and third, only their scores are worked out in full.

Queries and vectors are both dealt into blocks of bounded size, and each task takes one
block of each. It returns at most the best few vectors of its block for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.components import stored
from tripline.llm.executors import ship_package
from tripline.llm.vectors import matrix, usable

SLICES = 4
QUERY_BLOCK = 4096
VECTOR_BLOCKS, LEAST_BLOCK, LARGEST_BLOCK = 32, 2048, 131_072
#: Partial scores held at a time.
CELLS = 1 << 21
#: Stands for "no cutoff yet".
NONE = -(1 << 62)


def whole(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of each component, in double precision, which holds such numbers exactly."""
    return np.floor(256 * vectors)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best entries: highest scores first, then smallest ids."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    new = np.flatnonzero(np.r_[True, sorted_query[1:] != sorted_query[:-1]]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(new, np.diff(np.r_[new, len(order)]))
    return order[rank < k]


def block_matches(
    queries: np.ndarray, query_ids: np.ndarray, cutoffs: np.ndarray | None, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, vector places and scores of the best vectors of a block.

    Without cutoffs, only each slice's best vectors compete (the first phase). With them,
    every vector of which a slice's part reaches its share does (the second and third).
    """
    slices = np.array_split(np.arange(vectors.shape[1]), min(SLICES, vectors.shape[1]))
    found = []
    step = max(1, CELLS // max(1, len(ids)))
    for at in range(0, len(queries), step):
        some, own = queries[at : at + step], query_ids[at : at + step, None] == ids[None, :]
        listed = np.zeros(own.shape, bool)
        for dims in slices:
            part = some[:, dims] @ vectors[:, dims].T
            if cutoffs is not None:
                listed |= part >= cutoffs[at : at + step, None] / len(slices)
            elif len(ids) <= k + 1:
                listed[:] = True
            else:
                part[own] = -np.inf
                np.put_along_axis(listed, np.argpartition(-part, k - 1, axis=1)[:, :k], True, axis=1)
        q, v = np.nonzero(listed & ~own)
        scores = np.concatenate(
            [np.einsum("ij,ij->i", some[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)]
        ).astype(np.int64)
        if cutoffs is not None:
            q, v, scores = (x[scores >= cutoffs[at + q]] for x in (q, v, scores))
        best = _best(q, ids[v], scores, k)
        found.append((q[best] + at, v[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matched(queries: DataFrame, vectors: DataFrame, k: int, cutoffs: bool) -> DataFrame:
    def match(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(given):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids, ids = asked["query_id"].to_numpy(), given["vec_id"].to_numpy()
        cutoff = asked["cutoff"].to_numpy() if cutoffs else None
        q, v, scores = block_matches(whole(matrix(asked["query"])), query_ids, cutoff, whole(matrix(given["embedding"])), ids, k)
        return pa.table([query_ids[q], ids[v], scores], names)

    keys = ["dimensions", "query_block", "vector_block"]
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(match, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, itself left out.

    Takes ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. Components
    are compared as floor(256 * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores rank by smaller ``vec_id``. A query with fewer than k others has
    them all. Rows with a null id, and vectors that are null, empty or hold null or
    non-finite components take no part; vectors of different lengths aren't compared. Rows
    that share an id are each other's own.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors).withColumn("dimensions", F.size("embedding"))
    counts = rows.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("queries")).first()
    vector_blocks = -(-counts["n"] // min(max(LEAST_BLOCK, counts["n"] // VECTOR_BLOCKS), LARGEST_BLOCK)) or 1
    query_blocks = -(-counts["queries"] // QUERY_BLOCK) or 1
    to_each = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    one_of = lambda name, n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    dealt = rows.select("*", one_of("vector_block", vector_blocks)).select("*", to_each("query_block", query_blocks))
    queries = rows.where(is_query).select(
        F.col("vec_id").alias("query_id"),
        F.col("embedding").alias("query"),
        F.col("dimensions").alias("dimensions"),
        one_of("query_block", query_blocks),
    )

    listed = _matched(queries.select("*", to_each("vector_block", vector_blocks)), dealt, k, cutoffs=False)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = listed.select("query_id", "score", F.row_number().over(by_score).alias("rank")).where(F.col("rank") == k)
    cutoffs = stored(cutoffs.select("query_id", F.col("score").alias("cutoff")), "cutoffs")
    asked = queries.join(cutoffs, "query_id", "left").fillna(NONE, "cutoff").select("*", to_each("vector_block", vector_blocks))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = _matched(asked, dealt, k, cutoffs=True).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
