"""Mixing documents of several sources to target weights.

Each source's documents lie in blocks by a hash, and the mix takes blocks: all of them as
often as the source's target allows, and then some once more. Of the block in which the
target is reached, it takes whole documents up to there. A tree splits the sources'
exact block quotas among the output shards: at each node a multivariate hypergeometric draw
says how many blocks of each source go to the left half. The shards draw their blocks from
a permuted sequence, so no block is drawn twice from one pass over the source, and each
shard shuffles its own rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.columns import ASIDE, brought_back, set_aside
from tripline.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks of each source, a power of two.
BLOCKS = 1024
#: A recipe names its sources, so they are few; more than this is taken for a mistake.
MOST_SOURCES = 100_000
BROADCAST_ROWS = 500_000
#: A document is cut only if the target would be missed by more than this share of it otherwise.
MISS = 1e-4


class Quota(NamedTuple):
    """What a mix takes from a source."""

    source: str | None
    source_size: int
    target: float
    passes: int  #: how often all of it is taken
    rest: int  #: words of one more pass


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Each source's share of the total size by weight, but at most ``most`` times its own size.

    Weights go round the sources in order of code points, null last. What is above a
    source's limit is shared among the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    open_sources, left = order, float(sum(sizes.values()))
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        shares = {s: left * weight[s] / total for s in open_sources}
        above = [s for s in open_sources if shares[s] > most * sizes[s]]
        if not above:
            return targets | shares
        targets |= {s: float(most * sizes[s]) for s in above}
        left = max(0.0, left - sum(most * sizes[s] for s in above))
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deals blocks to shards: a row per shard, a column per source, columns adding up to the quotas."""
    dealt = np.zeros((shards, len(quotas)), np.int64)

    def split(own: np.ndarray, first: int, end: int) -> None:
        if end - first == 1:
            dealt[first] = own
            return
        middle = (first + end) // 2
        total = int(own.sum())
        draw = np.random.default_rng([seed, first, end])
        left = draw.multivariate_hypergeometric(own, total * (middle - first) // (end - first), method="marginals")
        split(own - left, middle, end)
        split(left, first, middle)

    split(np.asarray(quotas, np.int64), 0, shards)
    return dealt


def _place(block: Column, turn: Column, seed: int) -> Column:
    """Where a block comes in a pass over its source; each pass has another order."""
    step = F.pmod(F.xxhash64(F.lit(seed), turn), F.lit(BLOCKS // 2)) * 2 + 1
    return F.pmod(block * step + F.pmod(F.xxhash64(turn, F.lit(seed)), F.lit(BLOCKS)), F.lit(BLOCKS))


def plan_mix(
    documents: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, shards: int = 64, seed: int = 11
) -> DataFrame:
    """Decides how often, and where, each document goes into a mix as large as all documents.

    Takes at least ``doc_id``, ``text`` and ``source``. Adds ``size``, the words of the text
    (null: 0); ``source_size`` and ``target``, those of its source and what the mix should
    take of them; and ``draws``, an entry for each time it is taken: ``shard``, and ``words``,
    its size unless it is cut short. At most one document of a source is cut, once, and only
    if the target would be clearly missed with whole ones. Columns of those names are
    replaced. A null source is a source like others. The same rows always give the same mix.
    """
    own = {"size", "source_size", "target", "draws", "block"}
    columns = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in own]
    rows = documents.select(*columns, F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).alias("block"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = rows.withColumn("size", size)
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    sizes = {r["source"]: r["words"] for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).limit(MOST_SOURCES + 1).collect()}
    if len(sizes) > MOST_SOURCES:
        raise ValueError(f"there are over {MOST_SOURCES} sources; group them first")
    drawn = stored(_block_draws(blocks, _quotas(sizes, weights, most), shards, seed), "block-draws")
    few = len(sizes) * BLOCKS <= BROADCAST_ROWS
    # The block in which a target is reached has bins, and the bin in which it is has its documents in order.
    bin_ = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(BLOCKS))
    last = _with_block(rows, drawn.where("_wanted is not null"), few).withColumns({"_bin": bin_, "size": size})
    ends = stored(_last_bins(last), "last-bins")
    drawn = drawn.join(F.broadcast(ends) if few else ends, drawn["source"].eqNullSafe(ends["of"]) & (drawn["block"] == ends["last_block"]), "left")
    drawn = drawn.drop("of", "last_block", "_wanted")
    before_end = _with_block(sized, drawn, few).withColumn("_bin", F.when(F.col("_last_bin").isNotNull(), bin_))
    before_end = before_end.where("_last_bin is null or _bin != _last_bin").withColumn("_rest", F.when(F.col("_bin") < F.col("_last_bin"), F.col("size")).otherwise(0))
    at_end = _with_block(rows, drawn.where("_last_bin is not null"), few).where(bin_ == F.col("_last_bin")).withColumn("size", size)
    both = before_end.drop("_bin").unionByName(_up_to_target(at_end))
    words = F.transform("draws", lambda d: F.struct(d["shard"].alias("shard"), F.when(d["whole"], F.col("size")).otherwise(F.col("_rest")).alias("words")))
    planned = both.withColumn("draws", F.filter(words, lambda d: d["words"] > 0))
    return planned.select(*columns, "size", "source_size", "target", "draws")


def _with_block(rows: DataFrame, drawn: DataFrame, few: bool) -> DataFrame:
    same = rows["source"].eqNullSafe(drawn["source"]) & (rows["block"] == drawn["block"])
    return rows.join(F.broadcast(drawn) if few else drawn, same).drop(drawn["source"]).drop(drawn["block"])


def _last_bins(last: DataFrame) -> DataFrame:
    """For each source, the bin of its last block in which the words wanted are reached, and those wanted of it."""
    bins = last.groupBy("source", "block", "_wanted", "_bin").agg(F.sum("size").alias("words"))
    before = F.expr("coalesce(sum(words) over (partition by source order by _bin rows between unbounded preceding and 1 preceding), 0)")
    left = bins.withColumn("_left", F.col("_wanted") - before).where("_left > 0 and _left <= words")
    return left.select(F.col("source").alias("of"), F.col("block").alias("last_block"), F.col("_bin").alias("_last_bin"), "_left")


def _up_to_target(rows: DataFrame) -> DataFrame:
    """Adds ``_rest``: the size of documents before the target is reached, 0 after, and a part of one between if it must be."""
    # Rows that agree in id and text are told apart by their other columns.
    rows = rows.withColumns({"_order": F.xxhash64("text", "doc_id"), "_row": F.to_json(F.struct("*"))})
    before = F.expr("coalesce(sum(size) over (partition by source order by _order, _row rows between unbounded preceding and 1 preceding), 0)")
    part = F.least(F.col("size"), F.greatest(F.lit(0).cast("long"), F.col("_left") - before))
    near = F.col("target") * MISS
    rest = F.when(F.col("size") - F.col("_part") <= F.least(near, F.col("_part")), F.col("size")).when(F.col("_part") <= near, 0).otherwise(F.col("_part"))
    return rows.withColumn("_part", part).withColumn("_rest", rest).drop("_order", "_row", "_part")


def _quotas(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> list[Quota]:
    quotas = []
    for source, target in source_targets(sizes, weights, most).items():
        passes, rest = divmod(round(target), sizes[source]) if sizes[source] else (0, 0)
        quotas.append(Quota(source, sizes[source], target, passes, rest))
    return quotas


def _block_draws(blocks: DataFrame, quotas: list[Quota], shards: int, seed: int) -> DataFrame:
    """For each source and block: target, sizes, and the shards that draw it.

    ``_wanted`` is set for the block in which a source's target is reached: the words to take
    of it in the draw that is not ``whole``.
    """
    spark = blocks.sparkSession
    schema = "source string, source_size long, target double, passes long, rest long"
    recipe = spark.createDataFrame(quotas, schema)
    given = blocks.join(F.broadcast(recipe), blocks["source"].eqNullSafe(recipe["source"])).drop(recipe["source"])
    # In a source's last pass, blocks are taken in its order until the rest is reached.
    given = given.withColumn("place", _place(F.col("block"), F.col("passes"), seed))
    before = F.expr("coalesce(sum(words) over (partition by source order by place rows between unbounded preceding and 1 preceding), 0)")
    part = F.least(F.col("words"), F.greatest(F.lit(0).cast("long"), F.col("rest") - before))
    given = stored(given.withColumn("part", part), "block-parts")
    taken = {r["source"]: r["n"] for r in given.where("part > 0").groupBy("source").agg(F.max("place").alias("n")).collect()}
    counts = np.array([q.passes * BLOCKS + (taken[q.source] + 1 if q.source in taken else 0) for q in quotas])
    ends = np.cumsum(split_quotas(counts, shards, seed), axis=0).T
    shares = spark.createDataFrame([(q.source, row.tolist()) for q, row in zip(quotas, ends)], "source string, ends array<long>")
    given = given.join(F.broadcast(shares), given["source"].eqNullSafe(shares["source"])).drop(shares["source"])
    shard = lambda turn: F.size(F.filter("ends", lambda end: end <= turn * BLOCKS + _place(F.col("block"), turn, seed)))
    draw = lambda turn: F.struct(shard(turn).alias("shard"), ((turn < F.col("passes")) | (F.col("part") == F.col("words"))).alias("whole"))
    end = F.col("passes") - F.when(F.col("part") > 0, 0).otherwise(1)
    turns = F.when(end >= 0, F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(end, F.lit(0))), draw)).otherwise(F.array())
    wanted = F.when((F.col("part") > 0) & (F.col("part") < F.col("words")), F.col("part"))
    return given.select("source", "block", "source_size", "target", turns.alias("draws"), wanted.alias("_wanted"))


def words_taken() -> Column:
    """Words that a planned mix takes of a document, repeats counted."""
    return F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])


def mix_sources(documents: DataFrame, **plan) -> DataFrame:
    """The mixed documents, shard by shard in random order: a row for each time one is taken.

    Columns are those of the documents and ``shard``, which replaces one of that name. Only
    whole documents are taken: one that the plan cuts short stays if most of it was planned.
    See :func:`plan_mix` for the parameters.
    """
    seed = plan.get("seed", 11)
    planned = plan_mix(set_aside(documents, "doc_id", "text", "source"), **plan)
    taken = planned.select("*", F.posexplode("draws").alias("turn", "draw")).where(F.col("draw.words") * 2 >= F.col("size"))
    placed = taken.select("doc_id", "text", "source", ASIDE, F.col("draw.shard").alias("shard"), F.xxhash64(F.lit(seed), "doc_id", "turn").alias("place"))
    rows = placed.repartition(plan.get("shards", 64), "shard").sortWithinPartitions("shard", "place")
    return brought_back(rows.withColumnRenamed("shard", "_shard"), [c for c in documents.columns if c != "shard"], F.col("_shard").alias("shard"))
