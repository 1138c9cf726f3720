"""Connected components of a graph of links, kept on the cluster from start to end."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.session import run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes rows to a new table in the session's shared folder and reads them from there.

    What follows doesn't depend on the executors that made them, and Spark knows the
    table's size when it plans a join.
    """
    spark: SparkSession = rows.sparkSession
    path = f"{run_folder(spark, name)}-{uuid.uuid4().hex[:6]}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _is_settled(links: DataFrame) -> bool:
    """True if every node has one link, to a node that has none itself."""
    below = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    above = links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = below.union(above).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def _to_smallest(links: DataFrame, both: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them and the node itself.

    With ``both``, the neighbours above the node (the large star); otherwise the node and
    those below it (the small star). A node's neighbours are reduced before they are
    shuffled and joined again, so that one with very many is dealt with by many tasks.
    """
    seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = seen.join(least, "a")
    if both:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has two integer columns ``a`` and ``b``. Order, repetition and links of a
    node to itself don't matter; links with a null are left out. Every step links nodes to
    smaller ones (alternating large and small stars), so the number of steps grows with
    the logarithm of the longest path.
    """
    known = links.where("a is not null and b is not null and a != b")
    links = stored(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_settled(links):
        links = stored(_to_smallest(_to_smallest(links, both=True), both=False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
