"""Numbering all rows of a table in a given order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.components import stored


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds a ``bigint`` column: each row's place in the order, from 0 and without gaps.

    The rows are sorted once and written to the shared folder, each with its place in its
    own task. What the tasks before it hold is added when they are read again.
    """
    placed = stored(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), "sorted")
    task = F.shiftright(name, 33)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    before = sizes.select("_task", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col(name).bitwiseAND((1 << 33) - 1)
    return placed.join(before, task == before["_task"]).withColumn(name, number).drop("_task", "_before")
