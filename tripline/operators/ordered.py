"""Running aggregates over an ordered sequence, without funnelling a group into one task.

A window partitioned only by a few keys (vendors) or by nothing (a whole topic)
sends all rows of a key through one task. Here the sequence is cut into blocks
of consecutive order values: each (key, block) is scanned locally, each block
contributes one summary row, the summaries are combined across earlier blocks,
and that offset is joined back. The largest task holds one block, whatever the
skew between keys; the input is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Consecutive order values per block. Large enough that the per-block summary
# table stays small, small enough that one block fits easily in a task.
DEFAULT_BLOCK_SIZE = 1 << 20

_BLOCK = "_block"


def _blocked(df: DataFrame, order_col: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLOCK, F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))


def running_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    group_cols: list[str] | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over rows of the same group
    with ``order_col`` at or below this row's (ties are not expected).

    The input is shuffled once, by (group, block). The local running sum and
    the block's total come from the same window partitioning; the per-block
    totals (one row per group and block) are combined across earlier blocks
    and joined back, which adaptive execution turns into a broadcast once it
    has seen how small they are.
    """
    group_cols = list(group_cols or [])
    part = [*group_cols, _BLOCK]
    ordered = Window.partitionBy(*part).orderBy(order_col)
    local = _blocked(df, order_col, block_size).withColumns(
        {
            "_local": F.sum(value_col).over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_block_total": F.sum(value_col).over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    block_totals = local.groupBy(*part).agg(F.first("_block_total").alias("_block_total"))
    prior = Window.partitionBy(*group_cols).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *part, F.coalesce(F.sum("_block_total").over(prior), F.lit(0.0)).alias("_offset")
    )
    joined = local.join(offsets, part, "left")
    return joined.withColumn(out_col, F.col("_offset") + F.col("_local")).drop(
        _BLOCK, "_local", "_block_total", "_offset"
    )


def preceding_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` among rows with a smaller
    ``order_col`` (null for the first row). Same block scheme as running_sum."""
    ordered = Window.partitionBy(_BLOCK).orderBy(order_col)
    local = _blocked(df, order_col, block_size).withColumns(
        {
            "_local": F.max(value_col).over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
            "_block_max": F.max(value_col).over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    block_max = local.groupBy(_BLOCK).agg(F.first("_block_max").alias("_block_max"))
    # One row per block: a window over this small table is cheap.
    prior = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_max.select(_BLOCK, F.max("_block_max").over(prior).alias("_offset"))
    joined = local.join(offsets, [_BLOCK], "left")
    return joined.withColumn(out_col, F.greatest(F.col("_offset"), F.col("_local"))).drop(
        _BLOCK, "_local", "_block_max", "_offset"
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds with fractions, independent of the time zone."""
    return (later - earlier).cast("decimal(24,6)").cast("double")
