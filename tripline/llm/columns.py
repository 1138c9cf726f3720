"""Keeping a table's own columns out of the way of those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASIDE = "_aside"


def set_aside(rows: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one column, so that no name can clash."""
    others = [F.col(f"`{c}`") for c in rows.columns if c not in used]
    return rows.select(*used, F.struct(*others or [F.lit(None).alias("none")]).alias(ASIDE))


def brought_back(rows: DataFrame, columns: list[str], *added: Column) -> DataFrame:
    """The original ``columns`` in their order, and those ``added``."""
    others = rows.schema[ASIDE].dataType.names
    own = [F.col(f"{ASIDE}.`{c}`" if c in others else f"`{c}`") for c in columns]
    return rows.select(*own, *added)
