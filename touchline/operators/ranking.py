"""Ordering helpers: sort keys with explicit NULL placement, global top-k with
a position column, per-group top-k, and optional report filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortKey = tuple[str, bool]  # (column, descending)


def sort_columns(keys: Sequence[SortKey | str]) -> list[Column]:
    """Sort expressions; NULLs sort last in both directions."""
    out = []
    for key in keys:
        name, descending = (key, False) if isinstance(key, str) else key
        c = F.col(name)
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def presented(df: DataFrame, keys: Sequence[SortKey | str]) -> DataFrame:
    """Rows in presentation order (a distributed range-partitioned sort)."""
    return df.orderBy(*sort_columns(keys))


def top_k(df: DataFrame, keys: Sequence[SortKey | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``keys`` order.

    ``orderBy`` next to ``limit`` plans as a map-side top-k
    (TakeOrderedAndProject): each task keeps k rows and only those move.
    """
    return df.orderBy(*sort_columns(keys)).limit(k)


def top_k_numbered(df: DataFrame, keys: Sequence[SortKey | str], k: int, name: str = "pos",
                   dtype: str = "int") -> DataFrame:
    """``top_k`` plus a 1-based position column, numbered after the cut.

    The window sees only the k surviving rows, so numbering never gathers the
    whole table into one partition.
    """
    cut = top_k(df, keys, k)
    pos = F.row_number().over(Window.orderBy(*sort_columns(keys))).cast(dtype)
    return cut.select(pos.alias(name), *cut.columns)


def top_per_group(df: DataFrame, group: Sequence[str], keys: Sequence[SortKey | str], k: int,
                  name: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group in ``keys`` order, numbered from 1.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a group holding a large share of the rows sends at most k rows
    per map task.
    """
    w = Window.partitionBy(*group).orderBy(*sort_columns(keys))
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= k)
            .withColumn(name, F.col(name).cast("int")))


def where_equal(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows equal to each given value; a ``None`` value means no filter."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df
