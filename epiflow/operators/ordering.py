"""Sorting, previews and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Global sort (a range shuffle); ascending puts NULLs first,
    descending puts them last."""
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller)."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int = 20,
          rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows of a sorted result, optionally numbered 1..k.

    Sort plus limit plans as a per-partition top-k and a final merge of at
    most ``k`` rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    numbered = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_name, *df.columns)
