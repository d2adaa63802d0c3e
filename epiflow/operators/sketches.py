"""One-pass, bounded-memory sketches.

Heavy hitters use the Misra-Gries frequent-items summary: each task keeps at
most ``k`` counters over its rows (Arrow batches are counted with pandas,
then the counters are cut back to ``k`` by subtracting the (k+1)-th largest
count).  Summaries of all tasks are added up.  Every estimate is a lower
bound of the true count and at most ``N / (k + 1)`` below it, ``N`` being
the number of counted rows; any value holding more than ``N / (k + 1)``
rows is guaranteed a counter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cut_back(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def misra_gries_partials(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries as (key, count) rows, plus one row per
    task with a NULL key holding the task's number of non-NULL values."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        seen = 0
        for pdf in batches:
            values = pdf[column].dropna()
            seen += len(values)
            for key, c in values.astype("int64").value_counts().items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _cut_back(counts, k)
        keys = [int(x) for x in counts] + [None]
        yield pd.DataFrame({"key": pd.array(keys, dtype="Int64"),
                            "count": list(counts.values()) + [seen]})
    return df.select(column).mapInPandas(summarize, "key long, count long")


def heavy_hitters(df: DataFrame, column: str, top: int = 10, k: int = 1000,
                  min_share: float = 0.005, name: str = "est_records") -> DataFrame:
    """The ``top`` most frequent non-NULL integer values of ``column`` with
    estimated counts, keeping only values whose estimate reaches
    ``min_share`` of the counted rows (so each listed value truly does)."""
    merged = misra_gries_partials(df, column, k).groupBy("key").agg(F.sum("count").alias("est"))
    leaders = merged.where(F.col("key").isNotNull()).orderBy(F.desc("est"), "key").limit(top)
    with_total = leaders.unionByName(merged.where(F.col("key").isNull()))
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("key").isNull(), F.col("est"))).over(everything)
    return (with_total.withColumn("_n", total)
            .where(F.col("key").isNotNull() & (F.col("est") >= F.lit(min_share) * F.col("_n")))
            .select(F.col("key").alias(column), F.col("est").cast("long").alias(name))
            .orderBy(F.desc(name), column))
