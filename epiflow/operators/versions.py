"""Record versions: keeping the current version of every entity.

Case records land more than once: exact repeats and older versions of the
same case.  The current version of a case is its row with the latest
landing time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str = "id_de_caso", order: str = "ingested_at",
                only: Column | None = None) -> DataFrame:
    """All rows of each key that carry its greatest ``order`` value,
    exact copies included.

    The table is read and shuffled once.  Rows are sorted only after the shuffle, where
    each task has a small share of the keys; before it, a task may hold a large file.
    A null key is no entity; its rows are left out.

    With a condition ``only``, just the rows that meet it are returned.  The others still
    replace older ones, but only their ``key`` and ``order`` are shuffled and sorted.
    """
    newest = F.max(order).over(W.partitionBy(key))
    rows = df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    if only is None:
        return rows.withColumn("_newest", newest).where(F.col(order) == F.col("_newest")).drop("_newest")
    packed = F.struct(*[c for c in df.columns if c not in (key, order)])
    found = (rows.select(key, order, F.when(only, packed).alias("_row")).withColumn("_newest", newest)
             .where((F.col(order) == F.col("_newest")) & F.col("_row").isNotNull()))
    return found.select(*[c if c in (key, order) else F.col(f"_row.{c}").alias(c) for c in df.columns])


def current_versions(df: DataFrame, key: str = "id_de_caso",
                     order: Sequence[str] = ("ingested_at",)) -> DataFrame:
    """Exactly one row per key: the row with the greatest ``order`` tuple.

    Rows tied on the whole ``order`` tuple are assumed identical (true for
    case records, where equal id and landing time mean a copy); among them
    the greatest row is taken, so the choice is deterministic.  Runs as one
    aggregate whose partial step keeps only one row per key and task.
    """
    order = list(order)
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(packed).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key]) \
               .select(*df.columns)
