"""Helpers shared by the corpus operators: intermediate tables in the folder
that all executors see, and small expressions over texts and arrays."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.session import zone_root

WHITESPACE = " \t\n\u000b\f\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share: the one
    that ``spark.checkpoint.dir`` names, or the SQL warehouse where that is unset."""
    return f"{zone_root(spark)}/{name}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back, so that
    later steps neither recompute it nor depend on a single executor."""
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df``, a table of a few numbers a row, marked for broadcast if it has at most
    ``rows`` rows.  The rows are counted; a larger table is joined by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def words(text: Column) -> Column:
    """The whitespace-separated words of a text; none for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")


def running_totals(values: Column, block: int = 256) -> Column:
    """Sums of the first 1, 2, ... elements of a bigint array.

    Appending to an array copies it, so the sums are built in blocks; that
    keeps texts with very many matches affordable.
    """
    def sums(array: Column) -> Column:
        return F.aggregate(
            array, F.array().cast("array<bigint>"),
            lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + x)))

    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int"))
    blocks = F.transform(starts, lambda i: sums(F.slice(values, i * block + 1, block)))
    before = F.concat(F.array(F.lit(0).cast("bigint")),
                      sums(F.transform(blocks, lambda b: F.element_at(b, -1))))
    joined = F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + before[i])))
    return F.when(F.size(values) > 0, joined).otherwise(F.array().cast("array<bigint>"))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order.  Sorting takes a tenth of the time of ``np.unique``,
    which builds a hash table."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
