"""Readers for the landed raw tables.

A landing root holds one Parquet table (file or folder) per source:
``case_reports``, ``feed_records``, ``indicators`` and ``population``.  Parquet keeps the
scan vectorized and lets Spark push filters and column selections into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASE_REPORTS = "case_reports"
FEED_RECORDS = "feed_records"
INDICATORS = "indicators"
POPULATION = "population"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def case_reports(spark: SparkSession, root: str) -> DataFrame:
    """Landed case records, one row per landing, repeats included."""
    return read_table(spark, root, CASE_REPORTS)


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON records of fetched feed pages."""
    return read_table(spark, root, FEED_RECORDS)


def indicators(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily indicator rows."""
    return read_table(spark, root, INDICATORS)


def population(spark: SparkSession, root: str) -> DataFrame:
    """Inhabitants per municipality and year, with official names."""
    return read_table(spark, root, POPULATION)


def stream_path(root: str, name: str) -> str:
    """Where a stream finds the landing table ``name``.  Streams read a single file only by
    a pattern, so the path is one; it also matches a folder of part files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"
