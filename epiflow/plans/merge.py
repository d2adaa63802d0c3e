"""Upserting feed records into the current-case table.

A feed record is a case version landed at its fetch time.  The current case
table holds, per case id, the version with the latest landing time; ties go
to the feed record, then to the greater (page, row) position.  The table is kept in buckets of
the case id, and a merge rewrites only the buckets with new records.  It is
idempotent: merging the same feed again, or re-running after a stop, gives
the same table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.operators.versions import current_versions
from epiflow.schemas import CASE_COLUMNS, CASE_REPORT
from epiflow.sources.buckets import merge_into_buckets, read_buckets
from epiflow.sources.feed import FEED_CASES_SQL, parse_feed_records

# Ordering of competing versions: landing time, then source (feed wins),
# then position in the feed.
VERSION_ORDER = ["_landed", "_source", "_page_no", "_row_in_page"]

# Columns of the current-case table: the case, and what its version is ranked by.
STORED = T.StructType([
    *[f for f in CASE_REPORT.fields if f.name in CASE_COLUMNS],
    T.StructField("_landed", T.TimestampType()), T.StructField("_source", T.IntegerType()),
    T.StructField("_page_no", T.LongType()), T.StructField("_row_in_page", T.IntegerType())])


def feed_versions(feed_records: DataFrame, skipped: Observation | None = None) -> DataFrame:
    """Well-formed feed records with an integer case id, as case versions.
    ``skipped`` (if given) observes how many records were left out."""
    parsed = parse_feed_records(feed_records)
    if skipped is not None:
        bad = ~F.col("well_formed") | F.col("id_de_caso").isNull()
        parsed = parsed.observe(skipped, F.count_if(~F.col("well_formed")).alias("malformed"),
                                F.count_if(bad).alias("skipped"))
    usable = parsed.where(F.col("well_formed") & F.col("id_de_caso").isNotNull())
    return usable.select(*CASE_COLUMNS, F.col("fetched_at").alias("_landed"),
                         F.lit(1).alias("_source"), F.col("page_no").alias("_page_no"),
                         F.col("row_in_page").alias("_row_in_page"))


def table_versions(cases: DataFrame) -> DataFrame:
    """Rows of a case table as competing versions."""
    return cases.select(*CASE_COLUMNS, F.col("ingested_at").alias("_landed"),
                        F.lit(0).alias("_source"), F.lit(None).cast("long").alias("_page_no"),
                        F.lit(None).cast("int").alias("_row_in_page"))


def _current(versions: DataFrame) -> DataFrame:
    return current_versions(versions.where("id_de_caso IS NOT NULL"), key="id_de_caso", order=VERSION_ORDER)


def merge_versions(spark: SparkSession, table: str, versions: DataFrame, buckets: int = 64,
                   note: str | Callable[[], str] = "") -> dict[int, str]:
    """Merges landed versions (see ``table_versions`` and ``feed_versions``) into the current-case
    ``table`` and returns the rewritten buckets.  Older versions never replace newer ones, and
    merging the same versions again changes nothing."""
    return merge_into_buckets(spark, table, versions, "id_de_caso", _current, STORED, buckets, note)


def current_cases(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The current version of every case in ``table``, with the ``case_reports`` columns and
    ``ingested_at`` its landing time; with ``version``, as of that merge."""
    return read_buckets(spark, table, STORED, version).withColumnRenamed("_landed", "ingested_at") \
                                                      .select(*CASE_REPORT.fieldNames())


def merge_feed(spark: SparkSession, cases: DataFrame, feed_records: DataFrame, table: str) -> DataFrame:
    """Merges case rows and feed records into ``table`` and returns all current cases.  The log
    of the table notes how many feed records were malformed or had no id."""
    skipped = Observation("feed_skipped")
    merge_versions(spark, table, table_versions(cases).unionByName(feed_versions(feed_records, skipped)),
                   note=lambda: f"merge_feed {json.dumps(skipped.get)}")
    return current_cases(spark, table)


# ------------------------------------------------ reference SQL (DuckDB)

_COLS = ", ".join(CASE_COLUMNS)

MERGE_FEED_INTO_CASES_SQL = f"""WITH feed AS ({FEED_CASES_SQL}),
versions AS (
  SELECT {_COLS}, ingested_at AS landed, 0 AS src, NULL::BIGINT AS pg, NULL::INTEGER AS rw
  FROM case_reports
  UNION ALL
  SELECT {_COLS}, fetched_at, 1, page_no, row_in_page FROM feed WHERE id_de_caso IS NOT NULL
)
SELECT {_COLS}, landed AS ingested_at FROM versions
QUALIFY row_number() OVER (PARTITION BY id_de_caso
                           ORDER BY landed DESC, src DESC, pg DESC NULLS LAST,
                                    rw DESC NULLS LAST) = 1
ORDER BY id_de_caso"""
