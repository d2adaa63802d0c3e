"""Every past state of each case, with the time it was valid.

The stored table has one row per version of a case: what landed at one moment.  Versions that
change nothing are kept too, marked, because a version that lands late may give them meaning.
Merging is by case id into buckets, so new records rewrite only the buckets of their cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.plans import merge
from epiflow.plans.merge import VERSION_ORDER, feed_versions, table_versions
from epiflow.schemas import CASE_COLUMNS
from epiflow.sources.buckets import merge_into_buckets, read_buckets
from epiflow.sources.feed import FEED_CASES_SQL

STORED = T.StructType([
    *merge.STORED.fields, T.StructField("_new_state", T.BooleanType()), T.StructField("_valid_to", T.TimestampType())])


def mark_states(versions: DataFrame) -> DataFrame:
    """One version per case and landing time, with ``_new_state``, whether it differs from the
    one before, and ``_valid_to``, when the next state of the case begins."""
    rest = [c for c in STORED.fieldNames() if c not in ("id_de_caso", "_landed", "_new_state", "_valid_to")]
    order = [c for c in VERSION_ORDER if c != "_landed"]
    packed = F.struct(*order, *[c for c in rest if c not in order])
    one = (versions.groupBy("id_de_caso", "_landed").agg(F.max(packed).alias("_row"))
           .select("id_de_caso", "_landed", *[f"_row.{c}" for c in rest]))
    values = F.struct(*[c for c in CASE_COLUMNS if c != "id_de_caso"])
    by_time = W.partitionBy("id_de_caso").orderBy("_landed")
    changed = one.withColumn("_new_state", ~values.eqNullSafe(F.lag(values).over(by_time)))
    later = W.partitionBy("id_de_caso").orderBy(F.desc("_landed")).rowsBetween(W.unboundedPreceding, -1)
    next_ = F.last(F.when(F.col("_new_state"), F.col("_landed")), ignorenulls=True).over(later)
    return changed.withColumn("_valid_to", next_).select(*STORED.fieldNames())


def add_versions(spark: SparkSession, table: str, versions: DataFrame, buckets: int = 64) -> None:
    """Adds landed versions (see ``table_versions`` and ``feed_versions``) to a history table.
    The order in which versions are added doesn't matter, nor does adding them again."""
    new = versions.withColumns({"_new_state": F.lit(None).cast("boolean"), "_valid_to": F.lit(None).cast("timestamp")})
    merge_into_buckets(spark, table, new, "id_de_caso", mark_states, STORED, buckets)


def case_states(spark: SparkSession, table: str) -> DataFrame:
    """The states of all cases in a history table."""
    return read_buckets(spark, table, STORED).where("_new_state").select(
        *CASE_COLUMNS, F.col("_landed").alias("valid_from"), F.col("_valid_to").alias("valid_to"),
        F.col("_valid_to").isNull().alias("is_current"))


def states_at(states: DataFrame, moment) -> DataFrame:
    """The state of each case at a moment, for figures as they stood then."""
    at = F.lit(moment).cast("timestamp")
    return states.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def case_state_history(spark: SparkSession, cases: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """Adds landed case rows and feed records to the history ``table``; returns all states."""
    add_versions(spark, table, table_versions(cases).unionByName(feed_versions(feed)))
    return case_states(spark, table)


# ------------------------------------------------ reference SQL (DuckDB)

_COLS = ", ".join(CASE_COLUMNS)

CASE_STATE_HISTORY_SQL = f"""WITH feed AS ({FEED_CASES_SQL}),
versions AS (
  SELECT {_COLS}, ingested_at AS landed, 0 AS src, NULL::BIGINT AS pg, NULL::INTEGER AS rw FROM case_reports
  UNION ALL
  SELECT {_COLS}, fetched_at, 1, page_no, row_in_page FROM feed WHERE id_de_caso IS NOT NULL
),
one AS (
  SELECT *, row({_COLS}) AS state FROM versions
  QUALIFY row_number() OVER (PARTITION BY id_de_caso, landed
                             ORDER BY src DESC, pg DESC NULLS LAST, rw DESC NULLS LAST) = 1
),
states AS (
  SELECT * FROM one WINDOW w AS (PARTITION BY id_de_caso ORDER BY landed)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT {_COLS}, landed AS valid_from, lead(landed) OVER w AS valid_to, lead(landed) OVER w IS NULL AS is_current
FROM states WINDOW w AS (PARTITION BY id_de_caso ORDER BY landed)"""
