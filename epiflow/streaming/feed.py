"""Streaming ingestion of feed pages.

Feed pages land as Parquet files of raw JSON records.  The stream parses
each record; malformed bodies go to a quarantine folder, and well-formed
bodies are kept once each with the earliest time they were fetched, in
whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.schemas import CASE_COLUMNS, CASE_REPORT, FEED_RECORD
from epiflow.sources.buckets import merge_into_buckets, read_buckets
from epiflow.sources.feed import FEED_CASES_SQL, parse_feed_records
from epiflow.streaming.cases import batch_writer, landing_stream, start


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed records arriving as Parquet files under ``path``."""
    return landing_stream(spark, FEED_RECORD, path, max_files_per_trigger)


# One row per distinct body, known by its digest.
STORED = T.StructType([T.StructField("_digest", T.BinaryType()), T.StructField("first_fetched_at", T.TimestampType()),
                       *[f for f in CASE_REPORT.fields if f.name in CASE_COLUMNS]])


def parsed_bodies(records: DataFrame) -> DataFrame:
    """The well-formed records, parsed, with the digest of their body."""
    return parse_feed_records(records).where("well_formed").select(
        F.unhex(F.sha2("body", 256)).alias("_digest"), F.col("fetched_at").alias("first_fetched_at"), *CASE_COLUMNS)


def first_fetches(rows: DataFrame) -> DataFrame:
    """One row per body, with the earliest time it was fetched."""
    first = F.min(F.struct("first_fetched_at", *CASE_COLUMNS)).alias("_row")
    return rows.groupBy("_digest").agg(first).select("_digest", "_row.*")


def quarantine_stream(stream: DataFrame) -> DataFrame:
    """Malformed records with their page position (stateless)."""
    parsed = parse_feed_records(stream)
    return parsed.where(~F.col("well_formed")).select("page_no", "row_in_page",
                                                      "fetched_at", "body")


def run_feed_ingest(spark: SparkSession, source: str, state: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Merges landed feed pages into the raw case table, repeats dropped, and puts malformed
    records into quarantine."""
    def sink(batch: DataFrame, _: int) -> None:
        merge_into_buckets(batch.sparkSession, f"{state}/raw", parsed_bodies(batch), "_digest", first_fetches, STORED)

    start(feed_stream(spark, source, max_files_per_trigger), sink, f"{state}/_checkpoints/raw",
          mode="append").awaitTermination()
    start(quarantine_stream(feed_stream(spark, source, max_files_per_trigger)), batch_writer(f"{state}/quarantine"),
          f"{state}/_checkpoints/quarantine", mode="append").awaitTermination()


def ingested_feed_table(spark: SparkSession, state: str) -> DataFrame:
    """One row per distinct well-formed body: its earliest fetch time and
    parsed case columns."""
    return read_buckets(spark, f"{state}/raw", STORED).drop("_digest")


# ------------------------------------------------ reference SQL (DuckDB)

STREAM_FEED_INGEST_SQL = f"""WITH parsed AS ({FEED_CASES_SQL.replace("SELECT page_no,", "SELECT body, page_no,")})
SELECT min(fetched_at) AS first_fetched_at, {", ".join(CASE_COLUMNS)}
FROM parsed GROUP BY body, {", ".join(CASE_COLUMNS)}
ORDER BY first_fetched_at, id_de_caso"""
