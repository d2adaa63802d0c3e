"""Incremental refresh: process only the records landed since the last run.

State lives under one folder:

* ``cases/``       current-case table in buckets of the case id (one row per case);
* ``refreshes/``   run log: version, landing-time window, counts and merge number;
* ``trusted/v<N>`` and ``refined/v<N>``  trusted tables and results of run N.

A run reads the newest run-log entry, takes the landed records with a later
landing time and merges them into the current-case table, which rewrites only
the buckets of these cases.  It then rebuilds the trusted tables and results
and appends its own run-log entry last.  A run that stops before the log entry
is simply redone: merging the same records again changes nothing, and the
version folders are rewritten, so nothing is doubled or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.plans import cleaning
from epiflow.plans.merge import current_cases, merge_versions, table_versions
from epiflow.plans.publish import compute_analyses
from epiflow.sources.buckets import newest_version
from epiflow.sources.files import write_result

RUN_LOG_SCHEMA = ("version long, landed_after timestamp, landed_until timestamp, "
                  "new_records long, current_cases long, trusted_cases long, merge long")


def _run_log(spark: SparkSession, state: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{state}/refreshes")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def incremental_refresh(spark: SparkSession, raw_cases: DataFrame, raw_indicators: DataFrame,
                        state: str) -> DataFrame:
    """Runs one incremental refresh and returns the run log."""
    state = state.rstrip("/")
    table = f"{state}/cases"
    log = _run_log(spark, state)
    last = None if log is None else log.orderBy(F.desc("version")).first()
    watermark = None if last is None else last["landed_until"]
    version = 1 if last is None else last["version"] + 1

    new = raw_cases
    if watermark is not None:
        # Records may still land with the latest landing time seen; those merged before are skipped.
        merged = current_cases(spark, table, last["merge"]).select("id_de_caso", "ingested_at")
        new = raw_cases.where(F.col("ingested_at") >= watermark).join(
            merged.where(F.col("ingested_at") == watermark), ["id_de_caso", "ingested_at"], "left_anti")
    window = new.agg(F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("until")).first()
    if last is not None and window["n"] == 0:
        known = spark.read.parquet(f"{state}/trusted/v{last['version']:06d}/indicators")
        clean = cleaning.clean_indicators(raw_indicators)
        if clean.exceptAll(known).isEmpty() and known.exceptAll(clean).isEmpty():
            return log.orderBy("version")

    merge_versions(spark, table, table_versions(new))
    current = current_cases(spark, table)

    trusted_path = f"{state}/trusted/v{version:06d}"
    trusted = cleaning.finish_cases(cleaning.trusted_columns(current).distinct())
    trusted.write.mode("overwrite").option("compression", "zstd").parquet(f"{trusted_path}/cases")
    cleaning.clean_indicators(raw_indicators).write.mode("overwrite").parquet(
        f"{trusted_path}/indicators")
    cases = spark.read.parquet(f"{trusted_path}/cases")
    inds = spark.read.parquet(f"{trusted_path}/indicators")
    for name, df in compute_analyses(cases, inds).items():
        write_result(df, f"{state}/refined/v{version:06d}", name)

    entry = spark.createDataFrame(
        [(version, watermark, window["until"] or watermark, window["n"], current.count(),
          cases.count(), newest_version(spark, table))], RUN_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{state}/refreshes")
    return spark.read.parquet(f"{state}/refreshes").orderBy("version")
