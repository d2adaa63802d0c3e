"""Structured Streaming jobs over landed case records.

Each job reads a landing folder as a stream, keeps its progress and state
in a checkpoint folder, and writes every micro-batch idempotently: a batch
is written under its batch id, so a restart that replays a batch replaces
its own output instead of adding to it.  Results are read back with the
``*_table`` functions, which fold the batch outputs into the current answer.

State lives in Spark's state store (RocksDB when configured), keyed by case
id, record or date, so it is spread over the executors; no key gathers the
whole stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiflow.functions.dates import landed_within_days, parse_date, week_start
from epiflow.plans.cleaning import duckdb_parse_date
from epiflow.plans.merge import current_cases, merge_versions, table_versions
from epiflow.schemas import CASE_REPORT


def landing_stream(spark: SparkSession, schema, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path``, a folder or a pattern, at most
    ``max_files_per_trigger`` per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def case_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed case records arriving as Parquet files under ``path``."""
    return landing_stream(spark, CASE_REPORT, path, max_files_per_trigger)


_source = case_stream


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each batch overwrites its own ``batch=<id>`` folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id:09d}")
    return write


def latest_batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete-mode results: each batch holds the
    whole (small) result and overwrites its own folder; readers take the
    newest batch."""
    return batch_writer(out)


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          mode: str = "update", name: str | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Starts a checkpointed foreachBatch query; ``available_now`` processes
    what has landed and stops, as a scheduled incremental run."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def newest_batch(spark: SparkSession, out: str) -> DataFrame:
    """Rows of the newest batch of a complete-mode result."""
    df = spark.read.parquet(out)
    newest = df.agg(F.max("batch").alias("batch"))
    return df.join(newest, "batch", "left_semi").drop("batch")


# --------------------------------------------------- landed cases per day

def landed_records(stream: DataFrame) -> DataFrame:
    """Distinct landed records with their report date (state: one key per
    distinct record; equal case id and landing time mean a copy)."""
    return (stream.select("id_de_caso", "ingested_at",
                          parse_date(F.col("fecha_reporte_web")).alias("report_date"))
            .dropDuplicates(["id_de_caso", "ingested_at"]))


def records_per_day(stream: DataFrame) -> DataFrame:
    """Running count of distinct landed records per report date."""
    return landed_records(stream).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("records"))


def cases_per_day(stream: DataFrame) -> DataFrame:
    """Running count of distinct case ids per report date."""
    return (stream.select("id_de_caso",
                          parse_date(F.col("fecha_reporte_web")).alias("report_date"))
            .dropDuplicates(["report_date", "id_de_caso"])
            .groupBy("report_date").agg(F.count(F.lit(1)).alias("cases")))


def run_landed_cases_per_day(spark: SparkSession, source: str, state: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Maintains records and cases per report date from a landing folder.
    Both counts are small (one row per date), so each batch rewrites them
    whole (complete mode)."""
    for name, builder in (("records", records_per_day), ("cases", cases_per_day)):
        q = start(builder(_source(spark, source, max_files_per_trigger)),
                  latest_batch_writer(f"{state}/{name}"), f"{state}/_checkpoints/{name}",
                  mode="complete")
        q.awaitTermination()


def landed_cases_per_day_table(spark: SparkSession, state: str) -> DataFrame:
    """The current per-date counts maintained by ``run_landed_cases_per_day``."""
    records = newest_batch(spark, f"{state}/records")
    cases = newest_batch(spark, f"{state}/cases")
    joined = records.join(cases, records["report_date"].eqNullSafe(cases["report_date"]),
                          "full_outer")
    return joined.select(F.coalesce(records["report_date"], cases["report_date"])
                         .alias("report_date"),
                         F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                         F.coalesce("cases", F.lit(0)).cast("long").alias("cases")) \
                 .orderBy("report_date")


# ------------------------------------------- deaths with a lateness cutoff

def on_time_deaths(stream: DataFrame, max_days: int = 30) -> DataFrame:
    """Distinct case ids with a death date per (department, report week),
    among records landed at most ``max_days`` after their report date."""
    s = stream.select("departamento", "id_de_caso", "ingested_at",
                      parse_date(F.col("fecha_reporte_web")).alias("report_date"),
                      parse_date(F.col("fecha_muerte")).isNotNull().alias("died"))
    on_time = s.where(F.col("report_date").isNotNull()
                      & landed_within_days("ingested_at", "report_date", max_days))
    return (on_time.where("died")
            .select("departamento", week_start("report_date").alias("week_start"), "id_de_caso")
            .dropDuplicates(["departamento", "week_start", "id_de_caso"])
            .groupBy("departamento", "week_start").agg(F.count(F.lit(1)).alias("deaths")))


def late_records(stream: DataFrame, max_days: int = 30) -> DataFrame:
    """Running count of records dropped as late or without a report date."""
    s = stream.select("ingested_at", parse_date(F.col("fecha_reporte_web")).alias("report_date"))
    late = s.where(F.col("report_date").isNull()
                   | ~landed_within_days("ingested_at", "report_date", max_days))
    return late.groupBy().agg(F.count(F.lit(1)).alias("dropped"))


def run_deaths_with_late_cutoff(spark: SparkSession, source: str, state: str,
                                max_days: int = 30,
                                max_files_per_trigger: int | None = None) -> None:
    """Maintains on-time deaths per department and week, and the count of
    dropped late records."""
    deaths = start(on_time_deaths(_source(spark, source, max_files_per_trigger), max_days),
                   latest_batch_writer(f"{state}/deaths"), f"{state}/_checkpoints/deaths",
                   mode="complete")
    deaths.awaitTermination()
    dropped = start(late_records(_source(spark, source, max_files_per_trigger), max_days),
                    latest_batch_writer(f"{state}/dropped"), f"{state}/_checkpoints/dropped",
                    mode="complete")
    dropped.awaitTermination()


def deaths_table(spark: SparkSession, state: str) -> DataFrame:
    return newest_batch(spark, f"{state}/deaths").orderBy("departamento", "week_start")


def dropped_late_count(spark: SparkSession, state: str) -> DataFrame:
    return newest_batch(spark, f"{state}/dropped")


# ---------------------------------------------------- current case status

def run_current_case_status(spark: SparkSession, source: str, state: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Merges landed records, batch by batch, into the current-case table.  The table itself
    tells which version of a case is newer, so the stream keeps no state but its progress, and
    a batch that runs again changes nothing."""
    def sink(batch: DataFrame, _: int) -> None:
        merge_versions(batch.sparkSession, f"{state}/current", table_versions(batch))

    start(case_stream(spark, source, max_files_per_trigger), sink, f"{state}/_checkpoints/merged",
          mode="append").awaitTermination()


def current_case_table(spark: SparkSession, state: str) -> DataFrame:
    """The current version of every case, one stored row each."""
    return current_cases(spark, f"{state}/current")


# ------------------------------------------------ reference SQL (DuckDB)

STREAM_LANDED_CASES_PER_DAY_SQL = f"""WITH d AS (
  SELECT id_de_caso, ingested_at, {duckdb_parse_date('fecha_reporte_web')} AS report_date
  FROM case_reports
)
SELECT report_date, count(DISTINCT (id_de_caso, ingested_at)) AS records,
       count(DISTINCT id_de_caso) AS cases
FROM d GROUP BY ALL ORDER BY report_date NULLS FIRST"""

STREAM_DEATHS_WITH_LATE_CUTOFF_SQL = f"""WITH d AS (
  SELECT departamento, id_de_caso, ingested_at,
         {duckdb_parse_date('fecha_reporte_web')} AS report_date,
         {duckdb_parse_date('fecha_muerte')} AS death
  FROM case_reports
)
SELECT departamento, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       count(DISTINCT id_de_caso) AS deaths
FROM d
WHERE report_date IS NOT NULL AND death IS NOT NULL
  AND ingested_at <= (CAST(report_date AS TIMESTAMP) + INTERVAL 30 DAY) AT TIME ZONE 'UTC'
GROUP BY ALL ORDER BY departamento NULLS FIRST, week_start"""

STREAM_CURRENT_CASE_STATUS_SQL = """SELECT DISTINCT * FROM case_reports
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY id_de_caso)
ORDER BY id_de_caso"""
