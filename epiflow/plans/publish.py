"""Publishing: the daily full refresh, the result manifest, result
registration and the all-text trusted export.

A refresh writes everything for one run under its own folder
(``<zone>/refresh/<run id>``): trusted tables, audits and one CSV folder per
analysis.  Analyses read the written trusted tables, so cleaning runs once.
Only when every step has succeeded is the run appended to the publish log
and are the results registered as tables; a failed run leaves the previous
publication in place and nothing partial visible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.text import result_label
from epiflow.operators.columns import fill_missing
from epiflow.plans import analyses, cleaning
from epiflow.plans.cleaning import TRUSTED_TABLES_SQL
from epiflow.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, write_result

# Analyses computed from cases alone, and from cases with indicators.
CASE_ANALYSES = [
    "casos_por_ubicacion", "casos_por_dia", "casos_por_edad", "casos_por_sexo",
    "recuperacion_por_sexo", "tasa_recuperacion_departamento", "mortalidad_municipios",
    "tiempos_promedio", "estadisticas_recuperacion_municipios",
]
JOINED_ANALYSES = ["transmision_vacunacion", "medidas_control", "edad_ocupacion_uci"]

RESULTS_DATABASE = "epiflow_results"
PUBLISH_LOG = "_published"


def compute_analyses(cases: DataFrame, indicators: DataFrame) -> dict[str, DataFrame]:
    """The twelve analyses as lazy DataFrames, by published name."""
    out = {n: getattr(analyses, n)(cases) for n in CASE_ANALYSES}
    out.update({n: getattr(analyses, n)(cases, indicators) for n in JOINED_ANALYSES})
    return out


@dataclass
class RefreshRun:
    run_id: str
    folder: str
    results: dict[str, tuple[list[str], int]]
    audits: list[cleaning.CleaningAudit]

    @property
    def refined(self) -> str:
        return f"{self.folder}/refined"


def register_results(spark: SparkSession, refined: str, schemas: dict[str, object],
                     database: str = RESULTS_DATABASE) -> list[str]:
    """Makes each saved result queryable as ``<database>.<name>``, an
    external CSV table over its folder with the result's schema.

    If one can't be registered, all tables point to their earlier results again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = {f"{database}.{name}": (f"{refined}/{name}", schema) for name, schema in schemas.items()}
    earlier = {t: (_location(spark, t), spark.table(t).schema) for t in tables if spark.catalog.tableExists(t)}
    done = []
    try:
        for table, (path, schema) in tables.items():
            done.append(table)
            _register(spark, table, path, schema)
    except Exception:
        for table in done:
            if table in earlier:
                _register(spark, table, *earlier[table])
            else:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
        raise
    return list(tables)


def _register(spark: SparkSession, table: str, path: str, schema: object) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="csv", schema=schema, multiLine="true", **CSV_READ_OPTIONS)


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def refresh(spark: SparkSession, raw_cases: DataFrame, raw_indicators: DataFrame,
            zone: str, run_id: str, database: str = RESULTS_DATABASE) -> RefreshRun:
    """Full reload: clean both inputs, publish the twelve analyses and
    register them.  Any failure stops the run before it is published."""
    folder = f"{zone.rstrip('/')}/refresh/{run_id}"
    cases_df, read_case_audit = cleaning.audited_clean_cases(raw_cases)
    cases_df.write.mode("overwrite").parquet(f"{folder}/trusted/cases")
    inds_df, read_ind_audit = cleaning.audited_clean_indicators(raw_indicators)
    inds_df.write.mode("overwrite").parquet(f"{folder}/trusted/indicators")
    audits = [read_case_audit(), read_ind_audit()]
    rows = [r for a in audits for r in cleaning.audit_rows(a)]
    (spark.createDataFrame(rows, cleaning.AUDIT_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/audits"))

    cases = spark.read.parquet(f"{folder}/trusted/cases")
    inds = spark.read.parquet(f"{folder}/trusted/indicators")
    results, schemas = {}, {}
    for name, df in compute_analyses(cases, inds).items():
        count = write_result(df, f"{folder}/refined", name)
        results[name] = (df.columns, count)
        schemas[name] = df.schema

    register_results(spark, f"{folder}/refined", schemas, database)
    (spark.createDataFrame([(run_id, folder)], "run_id string, folder string")
     .withColumn("published_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{zone.rstrip('/')}/refresh/{PUBLISH_LOG}"))
    return RefreshRun(run_id, folder, results, audits)


def published_results(spark: SparkSession, run: RefreshRun) -> DataFrame:
    """What a refresh published: one row per analysis with its column names
    and row count."""
    rows = [(name, cols, count) for name, (cols, count) in run.results.items()]
    return spark.createDataFrame(rows, "result string, columns array<string>, row_count bigint")


# ------------------------------------------------------------ manifest

def result_manifest(spark: SparkSession, refined: str,
                    questions: dict[str, str] | None = None) -> DataFrame:
    """Describes every result folder under ``refined``: name, question
    label, header columns and data rows summed over its part files.

    Folders named after a known analysis keep that name; others are named
    after their first part file, up to its first dot.  File listing reads
    only metadata; rows are counted by one distributed CSV scan that skips
    each file's header line, so header-only results count 0.
    """
    questions = analyses.QUESTIONS if questions is None else questions
    root = refined.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
             .load(f"{root}/*").select("path"))
    listed: dict[str, list[str]] = {}
    for row in files.collect():
        folder, file = row["path"].rstrip("/").rsplit("/", 2)[-2:]
        listed.setdefault(folder, []).append(file)

    entries, scans = [], []
    for folder in sorted(listed):
        first = sorted(listed[folder])[0]
        key = folder if folder in questions else first.split(".")[0]
        path = f"{root}/{folder}"
        reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true")
        columns = reader.csv(path).columns
        entries.append((key, folder, first, columns))
        scans.append(reader.schema(", ".join(f"`c{i}` string" for i in range(len(columns))))
                     .csv(path).select(F.lit(folder).alias("folder")))
    meta = spark.createDataFrame(
        entries, "name string, folder string, first_file string, columns array<string>")
    if scans:
        counts = scans[0]
        for s in scans[1:]:
            counts = counts.unionByName(s)
        counts = counts.groupBy("folder").agg(F.count(F.lit(1)).alias("row_count"))
    else:
        counts = spark.createDataFrame([], "folder string, row_count bigint")
    labelled = meta.withColumn(
        "question", result_label(F.col("name"), F.col("first_file"), questions))
    return (labelled.join(counts, "folder", "left")
            .select("name", "question", "columns",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
            .orderBy("name"))


# --------------------------------------------------------------- export

def trusted_cases_text(cases: DataFrame) -> DataFrame:
    """The trusted case table as all-text rows: dates as yyyy-MM-dd,
    numbers in plain decimal and every NULL as ``N/A``."""
    return fill_missing(cases, as_text=True)


def export_trusted_cases_text(cases: DataFrame, path: str) -> DataFrame:
    """Writes the all-text trusted table as one CSV folder with a header
    (replacing older output, written in parallel) and returns the rows."""
    text = trusted_cases_text(cases)
    text.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return text


# ------------------------------------------------ reference SQL (DuckDB)

def _text(column: str, kind: str) -> str:
    if kind == "date":
        return f"coalesce(strftime({column}, '%Y-%m-%d'), 'N/A') AS {column}"
    return f"coalesce(CAST({column} AS VARCHAR), 'N/A') AS {column}"


_KINDS = [(f.name, f.dataType.simpleString()) for f in cleaning.TRUSTED_CASES.fields]

EXPORT_TRUSTED_CASES_TEXT_SQL = (f"WITH {TRUSTED_TABLES_SQL}\nSELECT "
                                 + ",\n       ".join(_text(c, k) for c, k in _KINDS)
                                 + "\nFROM trusted_cases")
