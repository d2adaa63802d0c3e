"""Raw to trusted: the cleaning jobs for cases and indicators.

Cases: keep the current version of each case, fix the column set and names,
merge rows that are equal in all twelve raw values, mark missing text with
``N/A`` and type the date columns.  Indicators: the same chain with their own
drop list.  The order matters: repeats are merged on the raw text, so rows
that differ only in a time of day stay apart.

Each step is exposed on its own so audits can stop at any point, and the
publish functions record every audit with ``DataFrame.observe`` during the
single write, instead of running extra count jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from epiflow.functions.dates import parse_date
from epiflow.operators.columns import apply_names, drop_columns, normalize_headers
from epiflow.operators.versions import latest_rows
from epiflow.schemas import (
    CASE_DROP, INDICATOR_DROP, MISSING, RENAMES, TRUSTED_CASES, TRUSTED_INDICATORS,
)

CASE_COLUMNS = [f.name for f in TRUSTED_CASES.fields]
INDICATOR_COLUMNS = [f.name for f in TRUSTED_INDICATORS.fields]
CASE_DATES = ["fecha_reporte", "fecha_inicio_sintomas", "fecha_diagnostico",
              "fecha_recuperacion", "fecha_muerte"]
INDICATOR_DATES = ["fecha_reporte"]


# ---------------------------------------------------------------- cases

def case_columns(raw: DataFrame) -> DataFrame:
    """Current versions with the trusted column set and names, values still
    raw text: the input of repeat removal."""
    return trusted_columns(latest_rows(raw, key="id_de_caso", order="ingested_at"))


def trusted_columns(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Case records with the trusted column set and names, whatever the order of their columns,
    and with the columns ``keep``."""
    df = normalize_headers(records)
    df = drop_columns(df, CASE_DROP + ["ingested_at"])
    df = apply_names(df, RENAMES)
    return df.select(*CASE_COLUMNS, *keep)


def finished_columns(schema_fields, dates: list[str], formats: tuple[str, ...]) -> dict[str, Column]:
    """Final expression per trusted column: dates parsed, missing text
    marked, other values cast to their trusted type."""
    exprs = {}
    for f in schema_fields:
        if f.name in dates:
            exprs[f.name] = parse_date(F.col(f.name), formats)
        elif f.dataType.typeName() == "string":
            exprs[f.name] = F.coalesce(F.col(f.name), F.lit(MISSING))
        else:
            exprs[f.name] = F.col(f.name).cast(f.dataType)
    return exprs


def finish_cases(deduped: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """Marks missing text and types the dates, in one projection."""
    exprs = finished_columns(TRUSTED_CASES.fields, CASE_DATES, formats)
    return deduped.select(*[e.alias(n) for n, e in exprs.items()])


def clean_cases(raw: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """The trusted case table (lazy).

    Two shuffles: one by case id to find current versions, one by all twelve
    values to merge repeats.  Different cases with equal values merge, as
    the case id is not among the twelve.
    """
    return finish_cases(case_columns(raw).distinct(), formats)


def undated_cases(raw: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``clean_cases`` without a usable report date.  Dated records take part only
    as versions of their case, so few whole records are shuffled and sorted."""
    records = trusted_columns(raw.withColumns({"_case": F.col("id_de_caso"), "_landed": F.col("ingested_at")}),
                              keep=["_case", "_landed"])
    undated = parse_date(F.col("fecha_reporte"), formats).isNull()
    latest = latest_rows(records, key="_case", order="_landed", only=undated)
    return finish_cases(latest.select(*CASE_COLUMNS).distinct(), formats)


# ----------------------------------------------------------- indicators

def indicator_columns(raw: DataFrame) -> DataFrame:
    """Indicators with the trusted column set and names, raw values."""
    df = normalize_headers(raw)
    df = drop_columns(df, INDICATOR_DROP)
    df = apply_names(df, RENAMES)
    return df.select(*INDICATOR_COLUMNS)


def finish_indicators(deduped: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    exprs = finished_columns(TRUSTED_INDICATORS.fields, INDICATOR_DATES, formats)
    return deduped.select(*[e.alias(n) for n, e in exprs.items()])


def clean_indicators(raw: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """The trusted indicator table (lazy).  A date recorded twice with
    different values keeps both rows."""
    return finish_indicators(indicator_columns(raw).distinct(), formats)


# --------------------------------------------------------------- audits

def paired_states(deduped: DataFrame, finished_exprs: dict[str, Column]) -> DataFrame:
    """Raw values as ``raw__<c>`` next to finished values ``<c>``."""
    return deduped.select(*[F.col(c).alias(f"raw__{c}") for c in deduped.columns],
                          *[e.alias(n) for n, e in finished_exprs.items()])


@dataclass
class CleaningAudit:
    """What a cleaning run did, filled in by the write."""
    table: str
    rows_before: int = 0
    rows_after: int = 0
    nulls_before: dict[str, int] = field(default_factory=dict)
    nulls_after: dict[str, int] = field(default_factory=dict)
    date_present: dict[str, int] = field(default_factory=dict)
    date_failed: dict[str, int] = field(default_factory=dict)

    @property
    def repeats(self) -> int:
        return self.rows_before - self.rows_after


def _audited(stage: DataFrame, finished_exprs: dict[str, Column], dates: list[str],
             table: str):
    """Attaches observations to a cleaning chain; returns the finished frame
    and a callable that reads the audit once an action has run."""
    before_obs = Observation(f"{table}_before")
    after_obs = Observation(f"{table}_after")
    stage = stage.observe(before_obs, F.count(F.lit(1)).alias("rows"))
    both = paired_states(stage.distinct(), finished_exprs)
    metrics = [F.count(F.lit(1)).alias("rows")]
    for c in finished_exprs:
        metrics.append(F.count_if(F.col(f"raw__{c}").isNull()).alias(f"nb__{c}"))
        metrics.append(F.count_if(F.col(c).isNull()).alias(f"na__{c}"))
    for c in dates:
        metrics.append(F.count_if(F.col(f"raw__{c}").isNotNull()).alias(f"dp__{c}"))
        metrics.append(F.count_if(F.col(f"raw__{c}").isNotNull() & F.col(c).isNull())
                       .alias(f"df__{c}"))
    both = both.observe(after_obs, *metrics)
    finished = both.select(*finished_exprs.keys())

    def read() -> CleaningAudit:
        b, a = before_obs.get, after_obs.get
        return CleaningAudit(
            table=table, rows_before=b["rows"], rows_after=a["rows"],
            nulls_before={c: a[f"nb__{c}"] for c in finished_exprs},
            nulls_after={c: a[f"na__{c}"] for c in finished_exprs},
            date_present={c: a[f"dp__{c}"] for c in dates},
            date_failed={c: a[f"df__{c}"] for c in dates})
    return finished, read


def audited_clean_cases(raw: DataFrame, formats: tuple[str, ...] = ()):
    """``clean_cases`` with its audits observed; returns (frame, read_audit)."""
    exprs = finished_columns(TRUSTED_CASES.fields, CASE_DATES, formats)
    return _audited(case_columns(raw), exprs, CASE_DATES, "cases")


def audited_clean_indicators(raw: DataFrame, formats: tuple[str, ...] = ()):
    """``clean_indicators`` with its audits observed; returns (frame, read_audit)."""
    exprs = finished_columns(TRUSTED_INDICATORS.fields, INDICATOR_DATES, formats)
    return _audited(indicator_columns(raw), exprs, INDICATOR_DATES, "indicators")


def audit_rows(audit: CleaningAudit) -> list[tuple]:
    """The audit as (table, measure, column, value) rows for publishing."""
    rows = [(audit.table, "rows_before", None, audit.rows_before),
            (audit.table, "rows_after", None, audit.rows_after),
            (audit.table, "repeats", None, audit.repeats)]
    for c, v in audit.nulls_before.items():
        rows.append((audit.table, "nulls_before", c, v))
    for c, v in audit.nulls_after.items():
        rows.append((audit.table, "nulls_after", c, v))
    for c, v in audit.date_present.items():
        rows.append((audit.table, "date_present", c, v))
    for c, v in audit.date_failed.items():
        rows.append((audit.table, "date_failed", c, v))
    return rows


AUDIT_SCHEMA = "table_name string, measure string, column_name string, value bigint"


# ------------------------------------------------ reference SQL (DuckDB)
# Plain-SQL statements of the trusted tables, over views named after the raw
# tables.  Tests compare the Spark jobs with them.

def duckdb_parse_date(column: str) -> str:
    """The date rule of :func:`epiflow.functions.dates.parse_date` in DuckDB SQL."""
    return (f"CASE WHEN regexp_matches(trim({column}), "
            f"'^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?$', 's') "
            f"THEN try_cast(regexp_extract(trim({column}), "
            f"'^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) END")


# Common table expressions defining latest_cases, case_rows, trusted_cases,
# indicator_rows and trusted_indicators; prefix a query with "WITH" and them.
TRUSTED_TABLES_SQL = f"""
latest_cases AS (
  SELECT * FROM case_reports
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY id_de_caso)
),
case_rows AS (
  SELECT DISTINCT fecha_reporte_web AS fecha_reporte, departamento AS departamento_id,
         departamento_nom AS departamento_nombre, ciudad_municipio AS municipio_id,
         ciudad_municipio_nom AS municipio_nombre, edad, sexo, recuperado,
         fecha_inicio_sintomas, fecha_diagnostico, fecha_recuperado AS fecha_recuperacion,
         fecha_muerte
  FROM latest_cases
),
trusted_cases AS (
  SELECT {duckdb_parse_date('fecha_reporte')} AS fecha_reporte,
         departamento_id,
         coalesce(departamento_nombre, 'N/A') AS departamento_nombre,
         municipio_id,
         coalesce(municipio_nombre, 'N/A') AS municipio_nombre,
         edad,
         coalesce(sexo, 'N/A') AS sexo,
         coalesce(recuperado, 'N/A') AS recuperado,
         {duckdb_parse_date('fecha_inicio_sintomas')} AS fecha_inicio_sintomas,
         {duckdb_parse_date('fecha_diagnostico')} AS fecha_diagnostico,
         {duckdb_parse_date('fecha_recuperacion')} AS fecha_recuperacion,
         {duckdb_parse_date('fecha_muerte')} AS fecha_muerte
  FROM case_rows
),
indicator_rows AS (
  SELECT DISTINCT fecha AS fecha_reporte, pruebas_realizadas, personas_vacunadas,
         ocupacion_uci, tasa_transmision, medidas_control
  FROM indicators
),
trusted_indicators AS (
  SELECT {duckdb_parse_date('fecha_reporte')} AS fecha_reporte,
         pruebas_realizadas, personas_vacunadas, ocupacion_uci, tasa_transmision,
         coalesce(medidas_control, 'N/A') AS medidas_control
  FROM indicator_rows
),
joined_cases AS (
  SELECT * FROM trusted_cases JOIN trusted_indicators USING (fecha_reporte)
)"""

CLEAN_CASES_SQL = f"WITH {TRUSTED_TABLES_SQL} SELECT * FROM trusted_cases"

CLEAN_INDICATORS_SQL = f"WITH {TRUSTED_TABLES_SQL} SELECT * FROM trusted_indicators"
