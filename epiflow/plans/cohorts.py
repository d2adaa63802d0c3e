"""Cohort reports: rates by age band, department and municipality code,
case version histories and samples of current cases.

Reports on *current cases* take one row per case id (its latest landed
version) straight from the landed records, keeping columns the trusted
table drops, such as the age unit and the patient's location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.dates import days_between, month_start, parse_date
from epiflow.functions.numeric import age_band, age_in_years, percentage
from epiflow.operators.aggregates import discrete_stats_by, rate_by
from epiflow.operators.versions import current_versions
from epiflow.plans.analyses import is_recovered
from epiflow.plans.cleaning import TRUSTED_TABLES_SQL, duckdb_parse_date


def current_cases(raw_cases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per case id: its latest landed version (optionally only some
    columns, pruned before the shuffle)."""
    if columns is not None:
        keep = ["id_de_caso", "ingested_at"] + [c for c in columns
                                                if c not in ("id_de_caso", "ingested_at")]
        raw_cases = raw_cases.select(*keep)
    return current_versions(raw_cases)


def _with_band(df: DataFrame) -> DataFrame:
    return df.withColumn("age_band", age_band(age_in_years("edad", "unidad_medida")))


def case_fatality_by_age_band(raw_cases: DataFrame) -> DataFrame:
    """Current cases, deaths (a parseable death date) and fatality
    percentage per ten-year age band (NULL band included)."""
    c = _with_band(current_cases(raw_cases, ["edad", "unidad_medida", "fecha_muerte"]))
    return (rate_by(c, ["age_band"], parse_date(F.col("fecha_muerte")).isNotNull(),
                    ("deaths", "cases", "fatality_pct"))
            .select("age_band", "cases", "deaths", "fatality_pct").orderBy("age_band"))


def hospitalization_share_by_age_band(raw_cases: DataFrame) -> DataFrame:
    """Share of current cases in hospital and in intensive care per band."""
    c = _with_band(current_cases(raw_cases, ["edad", "unidad_medida", "ubicacion"]))
    return (c.groupBy("age_band")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.count_if(F.col("ubicacion") == "Hospital").alias("hospital"),
                 F.count_if(F.col("ubicacion") == "Hospital UCI").alias("icu"))
            .withColumn("hospital_pct", percentage(F.col("hospital"), F.col("cases")))
            .withColumn("icu_pct", percentage(F.col("icu"), F.col("cases")))
            .orderBy("age_band"))


def recovery_time_by_age_band(raw_cases: DataFrame) -> DataFrame:
    """Current cases, and the mean and exact lower median of days from symptom onset to recovery,
    per ten-year age band."""
    c = _with_band(current_cases(raw_cases, ["edad", "unidad_medida", "fecha_inicio_sintomas", "fecha_recuperado"]))
    days = days_between(parse_date(F.col("fecha_inicio_sintomas")), parse_date(F.col("fecha_recuperado")))
    stats = discrete_stats_by(c, ["age_band"], days, count_name="timed_cases", mean_name="mean_days",
                              median_name="median_days", rows_name="cases")
    return stats.select("age_band", "cases", "timed_cases", "mean_days", "median_days").orderBy("age_band")


def department_incidence_per_100k(raw_cases: DataFrame, population: DataFrame) -> DataFrame:
    """Cases per 100,000 inhabitants of each department and month.  Months without cases are
    included for departments with known inhabitants."""
    month = month_start(parse_date(F.col("fecha_reporte_web")))
    cases = (current_cases(raw_cases, ["departamento", "fecha_reporte_web"])
             .groupBy(F.col("departamento").cast("long").alias("departamento_id"), month.alias("month_start"))
             .agg(F.count("*").alias("cases")).where("month_start IS NOT NULL"))
    months = cases.agg(F.expr("sequence(min(month_start), max(month_start), interval 1 month)"))
    department = F.col("departamento").cast("long").alias("departamento_id")
    quiet = (population.select(department).distinct().withColumn("months", months.scalar())
             .select("departamento_id", F.explode("months").alias("month_start"), F.lit(0).cast("long").alias("cases")))
    inhabitants = population.groupBy(department, F.col("anio").alias("year")).agg(F.sum("poblacion").alias("population"))
    return (cases.unionByName(quiet).groupBy("departamento_id", "month_start").agg(F.sum("cases").alias("cases"))
            .withColumn("year", F.year("month_start")).join(inhabitants, ["departamento_id", "year"], "left")
            .select("departamento_id", "month_start", "cases", "population",
                    F.try_divide(F.col("cases") * 100_000.0, "population").alias("cases_per_100k"))
            .orderBy("departamento_id", "month_start"))


def recovery_rate_by_department(cases: DataFrame) -> DataFrame:
    """Recovered over all trusted cases per department code."""
    return (rate_by(cases, ["departamento_id"], is_recovered(),
                    ("recovered", "total", "recovery_pct")).orderBy("departamento_id"))


def mortality_by_municipality_code(cases: DataFrame) -> DataFrame:
    """Deaths over cases per municipality code; namesakes stay apart."""
    return (rate_by(cases, ["municipio_id"], F.col("fecha_muerte").isNotNull(),
                    ("deaths", "cases", "mortality_pct")).orderBy("municipio_id"))


def case_version_history(raw_cases: DataFrame) -> DataFrame:
    """Per case id: distinct landed versions, first and last landing times
    and the outcome text of the first and last version.

    Records equal in id and landing time are copies, so distinct
    (id, landing time, outcome) rows are the distinct versions.
    """
    versions = raw_cases.select("id_de_caso", "ingested_at", "recuperado").distinct()
    return versions.groupBy("id_de_caso").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_landed"),
        F.max("ingested_at").alias("last_landed"),
        F.min_by("recuperado", "ingested_at").alias("first_outcome"),
        F.max_by("recuperado", "ingested_at").alias("last_outcome"))


def outcome_transitions(raw_cases: DataFrame) -> DataFrame:
    """Cases per (first outcome, latest outcome) among ids landed more than
    once."""
    history = case_version_history(raw_cases).where(F.col("versions") >= 2)
    return (history.groupBy(F.col("first_outcome").alias("from_outcome"),
                            F.col("last_outcome").alias("to_outcome"))
            .agg(F.count(F.lit(1)).alias("cases"))
            .orderBy("from_outcome", "to_outcome"))


def uniform_by_key(key, seed: int):
    """A deterministic pseudo-random number in [0, 1) per key value and seed;
    it does not depend on partitioning, so a rerun draws the same rows."""
    h = F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def stratified_case_sample(raw_cases: DataFrame, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """Current cases each kept independently with probability ``fraction``.

    Independent draws per case give every department (NULL included) a
    binomial sample of its own cases, with no per-department state.
    """
    c = current_cases(raw_cases)
    return c.where(uniform_by_key("id_de_caso", seed) < F.lit(fraction))


# ------------------------------------------------ reference SQL (DuckDB)

CURRENT_CASES_SQL = """current_cases AS (
  SELECT DISTINCT * FROM case_reports
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY id_de_caso)
), banded AS (
  SELECT *, CAST(floor(CASE unidad_medida WHEN 1 THEN edad::DOUBLE
                                          WHEN 2 THEN edad / 12.0
                                          WHEN 3 THEN edad / 365.0 END / 10) * 10 AS INTEGER)
              AS age_band
  FROM current_cases
)"""

CASE_FATALITY_BY_AGE_BAND_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT age_band, count(*) AS cases,
       count(*) FILTER (WHERE {duckdb_parse_date('fecha_muerte')} IS NOT NULL) AS deaths,
       (count(*) FILTER (WHERE {duckdb_parse_date('fecha_muerte')} IS NOT NULL))::DOUBLE
         / count(*) * 100 AS fatality_pct
FROM banded GROUP BY ALL ORDER BY age_band NULLS FIRST"""

HOSPITALIZATION_SHARE_BY_AGE_BAND_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT age_band, count(*) AS cases,
       count(*) FILTER (WHERE ubicacion = 'Hospital') AS hospital,
       count(*) FILTER (WHERE ubicacion = 'Hospital UCI') AS icu,
       (count(*) FILTER (WHERE ubicacion = 'Hospital'))::DOUBLE / count(*) * 100 AS hospital_pct,
       (count(*) FILTER (WHERE ubicacion = 'Hospital UCI'))::DOUBLE / count(*) * 100 AS icu_pct
FROM banded GROUP BY ALL ORDER BY age_band NULLS FIRST"""

RECOVERY_RATE_BY_DEPARTMENT_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT departamento_id, count(*) FILTER (WHERE recuperado = 'Recuperado') AS recovered,
       count(*) AS total,
       (count(*) FILTER (WHERE recuperado = 'Recuperado'))::DOUBLE / count(*) * 100
         AS recovery_pct
FROM trusted_cases GROUP BY ALL ORDER BY departamento_id NULLS FIRST"""

MORTALITY_BY_MUNICIPALITY_CODE_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT municipio_id, count(*) FILTER (WHERE fecha_muerte IS NOT NULL) AS deaths,
       count(*) AS cases,
       (count(*) FILTER (WHERE fecha_muerte IS NOT NULL))::DOUBLE / count(*) * 100
         AS mortality_pct
FROM trusted_cases GROUP BY ALL ORDER BY municipio_id NULLS FIRST"""

CASE_VERSION_HISTORY_SQL = """WITH v AS (SELECT DISTINCT * FROM case_reports)
SELECT id_de_caso, count(*) AS versions, min(ingested_at) AS first_landed,
       max(ingested_at) AS last_landed,
       arg_min_null(recuperado, ingested_at) AS first_outcome,
       arg_max_null(recuperado, ingested_at) AS last_outcome
FROM v GROUP BY ALL ORDER BY id_de_caso"""

OUTCOME_TRANSITIONS_SQL = """WITH v AS (SELECT DISTINCT * FROM case_reports),
h AS (SELECT id_de_caso, count(*) AS versions,
             arg_min_null(recuperado, ingested_at) AS from_outcome,
             arg_max_null(recuperado, ingested_at) AS to_outcome
      FROM v GROUP BY ALL)
SELECT from_outcome, to_outcome, count(*) AS cases FROM h WHERE versions >= 2
GROUP BY ALL ORDER BY from_outcome NULLS FIRST, to_outcome NULLS FIRST"""

RECOVERY_TIME_BY_AGE_BAND_SQL = f"""WITH {CURRENT_CASES_SQL}, timed AS (
  SELECT age_band, {duckdb_parse_date('fecha_recuperado')} - {duckdb_parse_date('fecha_inicio_sintomas')} AS d FROM banded
)
SELECT age_band, count(*) AS cases, count(d) AS timed_cases, avg(d) AS mean_days,
       CAST(quantile_disc(d, 0.5) AS INTEGER) AS median_days
FROM timed GROUP BY ALL ORDER BY age_band NULLS FIRST"""

DEPARTMENT_INCIDENCE_PER_100K_SQL = f"""WITH {CURRENT_CASES_SQL}, dated AS (
  SELECT departamento AS d, CAST(date_trunc('month', {duckdb_parse_date('fecha_reporte_web')}) AS DATE) AS m FROM current_cases
),
keys AS (
  SELECT DISTINCT d, m FROM dated WHERE m IS NOT NULL
  UNION
  SELECT DISTINCT departamento, CAST(unnest(generate_series(
    (SELECT min(m) FROM dated), (SELECT max(m) FROM dated), INTERVAL 1 MONTH)) AS DATE) FROM population
),
counted AS (
  SELECT k.d, k.m, (SELECT count(*) FROM dated c WHERE c.d IS NOT DISTINCT FROM k.d AND c.m = k.m) AS cases,
         (SELECT sum(poblacion) FROM population p WHERE p.departamento = k.d AND p.anio = year(k.m))::BIGINT AS population
  FROM keys k
)
SELECT d AS departamento_id, m AS month_start, cases, population, cases / population * 100000 AS cases_per_100k
FROM counted ORDER BY d NULLS FIRST, m"""
