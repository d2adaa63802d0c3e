"""Data-quality reports over the raw and trusted tables.

Audits of the cleaning steps (repeats, missing values, unparseable dates),
schema and row-count summaries, and checks that expose suspicious records:
implausible values, outcome/death-date disagreements, spelling variants and
namesake places.  Every report is one or two aggregates; none brings rows
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.dates import parse_date
from epiflow.functions.text import name_key
from epiflow.operators.aggregates import duplicate_audit, null_audit_paired
from epiflow.operators.ordering import preview, top_k
from epiflow.operators.versions import current_versions
from epiflow.plans import cleaning
from epiflow.plans.analyses import casos_por_ubicacion
from epiflow.plans.cleaning import TRUSTED_TABLES_SQL
from epiflow.schemas import TRUSTED_CASES, TRUSTED_INDICATORS


# ------------------------------------------------------------- audits

def duplicate_audit_cases(raw_cases: DataFrame) -> DataFrame:
    """Current-version case rows before and after merging repeats."""
    return duplicate_audit(cleaning.case_columns(raw_cases))


def duplicate_audit_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Indicator rows before and after merging exact repeats."""
    return duplicate_audit(cleaning.indicator_columns(raw_indicators))


def _null_audit(deduped: DataFrame, finished_exprs: dict) -> DataFrame:
    pairs = [(c, F.col(c), e) for c, e in finished_exprs.items()]
    return null_audit_paired(deduped, pairs)


def null_audit_cases(raw_cases: DataFrame) -> DataFrame:
    """NULLs per trusted case column after repeat removal, before and after
    filling text and parsing dates (unparseable dates count as NULL)."""
    deduped = cleaning.case_columns(raw_cases).distinct()
    exprs = cleaning.finished_columns(TRUSTED_CASES.fields, cleaning.CASE_DATES, ())
    return _null_audit(deduped, exprs)


def null_audit_indicators(raw_indicators: DataFrame) -> DataFrame:
    """NULLs per trusted indicator column before and after cleaning."""
    deduped = cleaning.indicator_columns(raw_indicators).distinct()
    exprs = cleaning.finished_columns(TRUSTED_INDICATORS.fields, cleaning.INDICATOR_DATES, ())
    return _null_audit(deduped, exprs)


def _parse_counts(deduped: DataFrame, table: str, dates: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(dates):
        raw = F.col(c)
        aggs.append(F.count_if(raw.isNotNull()).alias(f"p{i}"))
        aggs.append(F.count_if(raw.isNotNull() & parse_date(raw).isNull()).alias(f"f{i}"))
    wide = deduped.agg(*aggs)
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"p{i}").cast("long").alias("present"),
                        F.col(f"f{i}").cast("long").alias("failed"))
               for i, c in enumerate(dates)]
    return wide.select(F.inline(F.array(*entries)))


def date_parse_failures(raw_cases: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Present and unparseable date texts per table and date column, just
    before date parsing."""
    cases = _parse_counts(cleaning.case_columns(raw_cases).distinct(), "cases",
                          cleaning.CASE_DATES)
    inds = _parse_counts(cleaning.indicator_columns(raw_indicators).distinct(), "indicators",
                         cleaning.INDICATOR_DATES)
    return cases.unionByName(inds)


# ------------------------------------------------------ table summaries

def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of each table with 1-based position and Spark SQL type name.
    Reads only the schemas."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def trusted_row_counts(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Rows of the trusted cases, the trusted indicators and their join.

    Both sides are counted per date first; the join size is the sum over
    dates of the product of the two counts (NULL dates never match).
    """
    t = cases.groupBy("fecha_reporte").agg(F.count(F.lit(1)).alias("tn"))
    i = indicators.groupBy("fecha_reporte").agg(F.count(F.lit(1)).alias("inn"))
    both = t.join(i, "fecha_reporte", "full_outer")
    return both.agg(
        F.coalesce(F.sum("tn"), F.lit(0)).cast("long").alias("cases"),
        F.coalesce(F.sum("inn"), F.lit(0)).cast("long").alias("indicators"),
        F.coalesce(F.sum(F.col("tn") * F.col("inn")), F.lit(0)).cast("long").alias("joined"))


def top_places_by_cases(cases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (department, municipality) name pairs with most cases."""
    counts = casos_por_ubicacion(cases)
    order = [F.desc("count"), F.asc_nulls_first("departamento_nombre"),
             F.asc_nulls_first("municipio_nombre")]
    return top_k(counts, order, k, rank_name="rank").withColumn("rank", F.col("rank").cast("int"))


def preview_trusted_cases(cases: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` trusted case rows, for inspection."""
    return preview(cases, n)


def missing_report_date_cases(cases: DataFrame) -> DataFrame:
    """Trusted cases without a usable report date."""
    return cases.where(F.col("fecha_reporte").isNull())


def unmatched_case_dates(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Report dates with cases but no indicator row, and their case counts."""
    dates = (cases.where(F.col("fecha_reporte").isNotNull())
             .groupBy("fecha_reporte").agg(F.count(F.lit(1)).alias("cases")))
    known = indicators.select("fecha_reporte").where(F.col("fecha_reporte").isNotNull())
    return dates.join(known, "fecha_reporte", "left_anti").orderBy("fecha_reporte")


# ------------------------------------------------------- record checks

# Plausibility rules: name and failing condition over trusted columns.
PLAUSIBILITY_RULES = [
    ("onset_after_diagnosis", "fecha_inicio_sintomas > fecha_diagnostico"),
    ("recovery_before_diagnosis", "fecha_recuperacion < fecha_diagnostico"),
    ("death_before_diagnosis", "fecha_muerte < fecha_diagnostico"),
    ("report_before_diagnosis", "fecha_reporte < fecha_diagnostico"),
    ("age_over_110", "edad > 110"),
]


def implausible_case_values(cases: DataFrame) -> DataFrame:
    """Rows failing each plausibility rule (comparisons with a NULL side
    do not fail); always one row per rule."""
    wide = cases.agg(*[F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(f"r{i}")
                       for i, (_, cond) in enumerate(PLAUSIBILITY_RULES)])
    entries = [F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("long").alias("failing"))
               for i, (name, _) in enumerate(PLAUSIBILITY_RULES)]
    return wide.select(F.inline(F.array(*entries)))


def death_outcome_mismatch(cases: DataFrame) -> DataFrame:
    """Cases per (outcome text, has a death date)."""
    return (cases.groupBy("recuperado",
                          F.col("fecha_muerte").isNotNull().alias("has_death_date"))
            .agg(F.count(F.lit(1)).alias("cases"))
            .orderBy("recuperado", "has_death_date"))


def current_places(raw_cases: DataFrame) -> DataFrame:
    """Current version of each case, reduced to its place columns."""
    return current_versions(raw_cases.select("id_de_caso", "ingested_at", "departamento",
                                             "ciudad_municipio", "ciudad_municipio_nom"))


def place_name_variants(raw_cases: DataFrame) -> DataFrame:
    """Municipality codes whose current records spell the name in more than
    one way (exact text), with the spellings and the code's row count.

    Rows are first reduced to distinct (code, spelling) pairs, so the list of
    spellings per code is bounded by the spellings, not by the rows.
    """
    pairs = (current_places(raw_cases).where(F.col("ciudad_municipio").isNotNull())
             .groupBy("ciudad_municipio", "ciudad_municipio_nom")
             .agg(F.count(F.lit(1)).alias("_n")))
    per_code = pairs.groupBy("ciudad_municipio").agg(
        F.array_sort(F.collect_list("ciudad_municipio_nom")).alias("spellings"),
        F.sum("_n").cast("long").alias("rows"))
    return per_code.where(F.size("spellings") >= 2).orderBy("ciudad_municipio")


def namesake_municipalities(raw_cases: DataFrame) -> DataFrame:
    """Normalized municipality names used by two or more codes.

    The key ignores case, accents and outer spaces.  Normalization runs on
    distinct (code, name) pairs only.
    """
    pairs = (current_places(raw_cases)
             .where(F.col("ciudad_municipio").isNotNull()
                    & F.col("ciudad_municipio_nom").isNotNull())
             .select("ciudad_municipio", "ciudad_municipio_nom").distinct())
    keyed = pairs.select(name_key(F.col("ciudad_municipio_nom")).alias("name_key"),
                         "ciudad_municipio").distinct()
    return (keyed.groupBy("name_key")
            .agg(F.array_sort(F.collect_list("ciudad_municipio")).alias("codes"))
            .where(F.size("codes") >= 2).orderBy("name_key"))


# ------------------------------------------------ reference SQL (DuckDB)

DUPLICATE_AUDIT_CASES_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT (SELECT count(*) FROM latest_cases) AS rows_before,
       (SELECT count(*) FROM case_rows) AS rows_after,
       (SELECT count(*) FROM latest_cases) - (SELECT count(*) FROM case_rows) AS repeats"""

DUPLICATE_AUDIT_INDICATORS_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT (SELECT count(*) FROM indicators) AS rows_before,
       (SELECT count(*) FROM indicator_rows) AS rows_after,
       (SELECT count(*) FROM indicators) - (SELECT count(*) FROM indicator_rows) AS repeats"""

TRUSTED_ROW_COUNTS_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT (SELECT count(*) FROM trusted_cases) AS cases,
       (SELECT count(*) FROM trusted_indicators) AS indicators,
       (SELECT count(*) FROM joined_cases) AS joined"""

TOP_PLACES_BY_CASES_SQL = f"""WITH {TRUSTED_TABLES_SQL},
counts AS (SELECT departamento_nombre, municipio_nombre, count(*) AS count
           FROM trusted_cases GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, departamento_nombre NULLS FIRST,
                                        municipio_nombre NULLS FIRST) AS INTEGER) AS rank,
       departamento_nombre, municipio_nombre, count
FROM counts ORDER BY rank LIMIT 20"""

MISSING_REPORT_DATE_CASES_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT * FROM trusted_cases WHERE fecha_reporte IS NULL"""

UNMATCHED_CASE_DATES_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT fecha_reporte, count(*) AS cases FROM trusted_cases
WHERE fecha_reporte IS NOT NULL
  AND fecha_reporte NOT IN (SELECT fecha_reporte FROM trusted_indicators
                            WHERE fecha_reporte IS NOT NULL)
GROUP BY ALL ORDER BY fecha_reporte"""

IMPLAUSIBLE_CASE_VALUES_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT 'onset_after_diagnosis' AS rule,
       count(*) FILTER (WHERE fecha_inicio_sintomas > fecha_diagnostico) AS failing
FROM trusted_cases
UNION ALL SELECT 'recovery_before_diagnosis',
       count(*) FILTER (WHERE fecha_recuperacion < fecha_diagnostico) FROM trusted_cases
UNION ALL SELECT 'death_before_diagnosis',
       count(*) FILTER (WHERE fecha_muerte < fecha_diagnostico) FROM trusted_cases
UNION ALL SELECT 'report_before_diagnosis',
       count(*) FILTER (WHERE fecha_reporte < fecha_diagnostico) FROM trusted_cases
UNION ALL SELECT 'age_over_110', count(*) FILTER (WHERE edad > 110) FROM trusted_cases"""

DEATH_OUTCOME_MISMATCH_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT recuperado, fecha_muerte IS NOT NULL AS has_death_date, count(*) AS cases
FROM trusted_cases GROUP BY ALL ORDER BY recuperado NULLS FIRST, has_death_date NULLS FIRST"""

PLACE_NAME_VARIANTS_SQL = """WITH current_cases AS (
  SELECT DISTINCT * FROM case_reports
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY id_de_caso)
)
SELECT ciudad_municipio,
       list_sort(list(DISTINCT ciudad_municipio_nom)
                 FILTER (WHERE ciudad_municipio_nom IS NOT NULL)) AS spellings,
       count(*) AS rows
FROM current_cases WHERE ciudad_municipio IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT ciudad_municipio_nom) >= 2
ORDER BY ciudad_municipio"""


def _count_nulls(raw: str, trusted: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM {raw} WHERE {c} IS NULL) AS nulls_before, "
        f"(SELECT count(*) FROM {trusted} WHERE {c} IS NULL) AS nulls_after" for c in columns)


NULL_AUDIT_CASES_SQL = f"WITH {TRUSTED_TABLES_SQL} {_count_nulls('case_rows', 'trusted_cases', TRUSTED_CASES.fieldNames())}"

NULL_AUDIT_INDICATORS_SQL = (f"WITH {TRUSTED_TABLES_SQL} "
                             f"{_count_nulls('indicator_rows', 'trusted_indicators', TRUSTED_INDICATORS.fieldNames())}")

DATE_PARSE_FAILURES_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT 'cases' AS table_name, column_name, (SELECT count(*) FROM case_rows) - nulls_before AS present,
       nulls_after - nulls_before AS failed
FROM ({_count_nulls('case_rows', 'trusted_cases', cleaning.CASE_DATES)})
UNION ALL
SELECT 'indicators', column_name, (SELECT count(*) FROM indicator_rows) - nulls_before, nulls_after - nulls_before
FROM ({_count_nulls('indicator_rows', 'trusted_indicators', cleaning.INDICATOR_DATES)})"""

NAMESAKE_MUNICIPALITIES_SQL = """WITH latest AS (
  SELECT * FROM case_reports QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY id_de_caso)
)
SELECT strip_accents(upper(trim(ciudad_municipio_nom))) AS name_key, list_sort(list(DISTINCT ciudad_municipio)) AS codes
FROM latest WHERE ciudad_municipio IS NOT NULL AND ciudad_municipio_nom IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT ciudad_municipio) > 1 ORDER BY name_key"""
