"""Reports over the daily indicator table.

The indicator table holds a few rows per calendar day and does not grow
with the case volume, so window functions over its days run on a bounded
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.dates import parse_date, week_start
from epiflow.functions.numeric import percentage
from epiflow.operators.aggregates import pearson
from epiflow.plans.analyses import EDAD_OCUPACION_UCI_SQL, edad_ocupacion_uci
from epiflow.plans.cleaning import TRUSTED_TABLES_SQL, duckdb_parse_date
from epiflow.schemas import MISSING


def indicator_days(raw_indicators: DataFrame) -> DataFrame:
    """Distinct raw indicator rows that carry a usable date, as ``date``."""
    return (raw_indicators.distinct()
            .withColumn("date", parse_date(F.col("fecha")))
            .where(F.col("date").isNotNull()))


def daily_positivity(raw_indicators: DataFrame) -> DataFrame:
    """Positive cases, tests and positivity percentage per indicator date."""
    per_day = (indicator_days(raw_indicators).groupBy("date")
               .agg(F.sum("casos_positivos").cast("long").alias("positives"),
                    F.sum("pruebas_realizadas").cast("long").alias("tests")))
    return (per_day.withColumn("positivity_pct", percentage(F.col("positives"), F.col("tests")))
            .orderBy("date"))


def weekly_positivity_by_control_measure(raw_indicators: DataFrame) -> DataFrame:
    """Positivity per week and control measure in force, over rows with both counts."""
    counted = indicator_days(raw_indicators).dropna(subset=["casos_positivos", "pruebas_realizadas"])
    per_week = (counted.groupBy(week_start("date").alias("week_start"),
                                F.coalesce("medidas_control", F.lit(MISSING)).alias("medidas_control"))
                .agg(F.countDistinct("date").alias("days"), F.sum("casos_positivos").alias("positives"),
                     F.sum("pruebas_realizadas").alias("tests")))
    return (per_week.withColumn("positivity_pct", percentage(F.col("positives"), F.col("tests")))
            .orderBy("week_start", "medidas_control"))


def indicator_gap_days(raw_indicators: DataFrame) -> DataFrame:
    """Calendar days strictly inside the indicator period without a row."""
    dates = indicator_days(raw_indicators).select("date").distinct()
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = (span.where(F.datediff("hi", "lo") >= 2)
                .select(F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1)))
                        .alias("day")))
    return (calendar.join(dates.withColumnRenamed("date", "day"), "day", "left_anti")
            .orderBy("day"))


def indicator_date_conflicts(raw_indicators: DataFrame) -> DataFrame:
    """Dates with two or more distinct indicator rows, with the distinct
    control measures recorded for them."""
    return (indicator_days(raw_indicators).groupBy("date")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.array_sort(F.collect_set("medidas_control")).alias("measures"))
            .where(F.col("versions") >= 2).orderBy("date"))


def control_measure_periods(indicators: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with the same control measure.

    Dates without a date, or with more than one trusted row, are left out.
    A run is found as a constant (date - row number) within each measure.
    """
    days = (indicators.where(F.col("fecha_reporte").isNotNull())
            .groupBy("fecha_reporte")
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.min("medidas_control").alias("medidas_control"))
            .where(F.col("_rows") == 1))
    by_measure = Window.partitionBy("medidas_control").orderBy("fecha_reporte")
    islands = days.withColumn(
        "_run", F.date_sub("fecha_reporte", F.row_number().over(by_measure).cast("int")))
    return (islands.groupBy("medidas_control", "_run")
            .agg(F.min("fecha_reporte").alias("start_date"),
                 F.max("fecha_reporte").alias("end_date"))
            .select("medidas_control", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"))
            .orderBy("start_date"))


def transmission_vaccination_correlation(indicators: DataFrame) -> DataFrame:
    """Pearson r of transmission rate and people vaccinated across trusted
    indicator rows."""
    return pearson(indicators, "tasa_transmision", "personas_vacunadas")


def age_icu_correlation(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Pearson r of the daily mean case age and the day's mean ICU
    occupancy, over joined report dates."""
    return pearson(edad_ocupacion_uci(cases, indicators), "edad_promedio",
                   "ocupacion_uci_promedio")


# ------------------------------------------------ reference SQL (DuckDB)

_INDICATOR_DAYS = f"""indicator_days AS (
  SELECT *, {duckdb_parse_date('fecha')} AS date FROM (SELECT DISTINCT * FROM indicators)
  WHERE {duckdb_parse_date('fecha')} IS NOT NULL
)"""

DAILY_POSITIVITY_SQL = f"""WITH {_INDICATOR_DAYS}
SELECT date, CAST(sum(casos_positivos) AS BIGINT) AS positives,
       CAST(sum(pruebas_realizadas) AS BIGINT) AS tests,
       CASE WHEN sum(pruebas_realizadas) <> 0
            THEN sum(casos_positivos)::DOUBLE / sum(pruebas_realizadas) * 100 END
         AS positivity_pct
FROM indicator_days GROUP BY ALL ORDER BY date"""

INDICATOR_GAP_DAYS_SQL = f"""WITH {_INDICATOR_DAYS},
span AS (SELECT min(date) AS lo, max(date) AS hi FROM indicator_days)
SELECT CAST(d AS DATE) AS day
FROM span, generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM indicator_days)
ORDER BY day"""

INDICATOR_DATE_CONFLICTS_SQL = f"""WITH {_INDICATOR_DAYS}
SELECT date, count(*) AS versions,
       list_sort(coalesce(list(DISTINCT medidas_control)
                 FILTER (WHERE medidas_control IS NOT NULL), [])) AS measures
FROM indicator_days GROUP BY ALL HAVING count(*) >= 2 ORDER BY date"""

TRANSMISSION_VACCINATION_CORRELATION_SQL = f"""WITH {TRUSTED_TABLES_SQL},
pairs AS (SELECT tasa_transmision AS x, personas_vacunadas::DOUBLE AS y
          FROM trusted_indicators WHERE tasa_transmision IS NOT NULL
                                    AND personas_vacunadas IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END
         AS pearson_r
FROM pairs"""

CONTROL_MEASURE_PERIODS_SQL = f"""WITH {TRUSTED_TABLES_SQL},
days AS (SELECT fecha_reporte, min(medidas_control) AS medidas_control
         FROM trusted_indicators WHERE fecha_reporte IS NOT NULL
         GROUP BY ALL HAVING count(*) = 1),
runs AS (SELECT *, fecha_reporte - CAST(row_number() OVER (PARTITION BY medidas_control
                                        ORDER BY fecha_reporte) AS INTEGER) AS run FROM days)
SELECT medidas_control, min(fecha_reporte) AS start_date, max(fecha_reporte) AS end_date,
       CAST(max(fecha_reporte) - min(fecha_reporte) + 1 AS INTEGER) AS days
FROM runs GROUP BY medidas_control, run ORDER BY start_date"""

WEEKLY_POSITIVITY_BY_CONTROL_MEASURE_SQL = f"""WITH r AS (
  SELECT *, {duckdb_parse_date('fecha')} AS date FROM (SELECT DISTINCT * FROM indicators)
  WHERE casos_positivos IS NOT NULL AND pruebas_realizadas IS NOT NULL
)
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, coalesce(medidas_control, 'N/A') AS medidas_control,
       count(DISTINCT date) AS days, sum(casos_positivos)::BIGINT AS positives, sum(pruebas_realizadas)::BIGINT AS tests,
       sum(casos_positivos)::DOUBLE / nullif(sum(pruebas_realizadas), 0) * 100 AS positivity_pct
FROM r WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

AGE_ICU_CORRELATION_SQL = f"""SELECT count(*) AS n, corr(edad_promedio, ocupacion_uci_promedio) AS pearson_r
FROM ({EDAD_OCUPACION_UCI_SQL}) WHERE edad_promedio IS NOT NULL AND ocupacion_uci_promedio IS NOT NULL"""
