"""Epidemic curves and time-based reports over the case tables.

Rows are first reduced to one row per (group, day) by a hash aggregate;
window functions then run over those daily series, whose length is bounded
by the calendar span, not by the number of cases.  Calendar gaps are filled
from ``sequence`` over each group's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.dates import (
    days_between, landed_after_days, month_start, parse_date, week_start,
)
from epiflow.functions.numeric import percentage
from epiflow.operators.aggregates import discrete_stats_by
from epiflow.plans.analyses import is_recovered
from epiflow.plans.cleaning import TRUSTED_TABLES_SQL, duckdb_parse_date


def daily_counts(cases: DataFrame, key: str, date: str = "fecha_reporte",
                 name: str = "cases", drop_nulls: bool = True) -> DataFrame:
    """Rows per (key, date)."""
    df = cases
    if drop_nulls:
        df = df.where(F.col(key).isNotNull() & F.col(date).isNotNull())
    return df.groupBy(key, date).agg(F.count(F.lit(1)).alias(name))


def fill_calendar(daily: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Every calendar day from each key's first to last date, with
    ``value`` 0 on days without rows."""
    span = daily.groupBy(key).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    calendar = span.select(key, F.explode(F.sequence("_lo", "_hi")).alias(date))
    return (calendar.join(daily, [key, date], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long")))


def cases_by_department_day(cases: DataFrame) -> DataFrame:
    """Cases per (department code, report date), NULLs as groups."""
    return (daily_counts(cases, "departamento_id", drop_nulls=False)
            .orderBy("departamento_id", "fecha_reporte"))


def rolling_7day_cases_by_department(cases: DataFrame) -> DataFrame:
    """Daily cases, 7-day trailing total and mean per department over every
    calendar day of its reporting period."""
    daily = daily_counts(cases, "departamento_id")
    full = fill_calendar(daily, "departamento_id", "fecha_reporte", "cases")
    trailing = Window.partitionBy("departamento_id").orderBy("fecha_reporte").rowsBetween(-6, 0)
    return (full.withColumn("cases_7d", F.sum("cases").over(trailing).cast("long"))
            .withColumn("avg_7d", F.col("cases_7d") / F.lit(7.0))
            .orderBy("departamento_id", "fecha_reporte"))


def cumulative_cases_by_municipality(cases: DataFrame) -> DataFrame:
    """Daily and running case totals per municipality code."""
    daily = daily_counts(cases, "municipio_id")
    upto = (Window.partitionBy("municipio_id").orderBy("fecha_reporte")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.withColumn("cumulative_cases", F.sum("cases").over(upto).cast("long"))
            .orderBy("municipio_id", "fecha_reporte"))


def weekly_onset_curve(cases: DataFrame) -> DataFrame:
    """Cases per Monday-to-Sunday week of symptom onset."""
    return (cases.where(F.col("fecha_inicio_sintomas").isNotNull())
            .groupBy(week_start("fecha_inicio_sintomas").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("cases")).orderBy("week_start"))


def weekly_deaths_by_department(cases: DataFrame) -> DataFrame:
    """Deaths per (department code, week of death)."""
    return (cases.where(F.col("fecha_muerte").isNotNull())
            .groupBy("departamento_id", week_start("fecha_muerte").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("deaths"))
            .orderBy("departamento_id", "week_start"))


def monthly_summary_by_department(cases: DataFrame) -> DataFrame:
    """Monthly cases, recoveries, deaths and mean age per department code."""
    return (cases.where(F.col("fecha_reporte").isNotNull())
            .groupBy("departamento_id", month_start("fecha_reporte").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.count_if(is_recovered()).alias("recovered"),
                 F.count_if(F.col("fecha_muerte").isNotNull()).alias("deaths"),
                 F.avg("edad").alias("mean_age"))
            .orderBy("departamento_id", "month_start"))


def reporting_delay_by_department(cases: DataFrame) -> DataFrame:
    """Count, mean and exact lower median of days from diagnosis to report
    per department code, for departments with at least one delay."""
    stats = discrete_stats_by(cases, ["departamento_id"],
                              days_between("fecha_diagnostico", "fecha_reporte"),
                              count_name="n", mean_name="mean_delay", median_name="median_delay")
    return (stats.where(F.col("n") > 0)
            .select("departamento_id", "n", "mean_delay",
                    F.col("median_delay").cast("int").alias("median_delay"))
            .orderBy("departamento_id"))


def active_cases_by_day(cases: DataFrame) -> DataFrame:
    """Cases active on each day from the first to the last diagnosis date.

    A case is active from diagnosis until (not including) the earlier of its
    recovery and death dates.  In one pass each case emits two events, +1
    on its diagnosis day and -1 on its end day (0 when it is never active);
    one aggregate sums them per day, which also gives the diagnosis span,
    and a running sum over the calendar (one row per day) counts the
    active cases.
    """
    diag = F.col("fecha_diagnostico")
    end = F.least(F.col("fecha_recuperacion"), F.col("fecha_muerte"))
    live = end.isNull() | (end > diag)
    events = F.array(
        F.struct(diag.alias("day"), F.when(live, 1).otherwise(0).alias("delta"),
                 F.lit(1).alias("starts")),
        F.struct(end.alias("day"), F.when(live, -1).otherwise(0).alias("delta"),
                 F.lit(0).alias("starts")))
    per_day = (cases.where(diag.isNotNull()).select(F.explode(events).alias("e"))
               .select("e.*").where(F.col("day").isNotNull())
               .groupBy("day").agg(F.sum("delta").alias("delta"),
                                   F.max("starts").alias("starts")))
    span = per_day.where(F.col("starts") == 1).agg(F.min("day").alias("_lo"),
                                                   F.max("day").alias("_hi"))
    calendar = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day.select("day", "delta"), "day", "left")
            .withColumn("active", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long"))
            .select("day", "active").orderBy("day"))


def late_landing_share_by_month(raw_cases: DataFrame, days: int = 14) -> DataFrame:
    """Share of distinct landed records that arrived more than ``days``
    days after midnight UTC of their report date, per report month.

    Records equal in case id and landing time are copies, so those two
    columns plus the report date identify a distinct record.
    """
    records = (raw_cases.select("id_de_caso", "ingested_at", "fecha_reporte_web").distinct()
               .withColumn("_date", parse_date(F.col("fecha_reporte_web")))
               .where(F.col("_date").isNotNull()))
    return (records.groupBy(month_start("_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(landed_after_days("ingested_at", "_date", days)).alias("late"))
            .withColumn("late_pct", percentage(F.col("late"), F.col("records")))
            .orderBy("month_start"))


# ------------------------------------------------ reference SQL (DuckDB)

CASES_BY_DEPARTMENT_DAY_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT departamento_id, fecha_reporte, count(*) AS cases FROM trusted_cases
GROUP BY ALL ORDER BY departamento_id NULLS FIRST, fecha_reporte NULLS FIRST"""

ROLLING_7DAY_CASES_BY_DEPARTMENT_SQL = f"""WITH {TRUSTED_TABLES_SQL},
daily AS (SELECT departamento_id, fecha_reporte, count(*) AS cases FROM trusted_cases
          WHERE departamento_id IS NOT NULL AND fecha_reporte IS NOT NULL GROUP BY ALL),
span AS (SELECT departamento_id, min(fecha_reporte) AS lo, max(fecha_reporte) AS hi
         FROM daily GROUP BY ALL),
cal AS (SELECT departamento_id, CAST(d AS DATE) AS fecha_reporte
        FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
full_days AS (SELECT c.departamento_id, c.fecha_reporte, coalesce(d.cases, 0) AS cases
              FROM cal c LEFT JOIN daily d USING (departamento_id, fecha_reporte))
SELECT departamento_id, fecha_reporte, cases,
       CAST(sum(cases) OVER (PARTITION BY departamento_id ORDER BY fecha_reporte
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_7d,
       sum(cases) OVER (PARTITION BY departamento_id ORDER BY fecha_reporte
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM full_days ORDER BY departamento_id, fecha_reporte"""

CUMULATIVE_CASES_BY_MUNICIPALITY_SQL = f"""WITH {TRUSTED_TABLES_SQL},
daily AS (SELECT municipio_id, fecha_reporte, count(*) AS cases FROM trusted_cases
          WHERE municipio_id IS NOT NULL AND fecha_reporte IS NOT NULL GROUP BY ALL)
SELECT municipio_id, fecha_reporte, cases,
       CAST(sum(cases) OVER (PARTITION BY municipio_id ORDER BY fecha_reporte) AS BIGINT)
         AS cumulative_cases
FROM daily ORDER BY municipio_id, fecha_reporte"""

WEEKLY_ONSET_CURVE_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT CAST(date_trunc('week', fecha_inicio_sintomas) AS DATE) AS week_start, count(*) AS cases
FROM trusted_cases WHERE fecha_inicio_sintomas IS NOT NULL GROUP BY ALL ORDER BY week_start"""

WEEKLY_DEATHS_BY_DEPARTMENT_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT departamento_id, CAST(date_trunc('week', fecha_muerte) AS DATE) AS week_start,
       count(*) AS deaths
FROM trusted_cases WHERE fecha_muerte IS NOT NULL GROUP BY ALL
ORDER BY departamento_id NULLS FIRST, week_start"""

MONTHLY_SUMMARY_BY_DEPARTMENT_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT departamento_id, CAST(date_trunc('month', fecha_reporte) AS DATE) AS month_start,
       count(*) AS cases,
       count(*) FILTER (WHERE recuperado = 'Recuperado') AS recovered,
       count(*) FILTER (WHERE fecha_muerte IS NOT NULL) AS deaths,
       avg(edad) AS mean_age
FROM trusted_cases WHERE fecha_reporte IS NOT NULL GROUP BY ALL
ORDER BY departamento_id NULLS FIRST, month_start"""

REPORTING_DELAY_BY_DEPARTMENT_SQL = f"""WITH {TRUSTED_TABLES_SQL},
d AS (SELECT departamento_id,
             CAST(date_diff('day', fecha_diagnostico, fecha_reporte) AS INTEGER) AS delay
      FROM trusted_cases)
SELECT departamento_id, count(delay) AS n, avg(delay) AS mean_delay,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay
FROM d GROUP BY ALL HAVING count(delay) > 0 ORDER BY departamento_id NULLS FIRST"""

ACTIVE_CASES_BY_DAY_SQL = f"""WITH {TRUSTED_TABLES_SQL},
s AS (SELECT fecha_diagnostico AS start,
             CASE WHEN fecha_recuperacion IS NULL THEN fecha_muerte
                  WHEN fecha_muerte IS NULL THEN fecha_recuperacion
                  ELSE least(fecha_recuperacion, fecha_muerte) END AS stop
      FROM trusted_cases WHERE fecha_diagnostico IS NOT NULL),
span AS (SELECT min(start) AS lo, max(start) AS hi FROM s),
cal AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d))
SELECT day, (SELECT count(*) FROM s WHERE s.start <= cal.day
             AND (s.stop IS NULL OR cal.day < s.stop)) AS active
FROM cal ORDER BY day"""

LATE_LANDING_SHARE_BY_MONTH_SQL = f"""WITH r AS (
  SELECT DISTINCT * FROM case_reports
), d AS (
  SELECT *, {duckdb_parse_date('fecha_reporte_web')} AS rdate FROM r
)
SELECT CAST(date_trunc('month', rdate) AS DATE) AS month_start, count(*) AS records,
       count(*) FILTER (WHERE ingested_at > (CAST(rdate AS TIMESTAMP) + INTERVAL 14 DAY)
                                             AT TIME ZONE 'UTC') AS late,
       (count(*) FILTER (WHERE ingested_at > (CAST(rdate AS TIMESTAMP) + INTERVAL 14 DAY)
                                              AT TIME ZONE 'UTC'))::DOUBLE / count(*) * 100
         AS late_pct
FROM d WHERE rdate IS NOT NULL GROUP BY ALL ORDER BY month_start"""
