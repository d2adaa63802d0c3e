"""How cases end: chances of death and recovery over time, and days until recovery.

Cases without an outcome yet still say something: they lasted at least until they were last
seen.  The estimate counts them as at risk up to then (Aalen-Johansen, with death and recovery
as competing outcomes).  Cases are first reduced to counts per age band and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.functions.dates import MICROS_PER_DAY, days_between, parse_date
from epiflow.functions.numeric import age_band, age_in_years
from epiflow.plans.cleaning import duckdb_parse_date
from epiflow.plans.cohorts import CURRENT_CASES_SQL, current_cases


def _case_ends(raw_cases: DataFrame) -> DataFrame:
    """``age_band``, ``day`` from diagnosis to the end or last sight, ``died`` and ``recovered``."""
    cases = current_cases(raw_cases, ["edad", "unidad_medida", "fecha_diagnostico", "fecha_muerte", "fecha_recuperado"])
    death, recovery = parse_date(F.col("fecha_muerte")), parse_date(F.col("fecha_recuperado"))
    seen = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / MICROS_PER_DAY).cast("int"))
    died = death.isNotNull() & (recovery.isNull() | (death <= recovery))
    return cases.select(
        age_band(age_in_years("edad", "unidad_medida")).alias("age_band"),
        days_between(parse_date(F.col("fecha_diagnostico")), F.coalesce(F.least(death, recovery), seen)).alias("day"),
        died.alias("died"), (~died & recovery.isNotNull()).alias("recovered")).where("day >= 0")


def outcome_probability_by_age_band(raw_cases: DataFrame) -> DataFrame:
    """Cases at risk, deaths, recoveries and their probabilities up to each day after diagnosis
    at which cases of the band ended."""
    per_day = _case_ends(raw_cases).groupBy("age_band", "day").agg(
        F.count("*").alias("cases"), F.count_if("died").alias("deaths"), F.count_if("recovered").alias("recoveries"))
    at_risk = F.sum("cases").over(W.partitionBy("age_band").orderBy(F.desc("day")))
    ends = per_day.withColumn("at_risk", at_risk).where("deaths + recoveries > 0")
    by_day = W.partitionBy("age_band").orderBy("day")
    before, so_far = by_day.rowsBetween(W.unboundedPreceding, -1), by_day.rowsBetween(W.unboundedPreceding, 0)
    stay = (F.col("at_risk") - F.col("deaths") - F.col("recoveries")) / F.col("at_risk")
    open_ = ends.withColumn("open", F.coalesce(F.product(stay).over(before), F.lit(1.0)))
    chance = lambda ended: F.sum(F.col("open") * F.col(ended) / F.col("at_risk")).over(so_far)
    return open_.select("age_band", "day", "at_risk", "deaths", "recoveries",
                        chance("deaths").alias("death_probability"),
                        chance("recoveries").alias("recovery_probability")).orderBy("age_band", "day")


# ------------------------------------------------ reference SQL (DuckDB)

OUTCOME_PROBABILITY_BY_AGE_BAND_SQL = f"""WITH {CURRENT_CASES_SQL},
dated AS (
  SELECT age_band, {duckdb_parse_date("fecha_diagnostico")} AS start, {duckdb_parse_date("fecha_muerte")} AS death,
         {duckdb_parse_date("fecha_recuperado")} AS recovery, CAST(ingested_at AS DATE) AS seen
  FROM banded
),
ends AS (
  SELECT age_band, date_diff('day', start, coalesce(least(death, recovery), seen)) AS day,
         death IS NOT NULL AND (recovery IS NULL OR death <= recovery) AS died,
         recovery IS NOT NULL AND (death IS NULL OR recovery < death) AS recovered
  FROM dated WHERE start IS NOT NULL
),
days AS (SELECT DISTINCT age_band, day FROM ends WHERE day >= 0 AND (died OR recovered)),
risk AS (
  SELECT d.age_band, d.day, count(*) AS at_risk, count(*) FILTER (WHERE e.day = d.day AND died) AS deaths,
         count(*) FILTER (WHERE e.day = d.day AND recovered) AS recoveries
  FROM days d JOIN ends e ON e.age_band IS NOT DISTINCT FROM d.age_band AND e.day >= d.day GROUP BY ALL
),
open AS (
  SELECT r.*, coalesce((SELECT product(1 - (b.deaths + b.recoveries) / b.at_risk) FROM risk b
                        WHERE b.age_band IS NOT DISTINCT FROM r.age_band AND b.day < r.day), 1) AS s
  FROM risk r
)
SELECT age_band, CAST(day AS INTEGER) AS day, at_risk, deaths, recoveries,
       sum(s * deaths / at_risk) OVER w AS death_probability, sum(s * recoveries / at_risk) OVER w AS recovery_probability
FROM open WINDOW w AS (PARTITION BY age_band ORDER BY day) ORDER BY age_band NULLS FIRST, day"""
