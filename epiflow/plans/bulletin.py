"""Daily bulletins: each day's figures per department, as the records landed by then showed them.

A case counts in the state of its latest record so far.  When that changes, the new state gains a
case and the old one loses it; running totals of these changes are the figures of every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.functions.dates import MICROS_PER_DAY, parse_date
from epiflow.plans.analyses import is_recovered
from epiflow.plans.cleaning import duckdb_parse_date

MEASURES = ["cases", "deaths", "recovered", "active", "in_hospital", "in_icu"]


def _landing_day() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / MICROS_PER_DAY).cast("int"))


def state_changes(raw_cases: DataFrame) -> DataFrame:
    """Per ``departamento`` and ``day``, by how much each measure changed that day (UTC)."""
    status = (F.when(parse_date(F.col("fecha_muerte")).isNotNull(), "deaths")
              .when(is_recovered(), "recovered")
              .when(F.col("ubicacion") == "Hospital", "in_hospital")
              .when(F.col("ubicacion") == "Hospital UCI", "in_icu").otherwise("active"))
    last = F.max(F.struct("ingested_at", "departamento", status.alias("status"))).alias("state")
    by_day = W.partitionBy("id_de_caso").orderBy("day")
    states = (raw_cases.groupBy("id_de_caso", _landing_day().alias("day")).agg(last)
              .select("day", "state", F.lag("state").over(by_day).alias("before")))
    change = lambda state, n: F.struct(F.col(f"{state}.departamento"), F.col(f"{state}.status"), F.lit(n).alias("n"))
    changes = states.select("day", F.inline(F.filter(
        F.array(change("state", 1), change("before", -1)), lambda c: c["status"].isNotNull())))
    parts = {"cases": F.lit(True), "active": F.col("status").isin("active", "in_hospital", "in_icu")}
    return changes.groupBy("departamento", "day").agg(
        *[F.sum(F.when(parts.get(m, F.col("status") == m), F.col("n")).otherwise(0)).alias(m) for m in MEASURES])


def daily_bulletin_by_department(raw_cases: DataFrame) -> DataFrame:
    """Figures of every department on every day on which records landed anywhere.  Records that
    land later never change them."""
    changes = state_changes(raw_cases)
    days = raw_cases.agg(F.collect_set(_landing_day()))      # bounded by the calendar
    grid = (raw_cases.select("departamento").distinct().withColumn("days", days.scalar())
            .select(F.col("departamento").alias("d"), F.explode("days").alias("x")))
    so_far = W.partitionBy("departamento").orderBy("day")
    change = {m: F.coalesce(F.col(m), F.lit(0)) for m in MEASURES}
    return (grid.join(changes, F.col("d").eqNullSafe(F.col("departamento")) & (F.col("x") == F.col("day")), "left")
            .select(F.col("d").alias("departamento"), F.col("x").alias("day"), *[c.alias(m) for m, c in change.items()])
            .withColumn("new_cases", F.col("cases"))
            .withColumns({m: F.sum(m).over(so_far) for m in MEASURES})
            .select("departamento", "day", "cases", "new_cases", *MEASURES[1:]).orderBy("departamento", "day"))


# ------------------------------------------------ reference SQL (DuckDB)

DAILY_BULLETIN_BY_DEPARTMENT_SQL = f"""WITH days AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS day FROM case_reports),
states AS (
  SELECT day, departamento, ubicacion, recuperado, {duckdb_parse_date("fecha_muerte")} IS NOT NULL AS died
  FROM (SELECT DISTINCT * FROM case_reports) r JOIN days ON CAST(r.ingested_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, id_de_caso ORDER BY ingested_at DESC) = 1
),
figures AS (
  SELECT departamento, day, count(*) AS cases, count(*) FILTER (died) AS deaths,
         count(*) FILTER (NOT died AND recuperado IS NOT DISTINCT FROM 'Recuperado') AS recovered,
         count(*) FILTER (NOT died AND recuperado IS DISTINCT FROM 'Recuperado') AS active,
         count(*) FILTER (NOT died AND recuperado IS DISTINCT FROM 'Recuperado' AND ubicacion = 'Hospital') AS in_hospital,
         count(*) FILTER (NOT died AND recuperado IS DISTINCT FROM 'Recuperado' AND ubicacion = 'Hospital UCI') AS in_icu
  FROM states GROUP BY ALL
)
SELECT d.departamento, days.day, coalesce(cases, 0) AS cases,
       coalesce(cases, 0) - lag(coalesce(cases, 0), 1, 0) OVER (PARTITION BY d.departamento ORDER BY days.day) AS new_cases,
       coalesce(deaths, 0), coalesce(recovered, 0), coalesce(active, 0), coalesce(in_hospital, 0), coalesce(in_icu, 0)
FROM (SELECT DISTINCT departamento FROM case_reports) d CROSS JOIN days
LEFT JOIN figures f ON f.departamento IS NOT DISTINCT FROM d.departamento AND f.day = days.day
ORDER BY d.departamento NULLS FIRST, days.day"""
