"""Outbreak alerts: days on which a municipality reports far more cases than its recent days.

The baseline is seven days that end two days before the judged one, so that an outbreak's first
days don't raise their own limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.functions.dates import parse_date
from epiflow.plans.cleaning import duckdb_parse_date
from epiflow.plans.cohorts import CURRENT_CASES_SQL, current_cases

OLDEST, NEWEST = 9, 3            # days of the baseline before the judged day
DAYS = OLDEST - NEWEST + 1


def outbreak_alerts_by_municipality(raw_cases: DataFrame) -> DataFrame:
    """Days whose cases exceed the baseline's mean by more than three standard deviations.

    A day without cases can't be an alert, so only days with cases are judged; the missing days
    of a baseline count as zeros.  The comparison is made in whole numbers: with s and q the sum
    of the baseline's counts and of their squares over n days, x > mean + 3 deviations means
    nx > s and (n - 1)(nx - s)² > 9n(nq - s²).
    """
    cases = current_cases(raw_cases, ["ciudad_municipio", "fecha_reporte_web"])
    daily = (cases.select("ciudad_municipio", parse_date(F.col("fecha_reporte_web")).alias("day")).dropna()
             .groupBy("ciudad_municipio", "day").agg(F.count("*").alias("cases")))
    start = daily.agg(F.min("day").alias("start"))
    recent = W.partitionBy("ciudad_municipio").orderBy(F.unix_date("day")).rangeBetween(-OLDEST, -NEWEST)
    over = lambda c: F.coalesce(F.sum(c).over(recent), F.lit(0))
    judged = (daily.withColumns({"s": over(F.col("cases")), "q": over(F.col("cases") * F.col("cases"))})
              .join(F.broadcast(start), F.col("day") >= F.date_add("start", OLDEST)))
    excess, spread = DAYS * F.col("cases") - F.col("s"), DAYS * F.col("q") - F.col("s") * F.col("s")
    least = 2 * excess > 3 * DAYS                            # a deviation of 0.5 at least
    deviation = F.greatest(F.sqrt(spread / (DAYS * (DAYS - 1))), F.lit(0.5))
    return (judged.where(least & ((DAYS - 1) * excess * excess > 9 * DAYS * spread))
            .select("ciudad_municipio", "day", "cases", (F.col("s") / DAYS).alias("expected"),
                    (F.col("s") / DAYS + 3 * deviation).alias("alert_limit"))
            .orderBy("ciudad_municipio", "day"))


# ------------------------------------------------ reference SQL (DuckDB)

OUTBREAK_ALERTS_BY_MUNICIPALITY_SQL = f"""WITH {CURRENT_CASES_SQL},
dated AS (
  SELECT ciudad_municipio, {duckdb_parse_date("fecha_reporte_web")} AS day FROM current_cases
  WHERE ciudad_municipio IS NOT NULL AND {duckdb_parse_date("fecha_reporte_web")} IS NOT NULL
),
daily AS (SELECT ciudad_municipio, day, count(*) AS cases FROM dated GROUP BY ALL),
baseline AS (
  SELECT d.ciudad_municipio, d.day, d.cases, b.i, coalesce(e.cases, 0) AS n
  FROM daily d CROSS JOIN range(3, 10) b(i)
  LEFT JOIN daily e ON e.ciudad_municipio = d.ciudad_municipio AND e.day = d.day - CAST(b.i AS INTEGER)
  WHERE d.day >= (SELECT min(day) FROM dated) + 9
),
limits AS (
  SELECT ciudad_municipio, day, any_value(cases) AS cases, avg(n) AS expected,
         avg(n) + 3 * greatest(stddev_samp(n), 0.5) AS alert_limit
  FROM baseline GROUP BY ciudad_municipio, day
)
SELECT * FROM limits WHERE cases > alert_limit + 1e-9 ORDER BY ciudad_municipio, day"""
