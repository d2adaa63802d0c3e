"""Nowcast of monthly cases: how many a report month will have once late records are in.

Cases are counted by report month and by how many months later they landed (a reporting
triangle).  Past growth from one delay to the next tells what recent months still lack.  After
the one pass that counts, everything runs on months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.functions.dates import MICROS_PER_DAY, parse_date
from epiflow.plans.cleaning import duckdb_parse_date


def _month_number(date) -> F.Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_start(number) -> F.Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def landed_by_month(raw_cases: DataFrame) -> DataFrame:
    """``month`` (as a number) of the report, ``delay`` in months until the case first landed, ``cases``."""
    per_case = raw_cases.groupBy("id_de_caso").agg(F.max_by("fecha_reporte_web", "ingested_at").alias("reported"),
                                                   F.min("ingested_at").alias("landed"))
    landed = F.date_from_unix_date(F.floor(F.unix_micros("landed") / MICROS_PER_DAY).cast("int"))
    return (per_case.select(_month_number(parse_date(F.col("reported"))).alias("month"), _month_number(landed).alias("landed"))
            .where("month IS NOT NULL").withColumn("delay", F.greatest(F.col("landed") - F.col("month"), F.lit(0)))
            .groupBy("month", "delay").agg(F.count("*").alias("cases")))


def late_report_nowcast(raw_cases: DataFrame) -> DataFrame:
    """Known, expected and final cases of each report month, as seen at the end of each later month."""
    counts = landed_by_month(raw_cases)
    # Every delay that a report month has seen so far, with the cases landed by then.
    months = counts.groupBy("month").agg(F.max("delay").alias("longest")) \
                   .select("month", F.max(F.col("month") + F.col("longest")).over(W.partitionBy()).alias("last"))
    by_delay = W.partitionBy("month").orderBy("delay")
    triangle = (months.withColumn("delay", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("month"))))
                .join(counts, ["month", "delay"], "left")
                .withColumn("known", F.sum(F.coalesce("cases", F.lit(0))).over(by_delay))
                .withColumn("more", F.lead("known").over(by_delay))
                .select("month", "delay", "known", "more", "last"))
    # The step from a delay to the next is seen in the vintage in which the later count is complete.
    steps = triangle.where("more IS NOT NULL").groupBy("delay", (F.col("month") + F.col("delay") + 1).alias("vintage")) \
                    .agg(F.sum("known").alias("known"), F.sum("more").alias("more"))
    bounds = months.agg(F.min("month").alias("first"), F.max("last").alias("last"))
    vintages = (bounds.withColumn("vintage", F.explode(F.sequence("first", "last")))
                .where("vintage > first").withColumn("delay", F.explode(F.sequence(F.lit(0), F.expr("vintage - first - 1"))))
                .select("vintage", "delay"))
    so_far = W.partitionBy("delay").orderBy("vintage")
    growth = (vintages.join(steps, ["vintage", "delay"], "left")
              .withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("known", "more")})
              .withColumn("growth", F.when(F.col("known") > 0, F.col("more") / F.col("known")).otherwise(1.0))
              .select("vintage", "delay", F.product("growth").over(
                  W.partitionBy("vintage").orderBy(F.desc("delay"))).alias("growth")))
    final = F.max("known").over(W.partitionBy("month"))
    return (triangle.select("month", (F.col("month") + F.col("delay")).alias("vintage"), "delay", "known", final.alias("final"))
            .join(growth, ["vintage", "delay"], "left")
            .select(_month_start(F.col("month")).alias("report_month"), _month_start(F.col("vintage")).alias("vintage_month"),
                    F.col("known").alias("known_cases"),
                    (F.col("known") * F.coalesce("growth", F.lit(1.0))).alias("expected_cases"),
                    F.col("final").alias("final_cases"))
            .orderBy("report_month", "vintage_month"))


# ------------------------------------------------ reference SQL (DuckDB)

LATE_REPORT_NOWCAST_SQL = f"""WITH cases AS (
  SELECT id_de_caso, {duckdb_parse_date("arg_max_null(fecha_reporte_web, ingested_at)")} AS reported,
         CAST(min(ingested_at) AS DATE) AS landed
  FROM case_reports GROUP BY ALL
),
months AS (
  SELECT year(reported) * 12 + month(reported) - 1 AS r,
         greatest(year(landed) * 12 + month(landed) - 1, year(reported) * 12 + month(reported) - 1) AS l
  FROM cases WHERE reported IS NOT NULL
),
grid AS (
  SELECT r, v, (SELECT count(*) FROM months m WHERE m.r = g.r AND m.l <= g.v) AS n
  FROM (SELECT DISTINCT r, unnest(range(r, (SELECT max(l) FROM months) + 1)) AS v FROM months) g
),
growth AS (
  SELECT v.v, k.k, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS g
  FROM (SELECT DISTINCT v FROM grid) v, (SELECT DISTINCT v - r AS k FROM grid) k, grid a, grid b
  WHERE a.v = a.r + k.k AND b.r = a.r AND b.v = a.v + 1 AND b.v <= v.v GROUP BY ALL
)
SELECT CAST(make_date(r // 12, r % 12 + 1, 1) AS DATE) AS report_month,
       CAST(make_date(v // 12, v % 12 + 1, 1) AS DATE) AS vintage_month, n AS known_cases,
       n * coalesce((SELECT product(g) FROM growth w WHERE w.v = grid.v AND w.k >= grid.v - grid.r), 1) AS expected_cases,
       max(n) OVER (PARTITION BY r) AS final_cases
FROM grid ORDER BY report_month, vintage_month"""
