"""Official places of cases: one spelling for each municipality, and namesakes kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.text import name_key
from epiflow.operators.joins import bounded_broadcast
from epiflow.plans.cohorts import CURRENT_CASES_SQL, current_cases

AS_WRITTEN = ["ciudad_municipio_nom", "departamento", "departamento_nom"]
PLACE = ["municipio_id", "municipio_nombre", "departamento_id", "departamento_nombre"]


def official_places(population: DataFrame) -> DataFrame:
    """One row per municipality, named as in its latest year."""
    latest = population.groupBy("ciudad_municipio").agg(
        F.max_by(F.struct("ciudad_municipio_nom", "departamento", "departamento_nom"), "anio").alias("as_of"))
    return latest.select(F.col("ciudad_municipio").alias("municipio_id"),
                         F.col("as_of.ciudad_municipio_nom").alias("municipio_nombre"),
                         F.col("as_of.departamento").alias("departamento_id"),
                         F.col("as_of.departamento_nom").alias("departamento_nombre"))


def places_by_name(written: DataFrame, places: DataFrame) -> DataFrame:
    """The place of each distinct way to write one (``AS_WRITTEN``) that fits exactly one place."""
    keyed = written.withColumns({"_name": name_key("ciudad_municipio_nom"), "_department": name_key("departamento_nom")})
    known = places.withColumns({"_name": name_key("municipio_nombre"), "_official": name_key("departamento_nombre")})
    agrees = F.when(F.col("departamento").isNotNull(), F.col("departamento") == F.col("departamento_id")) \
              .when(F.col("_department").isNotNull(), F.col("_department") == F.col("_official")).otherwise(True)
    fits = keyed.join(bounded_broadcast(known), "_name").where(agrees)
    return (fits.groupBy(*AS_WRITTEN).agg(F.count("*").alias("n"), F.first(F.struct(*PLACE)).alias("named"))
            .where("n = 1").select(*AS_WRITTEN, "named"))


def official_case_places(raw_cases: DataFrame, population: DataFrame) -> DataFrame:
    """The official place of each current case: by its municipality code, else by its name where
    only one place of an agreeing department has it, else none."""
    places = official_places(population)
    cases = current_cases(raw_cases, ["ciudad_municipio", *AS_WRITTEN])
    coded = cases.join(bounded_broadcast(places.select(F.col("municipio_id").alias("ciudad_municipio"),
                                                       F.struct(*PLACE).alias("coded"))), "ciudad_municipio", "left")
    # Spellings are few whatever the number of cases, so names are compared once for each.
    written = raw_cases.select(*AS_WRITTEN).where("ciudad_municipio_nom IS NOT NULL").distinct()
    named = bounded_broadcast(places_by_name(written, places).select(
        F.struct(*AS_WRITTEN).alias("_written"), "named"))
    found = coded.withColumn("_written", F.struct(*AS_WRITTEN)).join(named, "_written", "left")
    place = F.coalesce("coded", "named")
    return found.select(
        "id_de_caso", *[place.getField(c).alias(c) for c in PLACE],
        F.when(F.col("coded").isNotNull(), "code").when(F.col("named").isNotNull(), "name").otherwise("none")
        .alias("matched_by"))


# ------------------------------------------------ reference SQL (DuckDB)

OFFICIAL_CASE_PLACES_SQL = f"""WITH {CURRENT_CASES_SQL},
places AS (SELECT * FROM population QUALIFY anio = max(anio) OVER (PARTITION BY ciudad_municipio)),
matched AS (
  SELECT id_de_caso, c.ciudad_municipio = p.ciudad_municipio AS coded, p,
         count(p.ciudad_municipio) OVER (PARTITION BY id_de_caso) AS fits
  FROM current_cases c LEFT JOIN places p
    ON c.ciudad_municipio = p.ciudad_municipio
    OR (c.ciudad_municipio NOT IN (SELECT ciudad_municipio FROM places) OR c.ciudad_municipio IS NULL)
       AND lower(strip_accents(trim(c.ciudad_municipio_nom))) = lower(strip_accents(trim(p.ciudad_municipio_nom)))
       AND coalesce(c.departamento = p.departamento,
                    lower(strip_accents(trim(c.departamento_nom))) = lower(strip_accents(trim(p.departamento_nom))), true)
),
one AS (SELECT DISTINCT id_de_caso, coded, fits, CASE WHEN coded OR fits = 1 THEN p END AS p FROM matched)
SELECT id_de_caso, p.ciudad_municipio AS municipio_id, p.ciudad_municipio_nom AS municipio_nombre,
       p.departamento AS departamento_id, p.departamento_nom AS departamento_nombre,
       CASE WHEN coded THEN 'code' WHEN fits = 1 THEN 'name' ELSE 'none' END AS matched_by
FROM one"""
