"""The twelve published analyses of the trusted tables.

Inputs are the trusted case table ``T`` (see :func:`clean_cases`) and, for
the last three, the trusted indicator table ``I``.  Every grouped count is a
hash aggregate with a map-side partial step.  The three analyses over the
join of cases with indicators first reduce the cases to one row per report
date, so the join touches a few thousand rows whatever the case volume, and
nothing that grows with the data is broadcast.

A case is recovered when ``recuperado`` is exactly ``Recuperado``.  Output
columns keep the published names and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.dates import days_between
from epiflow.functions.numeric import percentage
from epiflow.operators.aggregates import count_by, discrete_stats_by, rate_by
from epiflow.plans.cleaning import TRUSTED_TABLES_SQL
from epiflow.schemas import RECOVERED


def is_recovered():
    """True for a recovered case: ``recuperado`` exactly ``Recuperado``."""
    return F.col("recuperado") == F.lit(RECOVERED)


# The question each published analysis answers, as shown next to it.
QUESTIONS = {
    "casos_por_ubicacion": "¿Cuál es la distribución total de casos por departamento y municipio?",
    "casos_por_dia": "¿Cuál es la tendencia temporal de casos reportados por día?",
    "casos_por_edad": "¿Cómo se distribuyen los casos por grupos de edad?",
    "casos_por_sexo": "¿Cuál es la distribución de casos por sexo?",
    "recuperacion_por_sexo": "¿Cuál es el porcentaje de recuperación discriminado por sexo?",
    "tasa_recuperacion_departamento": "¿Cuál es la tasa de recuperación por departamento?",
    "mortalidad_municipios": "¿Cuáles son los municipios con mayor porcentaje de mortalidad?",
    "tiempos_promedio": "¿Cuál es el tiempo promedio entre síntomas, diagnóstico y recuperación?",
    "estadisticas_recuperacion_municipios": "¿Cuál es el promedio y mediana de días de recuperación por municipio?",
    "transmision_vacunacion": "¿Qué relación existe entre la tasa de transmisión y personas vacunadas?",
    "medidas_control": "¿Cómo se relacionan los casos recuperados con las medidas de control implementadas?",
    "edad_ocupacion_uci": "¿Qué relación existe entre la edad promedio de los pacientes y la ocupación UCI?",
}

ANALYSIS_NAMES = list(QUESTIONS)


def casos_por_ubicacion(cases: DataFrame) -> DataFrame:
    """Cases per (department name, municipality name); most cases first."""
    return (count_by(cases, ["departamento_nombre", "municipio_nombre"])
            .orderBy(F.desc("count"), "departamento_nombre", "municipio_nombre"))


def casos_por_dia(cases: DataFrame) -> DataFrame:
    """Cases per report date (NULL a group); days without cases are absent."""
    return count_by(cases, ["fecha_reporte"]).orderBy(F.desc("count"), "fecha_reporte")


def casos_por_edad(cases: DataFrame) -> DataFrame:
    """Cases per exact age value, whatever its unit."""
    return count_by(cases, ["edad"]).orderBy(F.desc("count"), "edad")


def casos_por_sexo(cases: DataFrame) -> DataFrame:
    """Cases per sex value as written."""
    return count_by(cases, ["sexo"]).orderBy("sexo")


def recuperacion_por_sexo(cases: DataFrame) -> DataFrame:
    """Recovered cases, all cases and recovery percentage per sex value."""
    return (rate_by(cases, ["sexo"], is_recovered(),
                    ("casos_recuperados", "total_casos", "porcentaje_recuperacion"))
            .orderBy("sexo"))


def tasa_recuperacion_departamento(cases: DataFrame) -> DataFrame:
    """Number of recovered cases per department name; departments without
    recoveries are absent."""
    return (count_by(cases.where(is_recovered()), ["departamento_nombre"])
            .orderBy(F.desc("count"), "departamento_nombre"))


def mortalidad_municipios(cases: DataFrame) -> DataFrame:
    """Deaths (a death date, whatever the outcome says), cases and mortality
    percentage per municipality name; namesakes merge."""
    return (rate_by(cases, ["municipio_nombre"], F.col("fecha_muerte").isNotNull(),
                    ("total_muertes", "total_casos", "porcentaje_mortalidad"))
            .orderBy(F.desc("porcentaje_mortalidad"), "municipio_nombre"))


def tiempos_promedio(cases: DataFrame) -> DataFrame:
    """Mean days onset to diagnosis and diagnosis to recovery; one row."""
    return cases.agg(
        F.avg(days_between("fecha_inicio_sintomas", "fecha_diagnostico"))
        .alias("promedio_dias_sintomas_diagnostico"),
        F.avg(days_between("fecha_diagnostico", "fecha_recuperacion"))
        .alias("promedio_dias_diagnostico_recuperacion"))


def estadisticas_recuperacion_municipios(cases: DataFrame) -> DataFrame:
    """Mean and lower median of days from onset to recovery per municipality
    name.  The median is exact (from a per-municipality histogram of days)."""
    stats = discrete_stats_by(
        cases, ["municipio_nombre"], days_between("fecha_inicio_sintomas", "fecha_recuperacion"),
        count_name=None, mean_name="promedio_dias_recuperacion",
        median_name="mediana_dias_recuperacion")
    return (stats.select("municipio_nombre", "promedio_dias_recuperacion",
                         F.col("mediana_dias_recuperacion").cast("int"))
            .orderBy(F.asc_nulls_first("promedio_dias_recuperacion"), "municipio_nombre"))


def cases_per_date(cases: DataFrame, **extra) -> DataFrame:
    """Cases reduced to one row per non-NULL report date: ``_n`` rows plus
    any extra aggregates given by name."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [e.alias(n) for n, e in extra.items()]
    return cases.where(F.col("fecha_reporte").isNotNull()).groupBy("fecha_reporte").agg(*aggs)


def transmision_vacunacion(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Case-weighted mean people vaccinated and joined-row count per
    transmission rate, over cases joined with their date's indicators.

    Each indicator row stands for the ``_n`` cases of its date, so sums are
    weighted by ``_n``; the weighted sum is exact (decimal) before the one
    final division.
    """
    per_date = cases_per_date(cases)
    joined = per_date.join(indicators, "fecha_reporte")
    vac = F.col("personas_vacunadas")
    return (joined.groupBy("tasa_transmision")
            .agg(F.try_divide(
                     F.sum(vac.cast("decimal(38,0)") * F.col("_n")).cast("double"),
                     F.sum(F.when(vac.isNotNull(), F.col("_n")))).alias("promedio_vacunados"),
                 F.sum("_n").cast("long").alias("total_registros"))
            .orderBy(F.asc_nulls_first("tasa_transmision")))


def medidas_control(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Recovered joined cases, joined cases and recovery percentage per
    control measure in force on the report date."""
    per_date = cases_per_date(cases, _r=F.count_if(is_recovered()))
    joined = per_date.join(indicators, "fecha_reporte")
    return (joined.groupBy("medidas_control")
            .agg(F.sum("_r").cast("long").alias("total_recuperados"),
                 F.sum("_n").cast("long").alias("total_casos"))
            .withColumn("porcentaje_recuperados",
                        percentage(F.col("total_recuperados"), F.col("total_casos")))
            .orderBy("medidas_control"))


def edad_ocupacion_uci(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Mean case age and mean ICU occupancy per joined report date.

    Within one date every case meets the same indicator rows, so the joined
    means equal the mean age of the date's cases and the mean occupancy of
    the date's indicator rows; both sides are reduced per date first.
    """
    ages = cases_per_date(cases, edad_promedio=F.avg("edad")).drop("_n")
    icu = (indicators.where(F.col("fecha_reporte").isNotNull())
           .groupBy("fecha_reporte").agg(F.avg("ocupacion_uci").alias("ocupacion_uci_promedio")))
    return ages.join(icu, "fecha_reporte").orderBy("fecha_reporte")


# ------------------------------------------------ reference SQL (DuckDB)
# Direct statements of each analysis over the raw tables, written without
# the pre-aggregation shortcuts above; tests compare the two.

CASOS_POR_UBICACION_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT departamento_nombre, municipio_nombre, count(*) AS count
FROM trusted_cases GROUP BY ALL
ORDER BY count DESC, departamento_nombre NULLS FIRST, municipio_nombre NULLS FIRST"""

CASOS_POR_DIA_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT fecha_reporte, count(*) AS count FROM trusted_cases GROUP BY ALL
ORDER BY count DESC, fecha_reporte NULLS FIRST"""

CASOS_POR_EDAD_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT edad, count(*) AS count FROM trusted_cases GROUP BY ALL
ORDER BY count DESC, edad NULLS FIRST"""

CASOS_POR_SEXO_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT sexo, count(*) AS count FROM trusted_cases GROUP BY ALL ORDER BY sexo NULLS FIRST"""

RECUPERACION_POR_SEXO_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT sexo,
       count(*) FILTER (WHERE recuperado = 'Recuperado') AS casos_recuperados,
       count(*) AS total_casos,
       (count(*) FILTER (WHERE recuperado = 'Recuperado'))::DOUBLE / count(*) * 100
         AS porcentaje_recuperacion
FROM trusted_cases GROUP BY ALL ORDER BY sexo NULLS FIRST"""

TASA_RECUPERACION_DEPARTAMENTO_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT departamento_nombre, count(*) AS count FROM trusted_cases
WHERE recuperado = 'Recuperado' GROUP BY ALL
ORDER BY count DESC, departamento_nombre NULLS FIRST"""

MORTALIDAD_MUNICIPIOS_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT municipio_nombre,
       count(*) FILTER (WHERE fecha_muerte IS NOT NULL) AS total_muertes,
       count(*) AS total_casos,
       (count(*) FILTER (WHERE fecha_muerte IS NOT NULL))::DOUBLE / count(*) * 100
         AS porcentaje_mortalidad
FROM trusted_cases GROUP BY ALL
ORDER BY porcentaje_mortalidad DESC, municipio_nombre NULLS FIRST"""

TIEMPOS_PROMEDIO_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT avg(CAST(date_diff('day', fecha_inicio_sintomas, fecha_diagnostico) AS INTEGER))
         AS promedio_dias_sintomas_diagnostico,
       avg(CAST(date_diff('day', fecha_diagnostico, fecha_recuperacion) AS INTEGER))
         AS promedio_dias_diagnostico_recuperacion
FROM trusted_cases"""

ESTADISTICAS_RECUPERACION_MUNICIPIOS_SQL = f"""WITH {TRUSTED_TABLES_SQL},
d AS (
  SELECT municipio_nombre,
         CAST(date_diff('day', fecha_inicio_sintomas, fecha_recuperacion) AS INTEGER) AS dias
  FROM trusted_cases
)
SELECT municipio_nombre, avg(dias) AS promedio_dias_recuperacion,
       CAST(quantile_disc(dias, 0.5) AS INTEGER) AS mediana_dias_recuperacion
FROM d GROUP BY ALL
ORDER BY promedio_dias_recuperacion NULLS FIRST, municipio_nombre NULLS FIRST"""

TRANSMISION_VACUNACION_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT tasa_transmision, avg(personas_vacunadas) AS promedio_vacunados,
       count(*) AS total_registros
FROM joined_cases GROUP BY ALL ORDER BY tasa_transmision NULLS FIRST"""

MEDIDAS_CONTROL_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT medidas_control,
       count(*) FILTER (WHERE recuperado = 'Recuperado') AS total_recuperados,
       count(*) AS total_casos,
       (count(*) FILTER (WHERE recuperado = 'Recuperado'))::DOUBLE / count(*) * 100
         AS porcentaje_recuperados
FROM joined_cases GROUP BY ALL ORDER BY medidas_control NULLS FIRST"""

EDAD_OCUPACION_UCI_SQL = f"""WITH {TRUSTED_TABLES_SQL}
SELECT fecha_reporte, avg(edad) AS edad_promedio, avg(ocupacion_uci) AS ocupacion_uci_promedio
FROM joined_cases GROUP BY ALL ORDER BY fecha_reporte"""
