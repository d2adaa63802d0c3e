"""SQL surface: the trusted tables, intermediate steps and nine analyses as
named temporary views, for analysts who work in SQL.

The view texts below are Spark SQL.  They state the same results as the
DataFrame analyses in :mod:`epiflow.plans.analyses` (including the exact
lower median from a per-municipality histogram of days) and tests check that
the two forms agree row for row.  Views are lazy: registering them runs no
job, and Spark inlines them into each query that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASES_VIEW = "trusted_cases"
INDICATORS_VIEW = "trusted_indicators"

# Intermediate views, in dependency order.
INTERMEDIATE_VIEWS = {
    "casos_recuperados": f"""
        SELECT * FROM {CASES_VIEW} WHERE recuperado = 'Recuperado'""",
    "duraciones_casos": f"""
        SELECT *,
               datediff(fecha_diagnostico, fecha_inicio_sintomas) AS dias_sintomas_diagnostico,
               datediff(fecha_recuperacion, fecha_diagnostico) AS dias_diagnostico_recuperacion,
               datediff(fecha_recuperacion, fecha_inicio_sintomas) AS dias_recuperacion
        FROM {CASES_VIEW}""",
    "histograma_dias_recuperacion": """
        SELECT municipio_nombre, dias_recuperacion, count(*) AS casos,
               sum(CASE WHEN dias_recuperacion IS NOT NULL THEN count(*) ELSE 0 END)
                 OVER (PARTITION BY municipio_nombre) AS total_municipio,
               sum(CASE WHEN dias_recuperacion IS NOT NULL THEN count(*) ELSE 0 END)
                 OVER (PARTITION BY municipio_nombre ORDER BY dias_recuperacion ASC NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acumulado
        FROM duraciones_casos
        GROUP BY municipio_nombre, dias_recuperacion""",
}

# The nine analyses available in SQL, by published name.
RESULT_VIEWS = {
    "casos_por_ubicacion": f"""
        SELECT departamento_nombre, municipio_nombre, count(*) AS count
        FROM {CASES_VIEW} GROUP BY departamento_nombre, municipio_nombre
        ORDER BY count DESC, departamento_nombre, municipio_nombre""",
    "casos_por_dia": f"""
        SELECT fecha_reporte, count(*) AS count FROM {CASES_VIEW}
        GROUP BY fecha_reporte ORDER BY count DESC, fecha_reporte""",
    "casos_por_edad": f"""
        SELECT edad, count(*) AS count FROM {CASES_VIEW}
        GROUP BY edad ORDER BY count DESC, edad""",
    "casos_por_sexo": f"""
        SELECT sexo, count(*) AS count FROM {CASES_VIEW} GROUP BY sexo ORDER BY sexo""",
    "recuperacion_por_sexo": f"""
        SELECT sexo,
               count_if(recuperado = 'Recuperado') AS casos_recuperados,
               count(*) AS total_casos,
               try_divide(CAST(count_if(recuperado = 'Recuperado') AS DOUBLE), count(*)) * 100.0D
                 AS porcentaje_recuperacion
        FROM {CASES_VIEW} GROUP BY sexo ORDER BY sexo""",
    "tasa_recuperacion_departamento": """
        SELECT departamento_nombre, count(*) AS count FROM casos_recuperados
        GROUP BY departamento_nombre ORDER BY count DESC, departamento_nombre""",
    "mortalidad_municipios": f"""
        SELECT municipio_nombre,
               count_if(fecha_muerte IS NOT NULL) AS total_muertes,
               count(*) AS total_casos,
               try_divide(CAST(count_if(fecha_muerte IS NOT NULL) AS DOUBLE), count(*)) * 100.0D
                 AS porcentaje_mortalidad
        FROM {CASES_VIEW} GROUP BY municipio_nombre
        ORDER BY porcentaje_mortalidad DESC, municipio_nombre""",
    "tiempos_promedio": """
        SELECT avg(dias_sintomas_diagnostico) AS promedio_dias_sintomas_diagnostico,
               avg(dias_diagnostico_recuperacion) AS promedio_dias_diagnostico_recuperacion
        FROM duraciones_casos""",
    "estadisticas_recuperacion_municipios": """
        SELECT municipio_nombre,
               try_divide(CAST(sum(CAST(dias_recuperacion AS BIGINT) * casos) AS DOUBLE),
                          sum(CASE WHEN dias_recuperacion IS NOT NULL THEN casos END))
                 AS promedio_dias_recuperacion,
               CAST(min(CASE WHEN dias_recuperacion IS NOT NULL
                              AND acumulado >= ceil(0.5D * total_municipio)
                             THEN dias_recuperacion END) AS INT) AS mediana_dias_recuperacion
        FROM histograma_dias_recuperacion GROUP BY municipio_nombre
        ORDER BY promedio_dias_recuperacion ASC NULLS FIRST, municipio_nombre""",
}

SQL_ANALYSES = list(RESULT_VIEWS)

# The three analyses that also need the indicators.
JOINED_VIEWS = {
    "transmision_vacunacion": f"""
        SELECT tasa_transmision, avg(personas_vacunadas) AS promedio_vacunados, count(*) AS total_registros
        FROM {CASES_VIEW} JOIN {INDICATORS_VIEW} USING (fecha_reporte)
        GROUP BY tasa_transmision ORDER BY tasa_transmision""",
    "medidas_control": f"""
        SELECT medidas_control, count_if(recuperado = 'Recuperado') AS total_recuperados, count(*) AS total_casos,
               count_if(recuperado = 'Recuperado') / count(*) * 100.0D AS porcentaje_recuperados
        FROM {CASES_VIEW} JOIN {INDICATORS_VIEW} USING (fecha_reporte)
        GROUP BY medidas_control ORDER BY medidas_control""",
    "edad_ocupacion_uci": f"""
        SELECT fecha_reporte, avg(edad) AS edad_promedio, avg(ocupacion_uci) AS ocupacion_uci_promedio
        FROM {CASES_VIEW} JOIN {INDICATORS_VIEW} USING (fecha_reporte)
        GROUP BY fecha_reporte ORDER BY fecha_reporte""",
}


def register_views(spark: SparkSession, cases: DataFrame,
                   indicators: DataFrame | None = None) -> list[tuple[str, str]]:
    """Registers (or replaces) the trusted tables, the intermediate views and
    the result views, twelve with indicators and nine without; returns (view name, kind) pairs in order."""
    registered = []
    cases.createOrReplaceTempView(CASES_VIEW)
    registered.append((CASES_VIEW, "table"))
    if indicators is not None:
        indicators.createOrReplaceTempView(INDICATORS_VIEW)
        registered.append((INDICATORS_VIEW, "table"))
    for name, text in INTERMEDIATE_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
        registered.append((name, "intermediate"))
    joined = JOINED_VIEWS if indicators is not None else {}
    for name, text in {**RESULT_VIEWS, **joined}.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
        registered.append((name, "result"))
    return registered


def sql_analysis(spark: SparkSession, cases: DataFrame, name: str) -> DataFrame:
    """One of the nine analyses, produced by SQL over the registered views."""
    if name not in RESULT_VIEWS:
        raise KeyError(f"no SQL form for {name!r}")
    register_views(spark, cases)
    return spark.sql(f"SELECT * FROM {name}")


def view_catalog(spark: SparkSession, registered: list[tuple[str, str]]) -> DataFrame:
    """Registered views with their kind and column names (schemas only)."""
    rows = [(name, kind, spark.table(name).columns) for name, kind in registered]
    return spark.createDataFrame(rows, "view_name string, kind string, columns array<string>")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of a table or view, in order."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
