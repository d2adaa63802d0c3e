"""SQL over saved CSV files, checked against the typed tables.

The CSV zone holds the trusted tables as text, for tools that read nothing else.  This saves
both, names the files as SQL views, answers the twelve analyses in SQL over them and compares
each answer with that of the typed tables, key by key.  The views are cached meanwhile, so
that the text is parsed once and not by every analysis.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.operators.columns import fill_missing
from epiflow.plans import views
from epiflow.plans.publish import compute_analyses
from epiflow.schemas import MISSING, TRUSTED_CASES, TRUSTED_INDICATORS
from epiflow.sources.files import csv_view, write_snapshot

# What identifies a row of each analysis; the rest are values.
KEYS = {
    "casos_por_ubicacion": ["departamento_nombre", "municipio_nombre"],
    "casos_por_dia": ["fecha_reporte"], "casos_por_edad": ["edad"], "casos_por_sexo": ["sexo"],
    "recuperacion_por_sexo": ["sexo"], "tasa_recuperacion_departamento": ["departamento_nombre"],
    "mortalidad_municipios": ["municipio_nombre"], "tiempos_promedio": [],
    "estadisticas_recuperacion_municipios": ["municipio_nombre"], "transmision_vacunacion": ["tasa_transmision"],
    "medidas_control": ["medidas_control"], "edad_ocupacion_uci": ["fecha_reporte"],
}


def typed_view(spark: SparkSession, name: str, source: str, schema: T.StructType) -> DataFrame:
    """A view ``name`` that gives the text columns of ``source`` their types.  Missing text is
    marked, as in the trusted tables."""
    columns = ", ".join(
        f"coalesce(`{f.name}`, '{MISSING}') AS `{f.name}`" if isinstance(f.dataType, T.StringType)
        else f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {columns} FROM `{source}`")
    return spark.table(name)


def _same(left: Column, right: Column, kind: T.DataType, tolerance: float) -> Column:
    if not isinstance(kind, (T.DoubleType, T.FloatType)):
        return left.eqNullSafe(right)
    near = F.abs(left - right) <= tolerance * F.greatest(F.abs(left), F.abs(right))
    return left.eqNullSafe(right) | F.coalesce(near, F.lit(False))


def differing_keys(left: DataFrame, right: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """One row: ``row_count`` of ``left`` and ``differing_rows``, the keys that only one of both has
    or that have different values.  Null keys are equal, as are null values, and floating-point
    numbers within the relative ``tolerance``.  ``keys`` identify a row; without any, both have one row."""
    packed = lambda df, side: df.select(F.struct(F.lit(0).alias("_"), *keys).alias("key"), F.struct("*").alias(side))
    # A struct is never null, so null keys meet in an ordinary, shuffled join.
    both = packed(left, "left").join(packed(right, "right"), "key", "full_outer")
    same = [_same(F.col("left")[f.name], F.col("right")[f.name], f.dataType, tolerance)
            for f in left.schema.fields if f.name not in keys]
    equal = F.col("left").isNotNull() & F.col("right").isNotNull() & reduce(lambda a, b: a & b, same, F.lit(True))
    return both.agg(F.count("left").alias("row_count"), F.count_if(~equal).alias("differing_rows"))


def sql_over_csv_zone(spark: SparkSession, cases: DataFrame, indicators: DataFrame, zone: str) -> DataFrame:
    """Saves both trusted tables as CSV and answers all analyses from the files; returns
    ``result``, ``row_count`` and ``differing_rows``, which is 0 unless the files lost something."""
    typed, from_csv = {}, []
    for name, table, schema in ((views.CASES_VIEW, cases, TRUSTED_CASES),
                                (views.INDICATORS_VIEW, indicators, TRUSTED_INDICATORS)):
        typed[name] = spark.read.parquet(write_snapshot(table, zone, "trusted_typed", name))
        saved = write_snapshot(fill_missing(typed[name], as_text=True), zone, "trusted_csv", name, format="csv")
        csv_view(spark, f"{name}_csv", saved, missing=MISSING)
        from_csv.append(typed_view(spark, f"{name}_from_csv", f"{name}_csv", schema).cache())
    try:
        views.register_views(spark, *from_csv)
        expected = compute_analyses(typed[views.CASES_VIEW], typed[views.INDICATORS_VIEW])
        rows = [differing_keys(spark.table(name), expected[name], keys).select(F.lit(name).alias("result"), "*")
                for name, keys in KEYS.items()]
        found = reduce(DataFrame.unionByName, rows)
        return spark.createDataFrame(found.collect(), found.schema)     # one row per analysis
    finally:
        for view in from_csv:
            view.unpersist()
