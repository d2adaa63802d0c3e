"""Declared schemas of the raw and trusted tables.

Raw tables keep the source systems' own (Spanish) column names.  Trusted
tables use the business names the analyses group by.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Case record as landed from the open-data feed.
CASE_REPORT = T.StructType([
    T.StructField("id_de_caso", T.LongType()),
    T.StructField("fecha_reporte_web", T.StringType()),
    T.StructField("fecha_de_notificaci_n", T.StringType()),
    T.StructField("departamento", T.IntegerType()),
    T.StructField("departamento_nom", T.StringType()),
    T.StructField("ciudad_municipio", T.IntegerType()),
    T.StructField("ciudad_municipio_nom", T.StringType()),
    T.StructField("edad", T.IntegerType()),
    T.StructField("unidad_medida", T.IntegerType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("fuente_tipo_contagio", T.StringType()),
    T.StructField("ubicacion", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("recuperado", T.StringType()),
    T.StructField("fecha_inicio_sintomas", T.StringType()),
    T.StructField("fecha_diagnostico", T.StringType()),
    T.StructField("fecha_recuperado", T.StringType()),
    T.StructField("fecha_muerte", T.StringType()),
    T.StructField("tipo_recuperacion", T.StringType()),
    T.StructField("per_etn_", T.IntegerType()),
    T.StructField("nom_grupo_", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CASE_COLUMNS = [f.name for f in CASE_REPORT.fields if f.name != "ingested_at"]

# One raw JSON record of a feed page.
FEED_RECORD = T.StructType([
    T.StructField("page_no", T.LongType()),
    T.StructField("row_in_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Daily indicator row from the operational database.
INDICATOR_RAW = T.StructType([
    T.StructField("fecha", T.StringType()),
    T.StructField("casos_positivos", T.LongType()),
    T.StructField("pruebas_realizadas", T.LongType()),
    T.StructField("personas_vacunadas", T.LongType()),
    T.StructField("ocupacion_uci", T.DoubleType()),
    T.StructField("tasa_transmision", T.DoubleType()),
    T.StructField("medidas_control", T.StringType()),
])

TRUSTED_CASES = T.StructType([
    T.StructField("fecha_reporte", T.DateType()),
    T.StructField("departamento_id", T.IntegerType()),
    T.StructField("departamento_nombre", T.StringType()),
    T.StructField("municipio_id", T.IntegerType()),
    T.StructField("municipio_nombre", T.StringType()),
    T.StructField("edad", T.IntegerType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("recuperado", T.StringType()),
    T.StructField("fecha_inicio_sintomas", T.DateType()),
    T.StructField("fecha_diagnostico", T.DateType()),
    T.StructField("fecha_recuperacion", T.DateType()),
    T.StructField("fecha_muerte", T.DateType()),
])

TRUSTED_INDICATORS = T.StructType([
    T.StructField("fecha_reporte", T.DateType()),
    T.StructField("pruebas_realizadas", T.LongType()),
    T.StructField("personas_vacunadas", T.LongType()),
    T.StructField("ocupacion_uci", T.DoubleType()),
    T.StructField("tasa_transmision", T.DoubleType()),
    T.StructField("medidas_control", T.StringType()),
])

# Case columns the trusted table does not keep.
CASE_DROP = [
    "id_de_caso", "fecha_de_notificaci_n", "unidad_medida", "fuente_tipo_contagio",
    "ubicacion", "estado", "tipo_recuperacion", "per_etn_", "nom_grupo_",
]

# Indicator columns the trusted table does not keep.
INDICATOR_DROP = ["casos_positivos"]

# Source names renamed to business names; shared by both tables.
RENAMES = {
    "fecha": "fecha_reporte",
    "fecha_reporte_web": "fecha_reporte",
    "departamento": "departamento_id",
    "departamento_nom": "departamento_nombre",
    "ciudad_municipio": "municipio_id",
    "ciudad_municipio_nom": "municipio_nombre",
    "fecha_recuperado": "fecha_recuperacion",
}

# The outcome text that marks a recovered case.
RECOVERED = "Recuperado"

# Marker written into missing text values.
MISSING = "N/A"


def column_types(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}
