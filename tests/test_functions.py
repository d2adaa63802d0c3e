"""Column expressions on small invented inputs, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiflow.functions import (
    age_band, age_in_years, days_between, normalize_header, parse_date, percentage,
    result_label, result_name, split_item, week_start,
)
from epiflow.functions.text import name_key


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_accepts_year_first_forms(spark):
    got = _one(spark, parse_date, ["2020-03-06 10:00:00", "2020-03-06T10:00:00.000",
                                   " 2020-03-06", "2020-3-6", "2020-03-06\t"])
    assert got == [dt.date(2020, 3, 6)] * 5


def test_parse_date_rejects_other_text(spark):
    got = _one(spark, parse_date, ["N/A", "", "2020-02-30", "6/3/2020 0:00:00", "sin dato",
                                   "2020", "2020-03", "12020-03-01", "2020-03-06x", None,
                                   "0000-00-00 00:00:00"])
    assert got == [None] * 11


def test_parse_date_day_first_is_opt_in(spark):
    got = _one(spark, lambda c: parse_date(c, ("d/M/yyyy",)), ["6/3/2020 0:00:00"])
    assert got == [dt.date(2020, 3, 6)]


def test_days_and_weeks(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 1), dt.date(2021, 2, 24)),
                                (dt.date(2021, 3, 7), None)], "a date, b date")
    rows = df.select(days_between("a", "b"), week_start("a")).collect()
    assert [tuple(r) for r in rows] == [(-5, dt.date(2021, 3, 1)), (None, dt.date(2021, 3, 1))]


def test_percentage_divides_first_and_handles_zero(spark):
    df = spark.createDataFrame([(2, 3), (1, 0), (None, 4)], "p long, t long")
    got = [r[0] for r in df.select(percentage("p", "t")).collect()]
    assert got[0] == (2 / 3) * 100 and got[1] is None and got[2] is None


def test_age_bands(spark):
    df = spark.createDataFrame([(35, 1), (130, 2), (400, 3), (5, None), (110, 1)],
                               "edad int, unidad int")
    got = [r[0] for r in df.select(age_band(age_in_years("edad", "unidad"))).collect()]
    assert got == [30, 10, 0, None, 110]


def test_normalize_header():
    assert [normalize_header(h) for h in ["Fecha Diagnóstico", "AÑO", " Edad ", "per_etn_"]] \
        == ["fecha_diagnostico", "ano", "edad", "per_etn_"]


def test_split_item_out_of_range_is_null(spark):
    got = _one(spark, lambda c: split_item(c, " ", 1), ["2020-01-01 00:00", "2020-01-01", ""])
    assert got == ["00:00", None, None]


def test_result_name_and_label(spark):
    names = ["casos_por_dia"]
    df = spark.createDataFrame([("x/casos_por_dia/part-0.csv",),
                                ("x/dataframescasos_por_dia/part-0.csv",)], "p string")
    rows = df.select(result_name("p", names).alias("n")).withColumn(
        "q", result_label(F.col("n"), F.lit("x/y/extra.csv"), {"casos_por_dia": "Q?"})).collect()
    assert [tuple(r) for r in rows] == [("casos_por_dia", "Q?"),
                                        (None, "Análisis adicional: extra.csv")]


def test_name_key_ignores_case_accents_and_space(spark):
    got = _one(spark, name_key, ["  Bogotá ", "BOGOTA", "bogotá", None])
    assert got == ["BOGOTA", "BOGOTA", "BOGOTA", None]


@pytest.mark.parametrize("value", ["27", "27.0", "-3", "27.5", "x", "", None])
def test_integer_text(spark, value):
    from epiflow.sources.feed import integer_from_text
    df = spark.createDataFrame([(value,)], "v string")
    got = df.select(integer_from_text(F.col("v"), "int")).collect()[0][0]
    expected = {"27": 27, "27.0": 27, "-3": -3}.get(value)
    assert got == expected
