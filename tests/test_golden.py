"""The twelve analyses, in DataFrame and SQL form, on the hand-checked
landing folder of tests/golden.py."""

from __future__ import annotations

import datetime as dt

import pytest

from epiflow import jobs
from epiflow.plans.views import SQL_ANALYSES

D = dt.date

EXPECTED = {
    "casos_por_ubicacion": [("NORTE", "ALFA", 3), ("SUR", "ALFA", 2), ("SUR", "BETA", 2)],
    "casos_por_dia": [(D(2021, 3, 1), 3), (D(2021, 3, 2), 2), (None, 1), (D(2021, 3, 3), 1)],
    "casos_por_edad": [(30, 3), (None, 1), (40, 1), (60, 1), (80, 1)],
    "casos_por_sexo": [("F", 3), ("M", 2), ("N/A", 1), ("f", 1)],
    "recuperacion_por_sexo": [("F", 3, 3, 100.0), ("M", 1, 2, 50.0), ("N/A", 0, 1, 0.0),
                              ("f", 0, 1, 0.0)],
    "tasa_recuperacion_departamento": [("NORTE", 2), ("SUR", 2)],
    "mortalidad_municipios": [("BETA", 1, 2, 50.0), ("ALFA", 1, 5, 20.0)],
    "tiempos_promedio": [(3.3333333333333335, 13.75)],
    "estadisticas_recuperacion_municipios": [("BETA", None, None), ("ALFA", 17.5, 10)],
    "transmision_vacunacion": [(0.75, 4000.0, 2), (1.25, 1400.0, 5)],
    "medidas_control": [("Cuarentena", 2, 3, 200 / 3), ("N/A", 2, 2, 100.0),
                        ("Ninguna", 2, 2, 100.0)],
    "edad_ocupacion_uci": [(D(2021, 3, 1), 40.0, 50.0), (D(2021, 3, 2), 40.0, 65.0)],
}


def _same(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-12)
            else:
                assert a == b


@pytest.mark.parametrize("name", list(EXPECTED))
def test_analysis_rows(spark, golden_root, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, golden_root).collect()]
    _same(got, EXPECTED[name])


@pytest.mark.parametrize("name", SQL_ANALYSES)
def test_sql_form_matches(spark, golden_root, name):
    got = [tuple(r) for r in getattr(jobs, f"sql_{name}")(spark, golden_root).collect()]
    _same(got, EXPECTED[name])


def test_cleaning_counts(spark, golden_root):
    assert jobs.trusted_row_counts(spark, golden_root).collect()[0].asDict() == {
        "cases": 7, "indicators": 4, "joined": 7}
    audit = jobs.duplicate_audit_cases(spark, golden_root).collect()[0].asDict()
    # 9 current-version rows (case 5 landed twice), 7 after merging repeats.
    assert audit == {"rows_before": 9, "rows_after": 7, "repeats": 2}


def test_invariants(spark, golden_root):
    total = jobs.trusted_row_counts(spark, golden_root).collect()[0]["cases"]
    for name in ["casos_por_ubicacion", "casos_por_dia", "casos_por_edad", "casos_por_sexo"]:
        assert sum(r["count"] for r in getattr(jobs, name)(spark, golden_root).collect()) == total
    recovered = sum(r["casos_recuperados"]
                    for r in jobs.recuperacion_por_sexo(spark, golden_root).collect())
    assert recovered == sum(r["count"] for r in
                            jobs.tasa_recuperacion_departamento(spark, golden_root).collect())
