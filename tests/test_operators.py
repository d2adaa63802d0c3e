"""Generic operators on small invented tables, compared with brute force."""

from __future__ import annotations

import collections
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiflow import jobs
from epiflow.operators.aggregates import (
    discrete_stats_by, duplicate_audit, null_audit_paired, pearson,
)
from epiflow.operators.columns import apply_names, fill_missing, normalize_headers
from epiflow.operators.joins import bounded_broadcast
from epiflow.operators.sketches import heavy_hitters
from epiflow.operators.versions import current_versions, latest_rows
from epiflow.sources import tables


def test_normalize_headers_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Año` int, ano int")
    with pytest.raises(ValueError, match="ano"):
        normalize_headers(df)


def test_apply_names_rejects_collisions_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "fecha string, fecha_reporte_web string")
    with pytest.raises(ValueError):
        apply_names(df, {"fecha": "fecha_reporte", "fecha_reporte_web": "fecha_reporte"})
    assert apply_names(df, {"missing": "x"}).columns == df.columns


def test_fill_missing_keeps_types_unless_text(spark):
    import datetime as dt
    df = spark.createDataFrame([(None, None, None), ("a", 1, dt.date(2020, 1, 2))],
                               "s string, i int, d date")
    assert [tuple(r) for r in fill_missing(df).collect()] == [
        ("N/A", None, None), ("a", 1, dt.date(2020, 1, 2))]
    assert [tuple(r) for r in fill_missing(df, as_text=True).collect()] == [
        ("N/A", "N/A", "N/A"), ("a", "1", "2020-01-02")]


def test_duplicate_audit_counts_null_rows_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (None, None)], "a int, b string")
    assert duplicate_audit(df).collect()[0].asDict() == {
        "rows_before": 4, "rows_after": 3, "repeats": 1}


def test_null_audit_paired(spark):
    df = spark.createDataFrame([(None,), ("x",), ("",)], "s string")
    out = null_audit_paired(df, [("s", F.col("s"), F.coalesce("s", F.lit("N/A")))]).collect()
    assert [tuple(r) for r in out] == [("s", 1, 0)]


def _lower_quantile(values, p):
    values = sorted(values)
    if not values:
        return None
    import math
    return values[max(math.ceil(p * len(values)), 1) - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-20, 40))), max_size=60))
def test_discrete_stats_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r["k"]: (r["n"], r["mean"], r["median"], r["q25"])
           for r in discrete_stats_by(df, ["k"], "v", quantiles={"q25": 0.25}).collect()}
    groups = collections.defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        present = [v for v in vals if v is not None]
        n, mean, median, q25 = got[k]
        assert n == len(present)
        assert median == _lower_quantile(present, 0.5)
        assert q25 == _lower_quantile(present, 0.25)
        assert (mean is None) == (not present)
        if present:
            assert mean == pytest.approx(sum(present) / len(present))


def test_latest_rows_keeps_copies_and_current_versions_one_row(spark):
    rows = [(1, 1, "old"), (1, 5, "new"), (1, 5, "new"), (2, 3, "only"), (3, 2, None)]
    df = spark.createDataFrame(rows, "id long, t int, v string")
    latest = sorted(tuple(r) for r in latest_rows(df, "id", "t").collect())
    assert latest == [(1, 5, "new"), (1, 5, "new"), (2, 3, "only"), (3, 2, None)]
    current = sorted((tuple(r) for r in current_versions(df, "id", ["t"]).collect()),
                     key=lambda r: r[0])
    assert current == [(1, 5, "new"), (2, 3, "only"), (3, 2, None)]


def test_latest_rows_that_meet_a_condition(spark):
    rows = [(1, 1, None), (1, 5, "new"), (2, 1, "old"), (2, 3, None), (2, 3, None), (3, 2, None), (None, 9, None)]
    df = spark.createDataFrame(rows, "id long, t int, v string")
    found = latest_rows(df, "id", "t", only=F.col("v").isNull())
    assert sorted((tuple(r) for r in found.collect()), key=str) == [(2, 3, None), (2, 3, None), (3, 2, None)]


def test_only_undated_cases_are_sorted_whole(spark, golden_root, capsys):
    jobs.missing_report_date_cases(spark, golden_root).explain("formatted")
    columns = re.search(r"\) Window\nInput \[\d+\]: (.*)", capsys.readouterr().out)[1]
    assert "ingested_at" in columns or "_landed" in columns
    assert "recuperado" not in columns


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    # A hot value with a third of the rows, a few warm ones and a long tail.
    values = [7] * 3000 + [11] * 900 + [13] * 600 + [rng.randint(100, 5000) for _ in range(4500)]
    values += [None] * 50
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "code int").repartition(4)
    got = {r["code"]: r["est_records"] for r in heavy_hitters(df, "code", k=50).collect()}
    n = sum(v is not None for v in values)
    exact = collections.Counter(v for v in values if v is not None)
    assert {7, 11, 13} <= set(got)
    for code, est in got.items():
        assert exact[code] - n / 51 <= est <= exact[code]
        assert exact[code] >= 0.005 * n


def test_pearson_edges(spark):
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert pearson(flat, "x", "y").collect()[0].asDict() == {"n": 2, "pearson_r": None}
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (None, 1.0)], "x double, y double")
    row = pearson(line, "x", "y").collect()[0]
    assert row["n"] == 2 and row["pearson_r"] == pytest.approx(1.0)


def test_bounded_broadcast_only_below_bound(spark):
    small = spark.range(10)
    assert "broadcast" in str(bounded_broadcast(small, 100)._jdf.queryExecution().logical())
    assert "broadcast" not in str(bounded_broadcast(small, 5)._jdf.queryExecution().logical())


def test_latest_rows_are_not_sorted_before_the_shuffle(spark, golden_root):
    latest = latest_rows(tables.case_reports(spark, golden_root))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("Exchange"):]
