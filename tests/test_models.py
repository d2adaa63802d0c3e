"""Approximate answers and models, checked against exact answers, held-out
accuracy or their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from epiflow import jobs
from epiflow.plans.cohorts import current_cases, stratified_case_sample
from epiflow.sources import tables


@pytest.fixture(scope="module")
def mid_root(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_distinct_within_bounds(spark, mid_root):
    raw = tables.case_reports(spark, mid_root)
    exact = {r[0]: r[1] for r in raw.groupBy("departamento")
             .agg(F.countDistinct("id_de_caso")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_distinct_cases_by_department(spark, mid_root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 100 else 0.1 * n)


def test_approx_quartiles_within_rank_error(spark, mid_root):
    trusted = jobs.trusted_cases(spark, mid_root).where(F.col("edad").isNotNull())
    ages = {}
    for r in trusted.select("departamento_id", "edad").collect():
        ages.setdefault(r[0], []).append(r[1])
    for row in jobs.approx_age_quartiles_by_department(spark, mid_root).collect():
        values = sorted(ages[row["departamento_id"]])
        n = len(values)
        assert row["n"] == n and row["q25"] <= row["q50"] <= row["q75"]
        for p, q in [(0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])]:
            target = math.ceil(p * n)
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_top_municipalities_bounds(spark, mid_root):
    raw = tables.case_reports(spark, mid_root).where(F.col("ciudad_municipio").isNotNull())
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("ciudad_municipio").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_municipalities(spark, mid_root).collect()}
    assert len(got) <= 10
    assert {k for k, v in exact.items() if v > 0.05 * n} <= set(got)
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.005 * n and exact[k] >= 0.005 * n


def test_stratified_sample_is_repeatable_and_near_fraction(spark, mid_root):
    raw = tables.case_reports(spark, mid_root)
    first = stratified_case_sample(raw, 0.01, seed=5)
    again = stratified_case_sample(raw.repartition(7), 0.01, seed=5)
    assert sorted(r[0] for r in first.select("id_de_caso").collect()) == \
        sorted(r[0] for r in again.select("id_de_caso").collect())
    sizes = {r[0]: r[1] for r in current_cases(raw).groupBy("departamento").count().collect()}
    kept = {r[0]: r[1] for r in first.groupBy("departamento").count().collect()}
    for dept, size in sizes.items():
        assert abs(kept.get(dept, 0) - 0.01 * size) <= 4 * math.sqrt(0.0099 * size) + 1


def test_death_risk_model_held_out_quality(spark, data_dir):
    root = str(data_dir / "sf0.1")
    scored = jobs.death_risk_model(spark, root).cache()
    deaths = scored.where("died").count()
    assert deaths >= 200
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_death", labelCol="label").evaluate(
        scored.withColumn("label", F.col("died").cast("double")))
    assert auc >= 0.68
    mean_p, rate = scored.agg(F.avg("p_death"), F.avg(F.col("died").cast("double"))).first()
    assert abs(mean_p - rate) <= 0.2 * rate
    scored.unpersist()


def test_forecast_and_reproduction_shapes(spark, small_root):
    fc = jobs.daily_cases_forecast(spark, small_root)
    assert fc.where(F.col("forecast_cases") < 0).count() == 0
    assert fc.groupBy("departamento_id").count().where("count != 14").count() == 0
    rt = jobs.reproduction_number_by_department(spark, small_root)
    assert rt.where(F.col("r_effective") < 0).count() == 0


@pytest.mark.parametrize("job", [jobs.death_risk_model, jobs.recovery_days_model, jobs.municipality_profile_clusters])
def test_models_clean_the_cases_once(spark, small_root, job):
    assert not [f for f in job(spark, small_root).inputFiles() if "case_reports" in f]
