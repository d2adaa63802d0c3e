"""Physical-plan checks: analyses stay on built-in expressions and the
cleaning job shuffles only as often as its semantics require."""

from __future__ import annotations

import pytest

from epiflow import jobs
from epiflow.plans.analyses import ANALYSIS_NAMES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSIS_NAMES)
def test_analyses_use_no_python_udf(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, small_root):
    plan = _plan(jobs.casos_por_sexo(spark, small_root))
    assert "PushedFilters: [IsNotNull(id_de_caso)" in plan
    assert "nom_grupo_" not in plan


def test_join_side_is_never_broadcast_by_estimate(spark, small_root):
    plan = _plan(jobs.trusted_cases(spark, small_root))
    assert "BroadcastHashJoin" not in plan
