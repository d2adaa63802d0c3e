"""Refresh, manifest and incremental runs on the hand-checked landing folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiflow import jobs
from epiflow.plans import publish
from epiflow.plans.incremental import incremental_refresh
from epiflow.sources import tables
from epiflow.sources.buckets import merge_log


def _refresh(spark, root, zone, run_id):
    return publish.refresh(spark, tables.case_reports(spark, root), tables.indicators(spark, root),
                           zone, run_id)


def test_two_refreshes_publish_identical_results(spark, golden_root, tmp_path):
    first = _refresh(spark, golden_root, str(tmp_path), "a")
    second = _refresh(spark, golden_root, str(tmp_path), "b")
    assert first.results == second.results
    assert len(first.results) == 12
    for name in first.results:
        a = spark.read.csv(f"{first.refined}/{name}", header=True).collect()
        b = spark.read.csv(f"{second.refined}/{name}", header=True).collect()
        assert a == b
    assert spark.table("epiflow_results.casos_por_sexo").count() == 4


def test_manifest_sums_parts_and_names_unknown_results(spark, golden_root, tmp_path):
    run = _refresh(spark, golden_root, str(tmp_path), "m")
    extra = tmp_path / "m_extra"
    (spark.range(7).repartition(3).write.option("header", True)
     .csv(f"{run.refined}/otro_resultado"))
    spark.createDataFrame([], "a int").coalesce(1).write.option("header", True) \
        .csv(f"{run.refined}/vacio")
    rows = {r["name"]: r for r in publish.result_manifest(spark, run.refined).collect()}
    assert rows["casos_por_sexo"]["row_count"] == 4
    assert rows["casos_por_sexo"]["columns"] == ["sexo", "count"]
    assert rows["tiempos_promedio"]["row_count"] == 1
    unknown = [r for n, r in rows.items() if r["row_count"] == 7]
    assert len(unknown) == 1 and unknown[0]["question"].startswith("Análisis adicional: part-")
    empty = [r for n, r in rows.items() if r["columns"] == ["a"]]
    assert len(empty) == 1 and empty[0]["row_count"] == 0
    assert not extra.exists()


def test_incremental_runs_match_a_full_load(spark, small_root, tmp_path):
    raw = tables.case_reports(spark, small_root)
    inds = tables.indicators(spark, small_root)
    cutoff = raw.selectExpr("percentile_approx(ingested_at, 0.5)").first()[0]
    state = str(tmp_path / "state")
    incremental_refresh(spark, raw.where(raw.ingested_at <= cutoff), inds, state)
    log = incremental_refresh(spark, raw, inds, state).collect()
    assert [r["version"] for r in log] == [1, 2]
    full = incremental_refresh(spark, raw, inds, str(tmp_path / "full")).collect()
    assert log[-1]["current_cases"] == full[-1]["current_cases"]
    assert log[-1]["trusted_cases"] == full[-1]["trusted_cases"]
    again = incremental_refresh(spark, raw, inds, state).collect()
    assert [r["version"] for r in again] == [1, 2]


def test_incremental_keeps_late_records_of_the_same_landing_time(spark, small_root, tmp_path):
    raw = spark.read.parquet(f"{small_root}/case_reports.parquet").dropDuplicates(["id_de_caso"])
    inds = spark.read.parquet(f"{small_root}/indicators.parquet")
    same = raw.orderBy("id_de_caso").limit(4).withColumn("ingested_at", F.lit("2024-01-01").cast("timestamp"))
    first = same.orderBy("id_de_caso").limit(3)
    state = str(tmp_path / "late")
    assert incremental_refresh(spark, raw.limit(0), inds, state).count() == 1
    incremental_refresh(spark, first, inds, state)
    log = incremental_refresh(spark, same, inds, state).collect()
    assert [r["new_records"] for r in log] == [0, 3, 1]
    assert log[-1]["current_cases"] == 4
    assert len(incremental_refresh(spark, same, inds.limit(5), state).collect()) == 4


def test_failed_registration_keeps_the_earlier_results(spark, golden_root, tmp_path, monkeypatch):
    run = _refresh(spark, golden_root, str(tmp_path), "good")
    before = {n: spark.table(f"epiflow_results.{n}").collect() for n in run.results}
    schemas = {n: spark.table(f"epiflow_results.{n}").schema for n in run.results}
    register, calls = publish._register, []

    def fails_once(*args):
        calls.append(args)
        if len(calls) == 6:
            raise OSError("made up for the test")
        register(*args)

    monkeypatch.setattr(publish, "_register", fails_once)
    with pytest.raises(OSError):
        publish.register_results(spark, str(tmp_path / "nothing"), schemas)
    assert {n: spark.table(f"epiflow_results.{n}").collect() for n in run.results} == before


def test_manifest_counts_folders_with_equal_file_names(spark, tmp_path):
    for folder, rows in (("one", 2), ("two", 5)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "data.csv").write_text("a\n" + "1\n" * rows)
    got = publish.result_manifest(spark, str(tmp_path)).collect()
    assert sorted(r["row_count"] for r in got) == [2, 5]


def test_merge_notes_skipped_feed_records(spark, small_root, tmp_path):
    table = str(tmp_path / "current")
    once = jobs.merge_feed_into_cases(spark, small_root, table)
    again = jobs.merge_feed_into_cases(spark, small_root, table)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    assert [r["note"].count('"malformed": ') for r in merge_log(spark, table).collect()] == [1, 1]


def test_text_export_cleans_the_cases_once(spark, golden_root):
    assert not [f for f in jobs.export_trusted_cases_text(spark, golden_root).inputFiles() if "case_reports" in f]
