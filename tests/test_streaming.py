"""Streaming jobs: files landing over several runs with one checkpoint give
the same answer as one batch query over everything, with no record counted
twice after a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from epiflow import jobs
from epiflow.operators.versions import current_versions
from epiflow.sources import tables
from epiflow.sources.buckets import merge_log
from epiflow.streaming import cases as case_streams


def _land_in_parts(spark, root, landing, parts=3):
    raw = tables.case_reports(spark, root)
    bounds = raw.selectExpr(*[f"percentile_approx(ingested_at, {i / parts})"
                              for i in range(1, parts)]).first()
    edges = [None, *bounds, None]
    for i in range(parts):
        part = raw
        if edges[i] is not None:
            part = part.where(F.col("ingested_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("ingested_at") <= edges[i + 1])
        yield part, f"{landing}/part={i}"


def test_restarted_streams_match_batch_answers(spark, small_root, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    parts = list(_land_in_parts(spark, small_root, landing))
    # First run sees two parts; after a "stop", the last part lands and the
    # jobs restart from their checkpoints.
    for part, path in parts[:2]:
        part.write.parquet(path)
    case_streams.run_current_case_status(spark, landing + "/*", state, max_files_per_trigger=1)
    case_streams.run_landed_cases_per_day(spark, landing + "/*", state)
    parts[2][0].write.parquet(parts[2][1])
    case_streams.run_current_case_status(spark, landing + "/*", state, max_files_per_trigger=1)
    case_streams.run_landed_cases_per_day(spark, landing + "/*", state)

    raw = tables.case_reports(spark, small_root)
    expected = current_versions(raw).collect()
    got = case_streams.current_case_table(spark, state).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)

    per_day = {r["report_date"]: (r["records"], r["cases"])
               for r in case_streams.landed_cases_per_day_table(spark, state).collect()}
    distinct = raw.select("id_de_caso", "ingested_at").distinct().count()
    assert sum(v[0] for v in per_day.values()) == distinct


@pytest.mark.parametrize("job, table", [
    (jobs.stream_landed_cases_per_day, tables.CASE_REPORTS), (jobs.stream_deaths_with_late_cutoff, tables.CASE_REPORTS),
    (jobs.stream_current_case_status, tables.CASE_REPORTS), (jobs.stream_feed_ingest, tables.FEED_RECORDS)])
def test_streams_read_folders_and_resume(spark, small_root, tmp_path, job, table):
    whole = spark.read.parquet(f"{small_root}/{table}.parquet")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    expected = job(spark, small_root)
    halves = [whole.where(f"pmod(xxhash64(*), 2) = {i}") for i in (0, 1)]
    for half in halves:
        half.coalesce(2).write.mode("append").parquet(f"{landing}/{table}.parquet")
        got = job(spark, landing, state)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_a_small_batch_rewrites_few_buckets(spark, golden_root, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    raw = tables.case_reports(spark, golden_root)
    raw.write.parquet(f"{landing}/first")
    case_streams.run_current_case_status(spark, landing + "/*", state)
    older = raw.where("id_de_caso = 4").withColumn("ingested_at", F.expr("ingested_at - interval 1 day"))
    newer = raw.where("id_de_caso = 6").withColumn("ingested_at", F.expr("ingested_at + interval 1 day"))
    older.unionByName(newer).withColumn("recuperado", F.lit("Activo")).write.parquet(f"{landing}/second")
    case_streams.run_current_case_status(spark, landing + "/*", state)
    before, after = [r["folders"] for r in merge_log(spark, f"{state}/current").orderBy("version").collect()]
    assert 1 <= len([b for b in after if after[b] != before.get(b)]) <= 2 < len(before)
    stored = case_streams.current_case_table(spark, state).collect()
    assert sorted(r["id_de_caso"] for r in stored) == list(range(1, 9))
    assert {r["id_de_caso"] for r in stored if r["recuperado"] == "Activo"} == {6}
