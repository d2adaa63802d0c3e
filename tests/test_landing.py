"""Landing the feed, the CSV zone, and tables that are replaced or merged while others read them.
All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from epiflow import jobs
from epiflow.plans import csv_zone, history, incremental, landing
from epiflow.plans.merge import feed_versions, table_versions
from epiflow.schemas import CASE_REPORT, TRUSTED_CASES, TRUSTED_INDICATORS
from epiflow.sources import tables
from epiflow.sources.feed import feed_pages
from tests.golden import _CASES, T0, case_row

AWKWARD = ['a,b', '"quoted"', 'back\\slash\\', 'two\nlines', 'dos\r\nlines', 'old mac\rline', ' outer ', '\ttab', '#comment',
           "N/A", "'", '\\"', 'é ü', '""', "null"]


def write_pages(folder, pages):
    for i, records in enumerate(pages):
        (folder / f"{i}.json").write_text(records if isinstance(records, str) else json.dumps(records))
    return [(i, f"file://{folder}/{i}.json", None) for i in range(len(pages))]


@pytest.fixture
def feed(spark, tmp_path):
    def make(pages, drop=()):
        rows = [r for r in write_pages(tmp_path, pages) if r[0] not in drop]
        return spark.createDataFrame(rows, "page_no long, url string, records long")
    return make


def test_any_text_survives_the_snapshot(spark, tmp_path, feed):
    records = [{"id_de_caso": "1", "departamento_nom": text, "edad": "27.0", "other": "x"} for text in AWKWARD]
    records += [{"departamento_nom": ""}, {"departamento_nom": None}, {}, {"edad": "many"}, records[0]]
    trusted = landing.feed_to_trusted_cases(spark, feed([records[:4], [], records[4:]]), str(tmp_path / "zone"))
    rows = sorted((r["departamento_nombre"], r["edad"] or 0) for r in trusted.collect())
    assert rows == sorted([(text, 27) for text in AWKWARD] + [("N/A", 0)])
    assert trusted.schema == TRUSTED_CASES


def test_columns_count_by_name(spark):
    text = spark.createDataFrame([("Norte", "x", "5.0", "1")], ["departamento_nom", "new", "edad", "id_de_caso"])
    row = landing.typed_cases(text).first()
    assert (row["departamento_nom"], row["edad"], row["id_de_caso"], row["sexo"]) == ("Norte", 5, 1, None)


def test_pages_follow_from_the_number_of_records(spark, tmp_path):
    (tmp_path / "count.json").write_text('[{"count": "25"}]')
    pages = feed_pages(spark, "d", "s", 10, url="https://{domain}/{dataset}?limit={limit}&offset={offset}",
                       count_url=f"file://{tmp_path}/count.json").orderBy("page_no").collect()
    assert [tuple(p) for p in pages] == [(1, "https://d/s?limit=10&offset=0", 10), (2, "https://d/s?limit=10&offset=10", 10),
                                         (3, "https://d/s?limit=5&offset=20", 5)]


def test_csv_files_answer_like_the_typed_tables(spark, tmp_path):
    day = dt.date(2021, 3, 1)
    cases = [(day if i % 3 else None, i, text, i, text, i or None, text, "Recuperado", day, day, day, None)
             for i, text in enumerate([*AWKWARD, ""])]
    indicators = [(day, 5, 1000, 0.1 + 0.2, 1.25, text) for text in AWKWARD] + [(None, None, None, None, None, "")]
    result = csv_zone.sql_over_csv_zone(spark, spark.createDataFrame(cases, TRUSTED_CASES),
                                        spark.createDataFrame(indicators, TRUSTED_INDICATORS), str(tmp_path))
    found = {r["result"]: (r["row_count"], r["differing_rows"]) for r in result.collect()}
    assert len(found) == 12 and all(differ == 0 for _, differ in found.values()), found
    assert found["casos_por_ubicacion"][0] == found["casos_por_sexo"][0] == len(AWKWARD) + 1
    assert found["medidas_control"][0] == len(AWKWARD)


def test_sample_tables_answer_alike_from_csv(spark, golden_root, data_dir):
    for root in (golden_root, str(data_dir / "odd")):
        rows = jobs.sql_over_csv_zone(spark, root).collect()
        assert len(rows) == 12 and not any(r["differing_rows"] for r in rows), rows


def test_merged_cases_are_stored_with_zstd(spark, golden_root):
    stored = jobs.stream_current_case_status(spark, golden_root).inputFiles()
    assert stored and all(f.endswith(".zstd.parquet") for f in stored)


def test_refreshed_cases_are_stored_with_zstd(spark, golden_root, tmp_path):
    raw = [tables.read_table(spark, golden_root, name) for name in (tables.CASE_REPORTS, tables.INDICATORS)]
    incremental.incremental_refresh(spark, *raw, str(tmp_path))
    stored = list((tmp_path / "trusted" / "v000001" / "cases").glob("*.parquet"))
    assert stored and all(f.name.endswith(".zstd.parquet") for f in stored)


def test_saved_text_is_not_parsed_by_each_analysis(spark, golden_root, monkeypatch):
    parsed, compare = [], csv_zone.differing_keys

    def noted(left, right, keys):
        parsed.extend(f for f in left.inputFiles() if f.endswith(".csv"))
        return compare(left, right, keys)

    monkeypatch.setattr(csv_zone, "differing_keys", noted)
    assert jobs.sql_over_csv_zone(spark, golden_root).count() == 12
    assert parsed == []


def test_differences_are_counted_by_key(spark):
    schema = "k string, n long, x double"
    left = spark.createDataFrame([(None, 1, 1.0), ("a", 1, 1.0), ("b", 1, 1.0), ("c", 1, None), ("d", 1, 0.0)], schema)
    right = spark.createDataFrame([(None, 1, 1.0 + 1e-12), ("a", 2, 1.0), ("b", 1, 1.1), ("c", 1, None), ("e", 1, 0.0)], schema)
    assert tuple(csv_zone.differing_keys(left, right, ["k"]).first()) == (5, 4)
    assert tuple(csv_zone.differing_keys(left.limit(0), right, ["k"]).first()) == (0, 5)


def later(hours):
    return T0 + dt.timedelta(hours=hours)


def test_history_does_not_depend_on_the_order_of_landing(spark, tmp_path):
    one = _CASES[0]
    versions = [case_row(one, later(0), "Activo"), case_row(one, later(2), "Activo"), case_row(one, later(5)),
                case_row(_CASES[1], later(1)), case_row(_CASES[1], later(1))]
    late = [case_row(one, later(1), "Fallecido")]
    body = json.dumps({"id_de_caso": "1", "recuperado": "Activo"})
    feed = spark.createDataFrame([(1, 0, later(5), body), (1, 1, later(9), "{")],
                                 "page_no long, row_in_page int, fetched_at timestamp, body string")
    cases = lambda rows: table_versions(spark.createDataFrame(rows, CASE_REPORT))
    runs, once = str(tmp_path / "runs"), str(tmp_path / "once")
    for new in (cases(versions), feed_versions(feed), cases(late), cases(versions[:1]), cases([])):
        history.add_versions(spark, runs, new, buckets=4)
    history.add_versions(spark, once, cases(versions + late).unionByName(feed_versions(feed)), buckets=4)
    states = history.case_states(spark, runs)
    assert sorted(map(str, states.collect())) == sorted(map(str, history.case_states(spark, once).collect()))
    first = states.where("id_de_caso = 1").orderBy("valid_from").collect()
    assert [(r["recuperado"], r["edad"], r["is_current"]) for r in first] == [
        ("Activo", 30, False), ("Fallecido", 30, False), ("Activo", 30, False), ("Activo", None, True)]
    assert [r["valid_to"] for r in first[:-1]] == [r["valid_from"] for r in first[1:]]
    then = history.states_at(states, later(1).replace(tzinfo=dt.timezone.utc)).orderBy("id_de_caso").collect()
    assert [(r["id_de_caso"], r["recuperado"]) for r in then] == [(1, "Fallecido"), (2, "Recuperado")]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    from epiflow.sources.buckets import merge_into_buckets, read_buckets

    table, schema = str(tmp_path / "t"), spark.range(0).schema
    distinct = lambda rows: rows.distinct()
    assert len(merge_into_buckets(spark, table, spark.range(1000), "id", distinct, schema, buckets=16)) == 16
    assert len(merge_into_buckets(spark, table, spark.range(3), "id", distinct, schema)) <= 3
    assert len(merge_into_buckets(spark, table, spark.range(5000, 5001), "id", distinct, schema)) == 1
    assert read_buckets(spark, table, schema).count() == 1001
    with pytest.raises(Exception):
        merge_into_buckets(spark, table, spark.range(9), "id", lambda rows: rows.selectExpr("raise_error('stop') AS id"), schema)
    assert read_buckets(spark, table, schema).count() == 1001


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_merged_rows_are_shuffled_once(spark, tmp_path):
    from epiflow.sources.buckets import merge_into_buckets, read_buckets

    seen, schema = [], spark.range(0).schema
    combine = lambda rows: seen.append(rows.groupBy("id").count().select("id")) or seen[-1]
    merge_into_buckets(spark, str(tmp_path / "t"), spark.range(500), "id", combine, schema, buckets=8)
    assert exchanges(seen[0]) == 1 and "REPARTITION_BY_NUM" in seen[0]._jdf.queryExecution().executedPlan().toString()
    files = read_buckets(spark, str(tmp_path / "t"), schema).inputFiles()
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files}) == 8


def test_tables_dealt_by_another_hash_are_dealt_anew(spark, tmp_path):
    from epiflow.sources.buckets import merge_into_buckets, read_buckets

    table, schema = str(tmp_path / "t"), spark.range(0).schema
    spark.range(100).selectExpr("id", "cast(pmod(xxhash64(id), 4) as int) AS _bucket") \
         .write.partitionBy("_bucket").parquet(f"{table}/old")
    spark.createDataFrame([(1, 4, dict.fromkeys(range(4), "old"), "")],
                          "version long, buckets int, folders map<int,string>, note string").write.parquet(f"{table}/_merges")
    for new in (spark.range(0), spark.range(99, 101), spark.range(0, 100, 9)):
        merge_into_buckets(spark, table, new, "id", lambda rows: rows.distinct(), schema)
    assert sorted(r["id"] for r in read_buckets(spark, table, schema).collect()) == list(range(101))


def test_history_needs_no_shuffle_beyond_that_by_case(spark, golden_root):
    rows = table_versions(spark.read.parquet(f"{golden_root}/case_reports.parquet")).repartition(4, "id_de_caso")
    assert exchanges(history.mark_states(rows)) == 1
