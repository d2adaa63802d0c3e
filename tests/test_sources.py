"""Sources and sinks: CSV round trips, the paged feed source, feed parsing,
overwrites and versioned commits, all in fresh temporary folders."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from epiflow.sources.feed import (feed_cases, fetch_page, parse_feed_records, quarantined_records, read_feed)


def _write_pages(folder, records, page_size):
    # Offline pages of an invented open-data feed, named by their offset.
    # The pages after the last record are empty lists.
    for offset in range(0, 100, page_size):
        (folder / f"page_{offset}.json").write_text(
            json.dumps(records[offset:offset + page_size]))


def test_feed_source_reads_every_record_once(spark, tmp_path):
    records = [{"id_de_caso": str(i), "edad": f"{20 + i}.0", "sexo": "F"} for i in range(25)]
    _write_pages(tmp_path, records, 10)
    url = f"file://{tmp_path}/page_{{offset}}.json"
    full = read_feed(spark, "", "", limit=100, page_size=10, url=url)
    assert sorted(json.loads(r["body"])["id_de_caso"] for r in full.collect()) == \
        sorted(str(i) for i in range(25))
    assert read_feed(spark, "", "", limit=13, page_size=10, url=url).count() == 13
    assert read_feed(spark, "", "", limit=0, page_size=10, url=url).count() == 0
    parsed = feed_cases(full)
    assert parsed.where(F.col("edad").isNull()).count() == 0
    assert parsed.agg(F.sum("edad")).first()[0] == sum(20 + i for i in range(25))


def test_feed_parsing_quarantines_malformed_bodies(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 2)
    bodies = ['{"id_de_caso":"5","edad":"27.0","departamento":"x","extra":"y"}', '{"id_de_caso"',
              "", "null", "[]", "{}"]
    feed = spark.createDataFrame([(1, i, t, b) for i, b in enumerate(bodies)],
                                 "page_no long, row_in_page int, fetched_at timestamp, body string")
    good = feed_cases(feed).orderBy("row_in_page").collect()
    assert [r["row_in_page"] for r in good] == [0, 5]
    assert (good[0]["id_de_caso"], good[0]["edad"], good[0]["departamento"]) == (5, 27, None)
    assert sorted(r["row_in_page"] for r in quarantined_records(feed).collect()) == [1, 2, 3, 4]


def test_feed_page_without_a_list_is_an_error(tmp_path):
    page = tmp_path / "page.json"
    page.write_text('{"error": "invented failure of the feed"}')
    with pytest.raises(ValueError, match="no list of records"):
        fetch_page(f"file://{page}", None)


def test_text_around_a_record_is_quarantined(spark):
    # Deliberately malformed bodies, made up for this test.
    bodies = ['{"edad":"5"} xyz', '{"edad":"5"}{"edad":"6"}', '{"edad":"5"}]', '{"edad":"5\\n"}', '{"edad":"5.0"}']
    feed = spark.createDataFrame([(body,) for body in bodies], "body string")
    rows = parse_feed_records(feed).select("well_formed", "edad").collect()
    assert [r["well_formed"] for r in rows] == [False, False, False, True, True]
    assert [r["edad"] for r in rows][3:] == [None, 5]
