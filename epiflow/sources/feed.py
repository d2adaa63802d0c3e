"""The open-data case feed: paged fetching and JSON record parsing.

Fetching is a Python data source: every page of the feed is one input
partition, so executors fetch pages in parallel and no page passes through
the driver.  Each record lands as one row of JSON text, the same shape as
the ``feed_records`` table, and :func:`parse_feed_records` turns the text
into typed case columns with native JSON functions.
"""

from __future__ import annotations

import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from epiflow.schemas import CASE_COLUMNS, CASE_REPORT, FEED_RECORD

FEED_FORMAT = "epiflow_feed"

# Page request of a Socrata-style open-data API; records come back in a
# stable order so pages neither overlap nor skip records.
DEFAULT_URL = ("https://{domain}/resource/{dataset}.json"
               "?$limit={limit}&$offset={offset}&$order=:id")

# Integer text: optional minus sign, digits, optionally a zero fractional part.
INTEGER_TEXT = r"^-?[0-9]+(\.0+)?\z"

_CASE_TYPES = {f.name: f.dataType for f in CASE_REPORT.fields}


def case_text_schema() -> T.StructType:
    """Every case column as text: how feed records carry their values."""
    return T.StructType([T.StructField(c, T.StringType()) for c in CASE_COLUMNS])


def integer_from_text(c: Column, data_type: T.DataType) -> Column:
    """The value of integer text ('27' or '27.0'); NULL for other text."""
    digits = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(INTEGER_TEXT), digits.try_cast(data_type))


def parse_feed_records(feed: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``well_formed`` and one typed column per case key.

    A body is well formed when it is a JSON object (``json_object_keys``
    is NULL for invalid or truncated JSON, empty text, ``null`` and arrays)
    with nothing after it.
    Absent keys give NULL, unknown keys are ignored, text values are kept
    exactly and integer columns take the value of integer text.
    """
    parsed = F.from_json(F.col(body), case_text_schema())
    typed = []
    for name in CASE_COLUMNS:
        value = parsed.getField(name)
        dtype = _CASE_TYPES[name]
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            value = integer_from_text(value, dtype)
        typed.append(value.alias(name))
    # With anything after the object, the body is no single element of an array or of an object.
    alone = (F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"record":'), F.col(body), F.lit("}")))) == 1)
    well_formed = F.json_object_keys(F.col(body)).isNotNull() & F.coalesce(alone, F.lit(False))
    return feed.select("*", well_formed.alias("well_formed"),
                       *typed)


def feed_cases(feed: DataFrame) -> DataFrame:
    """Typed raw case rows of well-formed feed records, one per record,
    keeping the page position and fetch time."""
    parsed = parse_feed_records(feed)
    return parsed.where("well_formed").select("page_no", "row_in_page", "fetched_at",
                                               *CASE_COLUMNS)


def quarantined_records(feed: DataFrame) -> DataFrame:
    """Feed rows whose body is not a JSON object, with their position."""
    parsed = parse_feed_records(feed)
    return parsed.where(~F.col("well_formed")).select("page_no", "row_in_page", "fetched_at",
                                                      "body")


def records_to_table(df: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Expands JSON object text in ``column`` into one column per field of
    ``schema``; absent keys become NULL."""
    return df.select(F.from_json(F.col(column), schema).alias("_r")).select("_r.*")


# ------------------------------------------------------ paged data source

class FeedPage(InputPartition):
    def __init__(self, page_no: int, offset: int, limit: int):
        super().__init__(page_no)
        self.page_no, self.offset, self.limit = page_no, offset, limit


def fetch_page(url: str, token: str | None, retries: int = 3, timeout: float = 60.0) -> list:
    """GETs one page of JSON records; the page after the last record is
    an empty list, and anything else than a list is an error, as is a page that
    doesn't exist.  Other network errors are retried with exponential back-off."""
    request = urllib.request.Request(url)
    if token:
        request.add_header("X-App-Token", token)
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                data = json.loads(response.read().decode("utf-8"))
            if not isinstance(data, list):
                raise ValueError(f"{url} returned no list of records: {str(data)[:200]}")
            return data
        except urllib.error.URLError as error:
            absent = getattr(error, "code", None) in (404, 410) or isinstance(error.reason, FileNotFoundError)
            if absent or attempt == retries:
                raise
            time.sleep(2 ** attempt)
    return []


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options.get("url", DEFAULT_URL)
        self.domain = options.get("domain", "")
        self.dataset = options.get("dataset", "")
        if "limit" not in options:
            raise ValueError("set option limit to the number of records wanted")
        self.limit = int(options["limit"])
        self.page_size = int(options.get("page_size", "1000"))
        self.token = options.get("app_token")

    def partitions(self):
        pages = math.ceil(self.limit / self.page_size) if self.limit > 0 else 0
        return [FeedPage(p + 1, p * self.page_size,
                         min(self.page_size, self.limit - p * self.page_size))
                for p in range(pages)] or [FeedPage(0, 0, 0)]

    def read(self, partition: FeedPage):
        if partition.limit <= 0:
            return
        url = self.url.format(domain=self.domain, dataset=self.dataset,
                              limit=partition.limit, offset=partition.offset)
        records = fetch_page(url, self.token)[:partition.limit]
        fetched = datetime.now(timezone.utc)
        for i, record in enumerate(records):
            yield (partition.page_no, i, fetched, json.dumps(record, ensure_ascii=False))


class FeedSource(DataSource):
    """``spark.read.format("epiflow_feed")``: one partition per feed page.

    Options: ``domain`` and ``dataset`` (or a full ``url`` template with
    ``{limit}`` and ``{offset}``), ``limit`` (records wanted), ``page_size``
    and ``app_token``.
    """

    @classmethod
    def name(cls):
        return FEED_FORMAT

    def schema(self):
        return FEED_RECORD

    def reader(self, schema):
        return FeedReader(self.options)


def read_feed(spark: SparkSession, location: str, dataset: str, limit: int,
              page_size: int = 1000, app_token: str | None = None,
              url: str | None = None) -> DataFrame:
    """Fetches up to ``limit`` records of an open-data dataset, page by page
    on the executors, as ``feed_records`` rows."""
    spark.dataSource.register(FeedSource)
    reader = (spark.read.format(FEED_FORMAT).option("domain", location)
              .option("dataset", dataset).option("limit", str(limit))
              .option("page_size", str(page_size)))
    if app_token:
        reader = reader.option("app_token", app_token)
    if url:
        reader = reader.option("url", url)
    return reader.load()


# ------------------------------------------------------ whole-feed fetches

COUNT_URL = "https://{domain}/resource/{dataset}.json?$select=count(*)"


def feed_pages(spark: SparkSession, domain: str, dataset: str, page_size: int = 1000, app_token: str | None = None,
               url: str = DEFAULT_URL, count_url: str = COUNT_URL) -> DataFrame:
    """The pages of a whole dataset: ``page_no``, ``url`` and ``records``, how many it must hold.
    The feed is asked how many records it has."""
    answer = fetch_page(count_url.format(domain=domain, dataset=dataset), app_token)
    total = int(next(iter(answer[0].values())))
    first = F.col("id") * page_size
    size = F.least(F.lit(page_size).cast("long"), F.lit(total) - first)
    before, after = url.format(domain=domain, dataset=dataset, limit="{limit}", offset="{offset}").split("{limit}")
    address = F.concat(F.lit(before), size.cast("string"),
                       F.replace(F.lit(after), F.lit("{offset}"), first.cast("string")))
    return spark.range(math.ceil(total / page_size)).select((F.col("id") + 1).alias("page_no"), address.alias("url"),
                                                            size.alias("records"))


def fetch_pages(pages: DataFrame, app_token: str | None = None, tasks: int = 64) -> DataFrame:
    """The records of all ``pages`` (``page_no``, ``url``, ``records``) as ``feed_records`` rows.

    Pages are fetched on the executors.  A page that is missing, is no list or holds another
    number of records than ``records`` (where that isn't null) fails the job.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_no, url, expected in batch[["page_no", "url", "records"]].itertuples(index=False):
                records = fetch_page(url, app_token)
                if not pd.isna(expected) and len(records) != expected:
                    raise ValueError(f"{url} holds {len(records)} records instead of {int(expected)}")
                if records:
                    yield pd.DataFrame({"page_no": page_no, "row_in_page": range(len(records)),
                                        "fetched_at": datetime.now(timezone.utc), "body": [json.dumps(r) for r in records]})

    return pages.repartition(tasks).mapInPandas(rows, FEED_RECORD)


# ------------------------------------------------ reference SQL (DuckDB)

def _duckdb_feed_columns() -> str:
    cols = []
    for name in CASE_COLUMNS:
        text = f"(body ->> '{name}')"
        dtype = _CASE_TYPES[name]
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
            cols.append(f"CASE WHEN regexp_matches({text}, '^-?[0-9]+(\\.0+)?$') "
                        f"THEN try_cast(regexp_extract({text}, '^(-?[0-9]+)', 1) AS {sql_type}) "
                        f"END AS {name}")
        else:
            cols.append(f"{text} AS {name}")
    return ",\n       ".join(cols)


# Parsed feed rows: well-formed JSON objects only, one per feed row.
FEED_CASES_SQL = f"""SELECT page_no, row_in_page, fetched_at,
       {_duckdb_feed_columns()}
FROM feed_records
WHERE json_valid(body) AND json_type(body) = 'OBJECT'"""

INGEST_FEED_RECORDS_SQL = FEED_CASES_SQL + "\nORDER BY page_no, row_in_page"
