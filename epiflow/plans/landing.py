"""From the open-data feed to the trusted case table, by way of a CSV snapshot.

The snapshot holds every record as the feed gave it, all columns as text, so it can be cleaned
again without another fetch.  It is replaced only once every page has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.plans.cleaning import finish_cases, trusted_columns
from epiflow.schemas import CASE_COLUMNS, CASE_REPORT
from epiflow.sources.feed import case_text_schema, fetch_pages, integer_from_text, records_to_table
from epiflow.sources.files import read_csv, write_snapshot


def land_cases(pages: DataFrame, zone: str, app_token: str | None = None) -> str:
    """Fetches all ``pages`` (see ``fetch_pages``) and replaces the raw CSV snapshot; returns its
    folder.  If a page fails, the earlier snapshot stays in place."""
    records = records_to_table(fetch_pages(pages, app_token), "body", case_text_schema())
    return write_snapshot(records, zone, "raw", "cases", format="csv")


def typed_cases(text: DataFrame) -> DataFrame:
    """Case columns by name from a table of text columns: empty text is missing, and numbers are
    read from integer text.  Columns that the table lacks are missing in every row."""
    typed = []
    for field in CASE_REPORT.fields:
        if field.name in CASE_COLUMNS:
            value = F.nullif(F.col(field.name), F.lit("")) if field.name in text.columns else F.lit(None).cast("string")
            if not isinstance(field.dataType, T.StringType):
                value = integer_from_text(value, field.dataType)
            typed.append(value.alias(field.name))
    return text.select(*typed)


def clean_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The trusted cases of a raw CSV snapshot.  Every record counts, also several of one case."""
    landed = typed_cases(read_csv(spark, path, infer=False, multiline=True))
    return finish_cases(trusted_columns(landed).distinct())


def feed_to_trusted_cases(spark: SparkSession, pages: DataFrame, zone: str, app_token: str | None = None) -> DataFrame:
    """Fetches, lands and cleans the whole feed; returns the trusted case table that it wrote."""
    snapshot = land_cases(pages, zone, app_token)
    return spark.read.parquet(write_snapshot(clean_snapshot(spark, snapshot), zone, "trusted", "cases"))
