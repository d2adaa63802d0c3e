"""Projection and filter operators.

Each operator builds a single projection or filter, so a chain of them
collapses into one plan node and stays inside whole-stage code generation.
Header work (renames, normalization) touches only the schema on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.dates import parse_date
from epiflow.functions.text import normalize_header
from epiflow.schemas import MISSING


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Adds or replaces computed columns in one projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Removes the named columns; names the table lacks are ignored."""
    return df.drop(*names)


def _check_unique(names: list[str], origin: list[str]) -> None:
    seen: dict[str, str] = {}
    for new, old in zip(names, origin):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} would both be named {new!r}")
        seen[new] = old


def normalize_headers(df: DataFrame) -> DataFrame:
    """Standard column names: trimmed, accents removed, lower case, spaces as
    underscores.  Other punctuation stays.  Raises when two columns collide."""
    names = [normalize_header(c) for c in df.columns]
    _check_unique(names, df.columns)
    if names == df.columns:
        return df
    return df.toDF(*names)


def apply_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns through ``mapping``, all at once; names the table
    lacks are ignored.  Raises when two columns would end with one name."""
    names = [mapping.get(c, c) for c in df.columns]
    _check_unique(names, df.columns)
    if names == df.columns:
        return df
    return df.toDF(*names)


def fill_missing(df: DataFrame, marker: str = MISSING, as_text: bool = False,
                 columns: Iterable[str] | None = None) -> DataFrame:
    """Replaces NULL with ``marker``.

    By default only text columns are filled: numbers and dates keep their
    type and stay NULL.  With ``as_text`` every column is first rendered as
    text (dates as ``yyyy-MM-dd``) and then filled, the all-text form of a
    CSV export.
    """
    chosen = set(df.columns if columns is None else columns)
    if as_text:
        exprs = {}
        for f in df.schema.fields:
            if f.name not in chosen:
                continue
            if isinstance(f.dataType, T.DateType):
                text = F.date_format(F.col(f.name), "yyyy-MM-dd")
            else:
                text = F.col(f.name).cast("string")
            exprs[f.name] = F.coalesce(text, F.lit(marker))
        return df.withColumns(exprs)
    text_cols = [f.name for f in df.schema.fields
                 if isinstance(f.dataType, T.StringType) and f.name in chosen]
    return df.fillna(marker, subset=text_cols) if text_cols else df


def date_columns(df: DataFrame, name_contains: str = "fecha") -> list[str]:
    """Columns whose lower-cased name contains ``name_contains``."""
    return [c for c in df.columns if name_contains in c.lower()]


def standardize_dates(df: DataFrame, name_contains: str = "fecha",
                      formats: tuple[str, ...] = (),
                      columns: Iterable[str] | None = None) -> DataFrame:
    """Turns date-named text columns into dates in one projection, dropping
    any time of day; text that is not a date becomes NULL."""
    chosen = list(columns) if columns is not None else date_columns(df, name_contains)
    return df.withColumns({c: parse_date(F.col(c), formats) for c in chosen})


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keeps rows whose value equals ``value`` exactly (case-sensitive)."""
    return df.where(F.col(column) == F.lit(value))


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows where the column is NULL."""
    return df.where(F.col(column).isNull())
