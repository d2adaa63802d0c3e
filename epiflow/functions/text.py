"""Text expressions, name normalization and result labels."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.common import to_col
from epiflow.schemas import MISSING


def split_item(c, separator: str, index: int) -> Column:
    """Splits on a literal separator and takes the zero-based element;
    NULL when the element does not exist."""
    return F.get(F.split(to_col(c), re.escape(separator)), index)


def trim_text(c) -> Column:
    """Removes leading and trailing spaces."""
    return F.trim(to_col(c))


def is_present(c, marker: str = MISSING) -> Column:
    """True when the value is neither NULL nor the missing marker."""
    col = to_col(c)
    return col.isNotNull() & (col.cast("string") != F.lit(marker))


def strip_accents(text: str) -> str:
    """Decomposes letters (NFD) and drops combining marks."""
    return "".join(ch for ch in unicodedata.normalize("NFD", text)
                   if unicodedata.category(ch) != "Mn")


def normalize_header(name: str) -> str:
    """Column header to a standard name: outer spaces removed, accents
    removed, lower case, inner spaces as underscores."""
    return strip_accents(name.strip()).lower().replace(" ", "_")


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else strip_accents(s.strip()).upper())


def name_key(c) -> Column:
    """Comparison key for place names: trimmed, accents removed, upper case.

    Unicode decomposition has no native Spark function, so this runs as an
    Arrow-batched pandas UDF; apply it to distinct names, not to every row.
    """
    return _name_key_udf(to_col(c))


def result_name(path, names) -> Column:
    """First '/'-separated segment of ``path`` that is one of ``names``,
    else NULL."""
    segments = F.split(to_col(path), "/")
    known = F.array(*[F.lit(n) for n in names])
    return F.get(F.filter(segments, lambda s: F.array_contains(known, s)), 0)


def file_name(path) -> Column:
    """Last '/'-separated segment of a path."""
    return F.substring_index(to_col(path), "/", -1)


def result_label(name, path, questions: dict[str, str],
                 prefix: str = "Análisis adicional: ") -> Column:
    """The question a result answers; unknown results get ``prefix`` and
    their file name."""
    mapping = F.create_map(*[x for k, v in questions.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, to_col(name)),
                      F.concat(F.lit(prefix), file_name(path)))
