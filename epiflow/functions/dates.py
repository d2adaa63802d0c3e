"""Date expressions.

All of these are native Column expressions: they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiflow.functions.common import to_col

# A year-month-day date (4-digit year, 1-2 digit month and day) between white space, or
# followed by a space or 'T' and anything else (a time of day).
YMD_PATTERN = r"(?s)^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*|\s*)$"

MICROS_PER_DAY = 86_400 * 1_000_000


def strip_space(c) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(to_col(c), r"^\s+|\s+$", "")


def parse_date(c, formats: tuple[str, ...] = ()) -> Column:
    """Text to date, NULL when the text is not a usable date.

    After trimming white space the text must start with a valid
    ``yyyy-M-d`` date, alone or followed by a space or ``T`` and more
    (a time of day is discarded).  Impossible days give NULL.  Day-first or
    other layouts give NULL unless their ``formats`` (datetime patterns such
    as ``d/M/yyyy``) are passed, which are then tried in order on the text up
    to its first space.
    """
    # Other text gives "" here, which is no date either.
    parsed = F.regexp_extract(to_col(c), YMD_PATTERN, 1).try_cast("date")
    if formats:
        head = F.substring_index(strip_space(c), " ", 1)
        parsed = F.coalesce(parsed, *[F.try_to_date(head, fmt) for fmt in formats])
    return parsed


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(to_col(end), to_col(start))


def week_start(c) -> Column:
    """The Monday on or before the date."""
    d = to_col(c)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(c) -> Column:
    """The first day of the date's month."""
    return F.trunc(to_col(c), "month")


def midnight_utc_micros(c) -> Column:
    """Microseconds since the epoch at midnight UTC starting the date."""
    return F.unix_date(to_col(c)).cast("long") * F.lit(MICROS_PER_DAY)


def landed_after_days(landed, report_date, days: int) -> Column:
    """True when the instant ``landed`` is later than ``days`` days after
    midnight UTC starting ``report_date``; independent of the session time zone."""
    limit = midnight_utc_micros(report_date) + F.lit(days * MICROS_PER_DAY)
    return F.unix_micros(to_col(landed)) > limit


def landed_within_days(landed, report_date, days: int) -> Column:
    """True when ``landed`` is at most ``days`` days after midnight UTC
    starting ``report_date``."""
    limit = midnight_utc_micros(report_date) + F.lit(days * MICROS_PER_DAY)
    return F.unix_micros(to_col(landed)) <= limit
