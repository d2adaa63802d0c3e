"""Column expressions used across the library."""

from epiflow.functions.dates import (
    days_between, landed_after_days, landed_within_days, month_start, parse_date,
    strip_space, week_start,
)
from epiflow.functions.numeric import age_band, age_in_years, case_when, percentage
from epiflow.functions.text import (
    file_name, is_present, name_key, normalize_header, result_label, result_name,
    split_item, strip_accents, trim_text,
)

__all__ = [
    "age_band", "age_in_years", "case_when", "days_between", "file_name", "is_present",
    "landed_after_days", "landed_within_days", "month_start", "name_key",
    "normalize_header", "parse_date", "percentage", "result_label", "result_name",
    "split_item", "strip_accents", "strip_space", "trim_text", "week_start",
]
