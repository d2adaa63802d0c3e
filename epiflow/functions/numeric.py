"""Numeric and conditional expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiflow.functions.common import to_col


def percentage(part, total) -> Column:
    """``part / total * 100`` as a double, dividing first and never rounding.

    NULL when either side is NULL or ``total`` is 0.
    """
    return F.try_divide(to_col(part).cast("double"), to_col(total)) * F.lit(100.0)


def case_when(condition: Column, value, otherwise=None) -> Column:
    """Conditional value; NULL when there is no ``otherwise`` branch."""
    expr = F.when(condition, value)
    return expr if otherwise is None else expr.otherwise(otherwise)


def age_in_years(age, unit) -> Column:
    """Age in years from a value and its unit code (1 years, 2 months,
    3 days); NULL for any other or missing unit."""
    a, u = to_col(age).cast("double"), to_col(unit)
    return (F.when(u == 1, a)
            .when(u == 2, a / 12.0)
            .when(u == 3, a / 365.0))


def age_band(years, width: int = 10) -> Column:
    """Lower edge of the ``width``-year band holding ``years`` (0, 10, ...)."""
    return (F.floor(to_col(years) / width) * width).cast("int")
