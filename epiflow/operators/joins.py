"""Join operators.

The case table grows with the data; the indicator table holds at most a few
rows per calendar day.  Joins therefore either pre-aggregate the case side
to one row per join key before joining (so both sides are small), or
broadcast the indicator side after checking its size at run time and fall
back to a shuffled join when the check fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check runs a ``limit(max_rows + 1)`` count, which stops reading as
    soon as the bound is exceeded.  Above the bound the frame is returned
    unmarked and Spark plans a shuffled join (AQE may still convert it).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_indicators(cases: DataFrame, indicators: DataFrame, on: str = "fecha_reporte",
                    check_size: bool = True) -> DataFrame:
    """Inner equi-join of cases with indicators; the key is emitted once.

    Unmatched dates drop out, NULL dates never match and a date repeated in
    the indicators repeats its cases.
    """
    right = bounded_broadcast(indicators) if check_size else indicators
    return cases.join(right, on=on, how="inner")


def counts_joined(left_counts: DataFrame, right: DataFrame, on: str,
                  count_col: str = "_n") -> DataFrame:
    """Joins pre-aggregated left rows (one row per key with a count column)
    to the right table; each output row stands for ``count_col`` rows of the
    full join.  NULL keys never match."""
    return left_counts.where(F.col(on).isNotNull()).join(right, on=on, how="inner")


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "_n") -> DataFrame:
    """Rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
