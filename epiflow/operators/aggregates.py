"""Aggregation operators.

All grouped operators use hash aggregation with a map-side partial step, so
a hot key (one place holding a large share of the rows) is collapsed inside
each task before the shuffle.  Medians of discrete values are computed
exactly from a per-group value histogram, whose size is bounded by the
number of distinct values, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.common import to_col
from epiflow.functions.numeric import percentage


def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def deduplicate(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal."""
    return df.distinct()


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Rows before and after whole-row deduplication, and their difference.

    Groups by every column once, then sums the group sizes, so both counts
    come from one shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.sum("_n").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
            .select(F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
                    F.col("rows_after").cast("long").alias("rows_after"))
            .withColumn("repeats", F.col("rows_before") - F.col("rows_after")))


def null_audit(before: DataFrame, after: DataFrame | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column: one row per column with ``nulls_before`` and,
    if ``after`` is given, ``nulls_after``.

    ``before`` and ``after`` must be the same rows at two steps; to count
    both in one scan, pass a single DataFrame whose columns ``<c>`` and
    ``<c>__after`` hold the two states, via :func:`null_audit_paired`.
    """
    cols = list(columns or before.columns)
    b = before.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = b.unpivot([], cols, "column_name", "nulls_before")
    if after is None:
        return rows
    a = after.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    arows = a.unpivot([], cols, "column_name", "nulls_after")
    return rows.join(arows, "column_name")


def null_audit_paired(df: DataFrame, pairs: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """NULL counts before and after a step, in one scan.

    ``pairs`` holds ``(column_name, before_expr, after_expr)``; the result has
    one row per pair, in order: ``column_name, nulls_before, nulls_after``.
    """
    aggs = []
    for i, (_, before, after) in enumerate(pairs):
        aggs.append(F.count_if(before.isNull()).alias(f"b{i}"))
        aggs.append(F.count_if(after.isNull()).alias(f"a{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"),
                        F.col(f"b{i}").cast("long").alias("nulls_before"),
                        F.col(f"a{i}").cast("long").alias("nulls_after"))
               for i, (name, _, _) in enumerate(pairs)]
    return wide.select(F.inline(F.array(*entries)))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, keys: Sequence[str], predicate: Column,
                name: str = "count") -> DataFrame:
    """Rows matching ``predicate`` per key; a group without matches gives 0."""
    return df.groupBy(*keys).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def rate_by(df: DataFrame, keys: Sequence[str], predicate: Column,
            names: tuple[str, str, str] = ("matches", "total", "pct")) -> DataFrame:
    """Matches, total and percentage (matches / total * 100) per group."""
    m, t, p = names
    return (df.groupBy(*keys)
            .agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(m),
                 F.count(F.lit(1)).alias(t))
            .withColumn(p, percentage(F.col(m), F.col(t))))


def mean_overall(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Ungrouped means, each skipping its own NULLs; always one row."""
    return df.agg(*[F.avg(e).alias(n) for n, e in columns.items()])


def mean_by(df: DataFrame, keys: Sequence[str], columns: dict[str, Column],
            count_as: str | None = None) -> DataFrame:
    """Grouped means, optionally with a row count."""
    aggs = [F.avg(e).alias(n) for n, e in columns.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def median_by(df: DataFrame, keys: Sequence[str], column, accuracy: int = 10000,
              name: str = "median") -> DataFrame:
    """Approximate lower median per group (an input value, not
    interpolated), from a mergeable quantile sketch."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(to_col(column), 0.5, accuracy).alias(name))


def value_histogram(df: DataFrame, keys: Sequence[str], value) -> DataFrame:
    """Rows per (group, value), NULL values included, under ``_v`` / ``_n``."""
    return df.groupBy(*keys, to_col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))


def discrete_stats_by(df: DataFrame, keys: Sequence[str], value, *,
                      count_name: str | None = "n", mean_name: str | None = "mean",
                      median_name: str | None = "median",
                      quantiles: dict[str, float] | None = None,
                      rows_name: str | None = None) -> DataFrame:
    """Exact count, mean and lower quantiles of a discrete value per group.

    The table is first reduced to a value histogram per group (partial hash
    aggregation, so hot groups shrink map-side); running totals over that
    histogram locate, for each probability p, the smallest value with at
    least p of the group's non-NULL values at or below it.  Every group
    appears, with NULL statistics when it has no non-NULL value; ``rows_name``
    counts all its rows.  Use it for
    values with a bounded number of distinct values (days, ages).
    """
    keys = list(keys)
    qs = dict(quantiles or {})
    if median_name:
        qs = {median_name: 0.5, **qs}
    hist = value_histogram(df, keys, value).withColumn(
        "_nn", F.when(F.col("_v").isNotNull(), F.col("_n")).otherwise(F.lit(0)))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = group.orderBy(F.col("_v").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_tot", F.sum("_nn").over(group))
                .withColumn("_cum", F.sum("_nn").over(running)))
    aggs = [F.sum("_n").alias(rows_name)] if rows_name else []
    if count_name:
        aggs.append(F.sum("_nn").cast("long").alias(count_name))
    if mean_name:
        aggs.append(F.try_divide(F.sum(F.col("_v").cast("long") * F.col("_nn")).cast("double"),
                                 F.sum("_nn")).alias(mean_name))
    for name, p in qs.items():
        reached = F.col("_cum") >= F.ceil(F.lit(p) * F.col("_tot"))
        aggs.append(F.min(F.when(F.col("_v").isNotNull() & reached, F.col("_v"))).alias(name))
    return hist.groupBy(*keys).agg(*aggs)


def pearson(df: DataFrame, x, y, n_name: str = "n", r_name: str = "pearson_r") -> DataFrame:
    """Sample Pearson correlation over rows where both values are present:
    one row with the number of such rows and r, NULL when fewer than two
    rows or either side has zero variance."""
    xc, yc = to_col(x).cast("double"), to_col(y).cast("double")
    both = df.where(xc.isNotNull() & yc.isNotNull())
    stats = both.agg(F.count(F.lit(1)).alias(n_name), F.covar_samp(xc, yc).alias("_c"),
                     F.var_samp(xc).alias("_vx"), F.var_samp(yc).alias("_vy"))
    ok = (F.col(n_name) >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select(F.col(n_name).cast("long").alias(n_name),
                        F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
                        .alias(r_name))


def sum_of(columns: Iterable[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]
