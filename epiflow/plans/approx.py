"""Approximate answers in one pass with bounded memory per group.

Distinct counts use HyperLogLog++ sketches, quantiles use mergeable
quantile summaries, and heavy hitters use Misra-Gries summaries.  Each
sketch has a fixed size, so a department or place holding a large share of
the rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.sketches import heavy_hitters

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch (rank error about n / accuracy).
QUANTILE_ACCURACY = 1000


def approx_distinct_cases_by_department(raw_cases: DataFrame,
                                        rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct case ids per department code over all landed
    records (NULL department a group)."""
    return (raw_cases.groupBy("departamento")
            .agg(F.approx_count_distinct("id_de_caso", rsd).cast("long").alias("approx_cases"))
            .orderBy("departamento"))


def approx_age_quartiles_by_department(cases: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles of age per department code,
    for departments with at least one age."""
    q = F.percentile_approx("edad", [0.25, 0.5, 0.75], accuracy)
    return (cases.where(F.col("edad").isNotNull()).groupBy("departamento_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("departamento_id", "n",
                    F.col("_q")[0].cast("int").alias("q25"),
                    F.col("_q")[1].cast("int").alias("q50"),
                    F.col("_q")[2].cast("int").alias("q75"))
            .orderBy("departamento_id"))


def approx_top_municipalities(raw_cases: DataFrame, top: int = 10,
                              counters: int = 1000) -> DataFrame:
    """Heavy-hitter municipality codes by landed records, with estimated
    record counts (at most records / (counters + 1) below the truth)."""
    return heavy_hitters(raw_cases, "ciudad_municipio", top=top, k=counters)
