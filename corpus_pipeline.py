"""From raw documents to a training mixture.

Each stage is a function of (spark, docs, root) and works on all that the stage before it
kept.  ``run`` writes each result as Parquet in the folder that all executors share and reads
it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.llm.common import read_table, write_and_read
from epiflow.llm.contamination import find_contamination
from epiflow.llm.line_dedup import remove_repeated_lines
from epiflow.llm.mixing import mix_sources
from epiflow.llm.near_duplicates import near_duplicate_groups
from epiflow.llm.quality import fit_on_labels, score_quality


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_on_labels(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return score_quality(docs, model).where("score >= 0.3").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that others repeat; those left without text go.  The
    column ``n_chars`` follows the text."""
    cleaned = remove_repeated_lines(docs).where("lines_removed = 0 OR trim(text) <> ''")
    return cleaned.selectExpr(*[
        "CASE WHEN lines_removed > 0 THEN length(text) ELSE n_chars END AS n_chars" if c == "n_chars" else f"`{c}`"
        for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    others = groups.where("doc_id <> component_id OR (doc_id IS NOT NULL AND component_id IS NULL)")
    return docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mixture: documents drawn to the weights of their sources."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
