"""Temperature mixing of sources.

A source that holds share ``s`` of all tokens gets weight ``s ** a`` over the
sum of these.  Exponent 1 keeps the natural shares, 0 makes sources equal.
The exponent is the largest one whose mixture reaches the wanted entropy,
unless some source would then be repeated too often; in that case it is the
smallest one that respects the repetition limit.

The weights are realised as budgeted block permutations.  Each source is cut
into a fixed number of blocks by hash.  Every pass over a source visits its
blocks in another order, and the last pass ends where the budget of the source
is used up, inside one block.  Only that block is ordered row by row, so no
source, however large, is sorted or summed in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.llm.common import read_table, words, write_and_read

BROADCAST_ROWS = 100_000


def _search(totals: DataFrame, budget: float, good: Column, last: bool) -> float:
    """Narrow the exponent from [0, 1] in four passes of 32 sections each.

    ``good`` holds for exponents on one side; the result is the last such
    exponent (``last``) or the first.
    """
    low, high = 0.0, 1.0
    for _ in range(4):
        step = (high - low) / 32
        grid = F.explode(F.array(*[F.lit(low + i * step) for i in range(33)]))
        tries = (totals.withColumn("a", grid)
                 .withColumn("w", F.exp(F.col("a") * F.log("share")))
                 .groupBy("a")
                 .agg(F.sum("w").alias("z"), F.sum(F.col("w") * F.log("share")).alias("wl"),
                      F.max(F.col("w") / F.col("tokens")).alias("most"))
                 .select("a", (F.log("z") - F.col("a") * F.col("wl") / F.col("z")).alias("entropy"),
                         (F.col("most") / F.col("z") * budget).alias("repeats")))
        edge = tries.where(good).agg((F.max if last else F.min)("a")).first()[0]
        if edge is None:
            return 0.0 if last else 1.0
        low, high = (edge, min(edge + step, high)) if last else (max(edge - step, low), edge)
    return low if last else high


def mixing_exponent(totals: DataFrame, budget: float, entropy: float, max_repeats: float) -> float:
    """The exponent for sources with ``tokens`` and ``share`` (both above 0).

    ``entropy`` is wanted as a part of the entropy of equal weights.
    """
    n = totals.count()
    if n < 2:
        return 1.0
    target = entropy * math.log(n)
    by_entropy = _search(totals, budget, F.col("entropy") >= target - 1e-9, last=True)
    by_repeats = _search(totals, budget, F.col("repeats") <= max_repeats + 1e-9, last=False)
    return max(by_entropy, by_repeats)


def mix_sources(docs: DataFrame, *, budget: int | None = None, entropy: float = 0.95,
                max_repeats: float = 4.0, blocks: int = 256, seed: int = 17) -> DataFrame:
    """Draw documents so that sources get their tempered weights.

    Returns the columns of ``docs`` with ``mix_epoch`` (0 for the first copy of
    a document), ``mix_order`` (position of the copy: sort by it to read the
    mixture) and ``mix_tokens``.  Columns of these names in ``docs`` are
    replaced.  ``budget`` is in words; by default all words of ``docs``.  A
    source misses its share by one document at most, and by what the repetition
    limit takes away.

    A null source is a source of its own.  Documents without words cost
    nothing: they are kept once, and take part in repeats like others.  Repeated
    rows count one by one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_epoch", "mix_order", "mix_tokens")
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("src"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("h"),
        F.size(words(F.col("text"))).cast("bigint").alias("n"))
    keyed = keyed.withColumn("block", F.pmod("h", F.lit(blocks)).cast("int"))
    sums = write_and_read(keyed.groupBy("src", "block").agg(F.sum("n").alias("n")), "mix-blocks")
    totals = sums.groupBy("src").agg(F.sum("n").alias("tokens")).where("tokens > 0")
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    shares = totals.withColumn("share", F.col("tokens") / F.lit(max(total, 1)))
    a = mixing_exponent(shares, budget, entropy, max_repeats)

    z = shares.agg(F.sum(F.pow("share", F.lit(a)))).first()[0] or 1.0
    passes = F.least(F.pow("share", F.lit(a)) / z * budget / F.col("tokens"), F.lit(max_repeats))
    by_source = shares.select("src", "tokens", passes.alias("passes"))
    done = F.floor(F.col("passes") + 1e-9)
    turn = W.partitionBy("src").orderBy(F.xxhash64(F.lit(seed), "src", "full", "block"), "block")
    plan = (sums.join(by_source, "src", "left")
            .withColumn("full", F.coalesce(done, F.lit(1)))
            .withColumn("rest", F.coalesce(F.greatest(F.col("passes") - done, F.lit(0.0)) * F.col("tokens"),
                                           F.lit(0.0)))
            .withColumn("left", F.col("rest") - (F.sum("n").over(turn) - F.col("n")))
            .select("src", "block", "full", "left", (F.col("left") >= F.col("n")).alias("whole"),
                    ((F.col("left") > 0) & (F.col("left") < F.col("n"))).alias("cut")))
    plan = write_and_read(plan, "mix-plan")
    small = plan.count() <= BROADCAST_ROWS
    side = F.broadcast if small else (lambda df: df)

    whole = (keyed.join(side(plan.where("NOT cut")), ["src", "block"])
             .withColumn("copies", F.col("full") + F.when(F.col("whole") & (F.col("left") > 0), 1).otherwise(0)))
    inside = W.partitionBy("src", "block").orderBy(
        F.xxhash64(F.lit(seed), "full", "h"), "h").rowsBetween(W.unboundedPreceding, W.currentRow)
    part = (keyed.join(side(plan.where("cut")), ["src", "block"])
            .withColumn("middle", F.sum("n").over(inside) - F.col("n") / 2)
            .withColumn("copies", F.col("full") + F.when(F.col("middle") <= F.col("left"), 1).otherwise(0)))
    cols = ["row", "src", "block", "h", "n", "copies"]
    drawn = (whole.select(*cols).unionByName(part.select(*cols)).where("copies > 0")
             .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int")))))
    # Blocks of all sources interleave; inside a block the rows keep together.
    order = F.struct("mix_epoch", F.xxhash64(F.lit(seed), "src", "mix_epoch", "block").alias("block"),
                     F.xxhash64(F.lit(seed), "mix_epoch", "h").alias("row"))
    return drawn.select("row.*", "mix_epoch", order.alias("mix_order"), F.col("n").alias("mix_tokens"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all documents: one row per drawn copy."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix_epoch", "mix_order", "mix_tokens")
