"""N-gram Jaccard join on parity sketches.

A text is the set of its word n-grams.  Sets whose Jaccard similarity reaches the threshold
differ in few n-grams, and the larger they are the more.  So sets are put into size bands;
each band has a number of blocks that is a bit larger than the largest possible difference.
A hash deals the n-grams of a set into the blocks, and the 64-bit parity (XOR) of their
hashes sketches each block.  One n-gram changes one block, so the number of different blocks
is at most the number of different n-grams, and two similar sets must agree in some block.
Sets that share a block sketch are candidates.

Each set also has a sketch with four bits or more for each n-gram (see ``sketches``), which rules
out most candidates.  The exact similarity decides about the rest.

Blocks with fewer than two n-grams say little and aren't joined.  The bands have blocks to
spare for them.  Sets with more such blocks than that are rare, mostly tiny ones; they are
also joined on their first n-grams in hash order, of which similar sets share one.

Long texts have hundreds of blocks, of which two similar sets share over a third.  The first
``BLOCKS`` of them are joined.  The chance that a pair right at the threshold shares none of
these is below one in a billion, as rare as a collision of hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.clusters import link_buckets, shared_keys
from epiflow.llm.common import bounded, read_table, sorted_distinct, write_and_read
from epiflow.llm.sketches import bit_sketch

BAND = 1.5                       # the largest set of a band over the smallest
BLOCKS = 48                      # of a band that are joined
FIRST_ID = -(1 << 63)            # stands for a null id
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread hashes of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """The sorted hashes of a text's word n-grams.  Words are separated by ASCII white
    space and compared without the case of A-Z.  A text with fewer words is one n-gram."""

    def __init__(self, size: int) -> None:
        self.size, self.known = size, {}

    def __call__(self, text: str | None) -> np.ndarray:
        found = (text or "").encode("utf-8", "replace").lower().split()
        if not found:
            return np.empty(0, np.uint64)
        if len(self.known) > 500_000:
            self.known.clear()
        known = self.known
        for word in set(found).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        ids = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        size = min(self.size, len(ids))
        runs = np.full(len(ids) - size + 1, size, np.uint64)
        for i in range(size):
            runs = _mixed(runs * MIX + ids[i:i + len(runs)])
        return sorted_distinct(runs)


def set_node(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def band_blocks(band: int, threshold: float) -> tuple[int, int]:
    """The number of blocks of a size band, and how many of them may be weak."""
    largest = BAND ** (band + 1)
    differ = math.floor((1 - threshold) / (1 + threshold) * 2 * largest + 1e-9)
    weak = math.ceil(0.12 * differ + 3 * math.sqrt(differ) / 2) + 1
    return differ + weak + 1, weak


def sketch_keys(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """The join keys of a set.  Two sets that reach the threshold share one."""
    n = len(shingles)
    own = math.floor(math.log(n) / math.log(BAND) + 1e-9)
    # The larger set of a pair may be in the next band.
    bands = [own] + [own + 1] * (math.floor(n / threshold + 1e-9) >= BAND ** (own + 1) - 1e-6)
    keys, thin = [], False
    for band in bands:
        blocks, weak = band_blocks(band, threshold)
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)   # ascending, as the hashes are
        used = int(np.searchsorted(block, min(blocks, BLOCKS)))
        if used:
            starts = np.flatnonzero(np.r_[True, block[1:used] != block[:used - 1]])
            strong = np.diff(np.r_[starts, used]) > 1
            parity = np.bitwise_xor.reduceat(shingles[:used], starts)[strong]
            keys.append(_mixed(parity + _mixed(block[starts][strong] * MIX + np.uint64(band))))
        thin |= blocks <= BLOCKS and blocks - (int(strong.sum()) if used else 0) > weak
    if thin:
        keys.append(_mixed(shingles[:n - math.ceil(threshold * n - 1e-9) + 1] + MIX))
    return sorted_distinct(np.concatenate(keys)).astype(np.int64)


def _describe(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """``id``, ``node`` (null without words), ``n_shingles``, ``sketch`` and ``keys``.  A
    task gives the keys of equal sets once, so copies don't crowd the join."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, seen = Shingles(size), set()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                found = shingles(text)
                node = set_node(found) if len(found) else None
                keys = sketch_keys(found, threshold) if len(found) and node not in seen else np.empty(0, np.int64)
                seen.add(node)
                out.append((doc_id, node, len(found), bit_sketch(found) if len(found) else None, keys))
            if len(seen) > 1_000_000:
                seen.clear()
            frame = pd.DataFrame(out, columns=["id", "node", "n_shingles", "sketch", "keys"])
            # Nulls among whole numbers would otherwise turn all of them into rounded floats.
            yield frame.assign(node=pd.array([row[1] for row in out], dtype="Int64"))

    return docs.mapInPandas(rows, "id bigint, node bigint, n_shingles bigint, sketch binary, keys array<bigint>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(size)
        for batch in batches:
            found = [shingles(text) for text in batch["text"]]
            yield pd.DataFrame({"node": [set_node(s) for s in found], "set": [s.tobytes() for s in found]})

    return docs.mapInPandas(rows, "node bigint, set binary")


def _similar(a: bytes, b: bytes, threshold: float) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if min(len(x), len(y)) < threshold * max(len(x), len(y)) - 1e-9:
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= threshold * (len(x) + len(y) - both) - 1e-9


def near_duplicate_groups(docs: DataFrame, *, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``,
    ``text``).

    Two rows are linked if their sets of ``size``-grams reach the Jaccard ``threshold``;
    ``component_id`` is the smallest id that links lead to, its own included.  Null texts and
    texts without words have no n-grams and no links.  A null id counts as the lowest and is
    returned as null.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_ID)).alias("id"), "text")
    rows = write_and_read(_describe(texts, size, threshold), "sketches")
    buckets = write_and_read(shared_keys(rows.select(F.explode("keys").alias("key"), "node")), "shared-sketches")

    one = write_and_read(
        rows.where("node IS NOT NULL").join(bounded(buckets.select("node").distinct()), "node", "left_semi")
        .groupBy("node").agg(F.min_by(F.struct("id", "n_shingles", "sketch"), "id").alias("of"))
        .select("node", "of.*"), "sketches")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_similar(x, y, threshold) for x, y in zip(a, b, strict=True)], dtype=bool)

    def linked(pairs: DataFrame) -> DataFrame:
        # The full sets are made for these pairs only, each once.
        nodes = one.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
        needed = texts.join(bounded(nodes.select("id").distinct()), "id", "left_semi").select("text")
        sets = write_and_read(_sets(needed, size).dropDuplicates(["node"]), "shingle-sets")
        for side in ("b", "a"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("set").alias(f"set_{side}")), side)
        return pairs.where(similar("set_a", "set_b")).select("a", "b")

    groups = link_buckets(buckets, one.select("node", F.col("n_shingles").alias("n"), "sketch"), threshold, linked)
    grouped = rows.select("id", "node", "n_shingles").join(groups, "node", "left") \
                  .withColumn("group", F.coalesce("group", "node"))
    lowest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("lowest"))
    known = lambda c: F.when(F.col(c) != FIRST_ID, F.col(c))
    return grouped.join(lowest, "group", "left").withColumn("lowest", F.coalesce("lowest", "id")).select(
        known("id").alias("doc_id"), "n_shingles", known("lowest").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, root, "documents"), size=4, threshold=0.85)
