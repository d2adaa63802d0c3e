"""Removal of lines that repeat, exactly or nearly, across documents.

A line is the set of all its nine-character shingles, or one shingle if it is shorter; white
space counts as one space.  A hash deals them into 16 bins, and the smallest hash of each bin is a MinHash value.  A band begins at every other bin and takes the
next two values, past empty bins and around the end.  Lines that agree in a band are
candidates; the exact Jaccard similarity of their shingle sets decides.
Of each group of linked lines, the one in the document with the smallest id stays.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.clusters import link_buckets, shared_keys
from epiflow.llm.common import bounded, read_table, sorted_distinct, write_and_read

SHINGLE = 9                      # characters
BIN_BITS, BANDS = 4, 8            # the highest bits of a hash name its bin
PORTION = 1_000_000              # bytes of lines that are hashed together
PRIME, MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
BROADCAST_LINES = 1_000_000
FIRST_ID = -(1 << 63)            # stands for a null id


def _short_hashes(chars: np.ndarray, end: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes of whole lines that are shorter than a shingle."""
    hashes, inside = np.zeros(len(starts), np.uint64), np.full(len(starts), True)
    for i in range(SHINGLE):
        inside &= ~end[starts + i]
        hashes = hashes * PRIME + np.where(inside, chars[starts + i], np.uint64(0))
    return hashes


def _shingles(lines: list[str]) -> np.ndarray:
    """The distinct shingles of the lines, sorted: the number of the line in the upper 32
    bits, the hash in the lower."""
    chars = np.frombuffer("\n".join([*lines, " " * SHINGLE]).encode("utf-32-le", "surrogatepass"), np.uint32)
    end = chars == 10
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    if (more := space[1:] & space[:-1] & ~end[1:]).any():
        kept = np.r_[True, ~more[:-SHINGLE], np.full(SHINGLE, True)]
        chars, end, space = chars[kept], end[kept], space[kept]
    chars = np.where(space & ~end, 32, chars).astype(np.uint64)
    before = np.cumsum(end)
    stops = np.flatnonzero(end)
    firsts = np.r_[0, stops[:-1] + 1]
    whole = np.flatnonzero((before[SHINGLE - 1:] == before[:1 - SHINGLE]) & ~end[:1 - SHINGLE])
    whole = whole[:np.searchsorted(whole, stops[-1])]      # without the padding
    short = firsts[stops - firsts < SHINGLE]
    hashes = np.zeros(len(whole), np.uint64)
    for i in range(SHINGLE):
        hashes = hashes * PRIME + chars[whole + i]
    hashes = np.r_[hashes, _short_hashes(chars, end, short)]
    line = before[np.r_[whole, short]].astype(np.uint64)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX
    return sorted_distinct((line << np.uint64(32)) | (hashes >> np.uint64(32)))


def _band_keys(shingles: np.ndarray, lines: int) -> np.ndarray:
    """The keys of the bands of each line, one line after the other."""
    bins = shingles >> np.uint64(32 - BIN_BITS)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    bins, least = bins[first].astype(np.int64), shingles[first] & np.uint64(0xFFFFFFFF)
    edges = np.searchsorted(bins, np.arange(lines + 1) << BIN_BITS)
    start, filled = np.repeat(edges[:-1], BANDS), np.repeat(np.diff(edges), BANDS)
    place = np.searchsorted(bins, np.arange(lines * BANDS) * ((1 << BIN_BITS) // BANDS)) - start
    one, two = (least[start + (place + i) % filled] for i in (0, 1))
    keys = ((one << np.uint64(32)) | two) * MIX
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Nodes and lines, in portions that take little memory whatever the length of lines."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["line"]).to_numpy(zero_copy_only=False)) // PORTION
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
        for a, b in itertools.pairwise(edges):
            if a < b:
                yield batch["node"][a:b], batch["line"][a:b].to_pylist()


def _sketches(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The ``bit_sketch`` of each line, for all lines with sketches of one length together."""
    line, hashes = (shingles >> np.uint64(32)).astype(np.int64), (shingles & np.uint64(0xFFFFFFFF)).astype(np.int64)
    bits = 1 << np.maximum(6, np.ceil(np.log2(4 * sizes)).astype(np.int64))
    out, place = [b""] * len(sizes), np.zeros(len(sizes), np.int64)
    for length in np.unique(bits):
        rows, mine = np.flatnonzero(bits == length), bits[line] == length
        place[rows] = np.arange(len(rows))
        odd = np.bincount(place[line[mine]] * length + (hashes[mine] & (length - 1)), minlength=len(rows) * length) & 1
        packed = np.packbits(odd.astype(bool), bitorder="little").reshape(len(rows), -1)
        for row, sketch in zip(rows.tolist(), packed, strict=True):
            out[row] = sketch.tobytes()
    return out


def describe_lines(lines: DataFrame) -> DataFrame:
    """``node``, ``n`` (distinct shingles), ``sketch`` and eight band ``keys`` of ``lines`` (``node``, ``line``).
    A task describes equal lines once."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes = batch["node"].to_pylist()
            new = {node: i for i, node in enumerate(nodes) if node not in seen}
            if len(seen) > 1_000_000:
                seen.clear()
            seen.update(new)
            for some, texts in _portions([batch.take(pa.array(new.values(), pa.int32()))]):
                found = _shingles(texts)
                edges = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
                sizes, keys = np.diff(edges), _band_keys(found, len(texts))
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [some, pa.array(sizes, pa.int32()), pa.array(_sketches(found, sizes), pa.binary()),
                     pa.ListArray.from_arrays(offsets, keys)], ["node", "n", "sketch", "keys"])

    return lines.mapInArrow(rows, "node bigint, n int, sketch binary, keys array<bigint>")


def shingle_sets(lines: DataFrame) -> DataFrame:
    """``node`` and ``set``, the hashes of the distinct shingles, for each row of ``lines``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, texts in _portions(batches):
            found = _shingles(texts)
            offsets = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
            sets = pa.ListArray.from_arrays(offsets.astype(np.int32), found.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([nodes, sets], ["node", "set"])

    return lines.mapInArrow(rows, "node bigint, set array<int>")


def remove_repeated_lines(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the lines that another kept line repeats, with ``lines_removed``.

    ``docs`` has ``doc_id`` and ``text``.  Lines end at line feeds and are compared without
    surrounding white space.  Blank lines always stay; all others take part, however short.  A
    document that loses all its lines gets an empty text; null and empty texts stay as they
    are.  Rows with equal id and text count as one document, and a null id as the lowest.
    """
    docs = docs.drop("lines_removed")
    own = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_ID)).alias("id"),
           F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")]
    lines = (docs.select(*own, F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.btrim("line", F.lit(" \t\r\u000b\f"))).where("line <> ''"))
    node = F.xxhash64("line").alias("node")
    described = write_and_read(describe_lines(lines.select(node, "line")), "lines")
    buckets = write_and_read(shared_keys(described.select(F.explode("keys").alias("key"), "node")), "shared-bands")
    sketches = write_and_read(described.drop("keys").join(bounded(buckets.select("node").distinct()), "node", "left_semi")
                              .dropDuplicates(["node"]), "line-sketches")

    def linked(pairs: DataFrame) -> DataFrame:
        # The lines themselves are read for these pairs only.
        nodes = bounded(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        sets = write_and_read(shingle_sets(lines.select(node, "line").join(nodes, "node", "left_semi")
                                           .groupBy("node").agg(F.first("line").alias("line"))), "line-shingles")
        both = F.size(F.array_intersect("set_a", "set_b"))
        return (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
                .where(both * (1 + threshold) >= threshold * (F.size("set_a") + F.size("set_b"))).select("a", "b"))

    groups = link_buckets(buckets, sketches, threshold, linked)
    places = lines.select(node, "id", "hash", "at").join(groups, "node", "left") \
                  .select(F.coalesce("group", "node").alias("group"), "id", "hash", "at")
    places = write_and_read(places, "line-places")
    first = places.groupBy("group").agg(F.min(F.struct("id", "hash", "at")).alias("first"), F.count("*").alias("n"))
    repeats = (places.join(first.where("n > 1"), "group").where(F.struct("id", "hash", "at") != F.col("first"))
               .groupBy("id", "hash").agg(F.collect_set("at").alias("repeats")))
    repeats = write_and_read(repeats, "repeated-lines")
    few = (repeats.agg(F.sum(F.size("repeats"))).first()[0] or 0) <= BROADCAST_LINES
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *own)
    left = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("repeats", i))
    text = F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n")).alias("text")
    return keyed.join(F.broadcast(repeats) if few else repeats, ["id", "hash"], "left").select(
        *[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.coalesce(F.size("repeats"), F.lit(0)).alias("lines_removed"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated lines, and how many each one lost."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "lines_removed", "text")
