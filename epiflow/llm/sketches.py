"""Parity sketches of sets, and the search for close pairs among them.

An element flips one bit of its set's sketch.  Bits that differ between two sketches stand for
elements that only one set has, so their number is at most that of these elements.  It rules out
most pairs without a look at the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1024                     # members of a bucket that are compared with as many others at once
WORDS_AT_ONCE = 1 << 21


def bit_sketch(elements: np.ndarray) -> bytes:
    """The parities of hashed elements over a power of two of bits, four for each element or more."""
    bits = 1 << max(6, (4 * len(elements) - 1).bit_length())
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


class Sketches:
    """Sketches side by side in memory, with the sizes of their sets."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray) -> None:
        self.words = np.frombuffer(b"".join(sketches), np.uint64)
        self.lengths = np.array([len(s) // 8 for s in sketches], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.sizes = sizes

    def _folded(self, rows: np.ndarray, length: int, short: int) -> np.ndarray:
        words = self.words[self.starts[rows][:, None] + np.arange(length)]
        return np.bitwise_xor.reduce(words.reshape(len(rows), -1, short), axis=1)

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair, at least how few elements only one of the sets has."""
        found = np.zeros(len(a), np.int64)
        shapes = self.lengths[a] << 32 | self.lengths[b]
        for shape in np.unique(shapes):
            pairs, one, other = np.flatnonzero(shapes == shape), int(shape >> 32), int(shape & 0xFFFFFFFF)
            short, step = min(one, other), max(1, WORDS_AT_ONCE // max(one, other))
            for i in range(0, len(pairs), step):
                at = pairs[i:i + step]
                apart = self._folded(a[at], one, short) ^ self._folded(b[at], other, short)
                found[at] = np.bitwise_count(apart).sum(axis=1)
        return found

    def close(self, a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs may reach the Jaccard ``threshold``, and their differences."""
        x, y = self.sizes[a], self.sizes[b]
        able = np.flatnonzero(np.minimum(x, y) >= threshold * np.maximum(x, y) - 1e-9)
        apart = self.differences(a[able], b[able])
        kept = apart <= (1 - threshold) / (1 + threshold) * (x + y)[able] + 1e-9
        return able[kept], apart[kept]


def spanning_pairs(a: np.ndarray, b: np.ndarray, weight: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The lightest pairs that connect all groups which the pairs connect (Borůvka's algorithm)."""
    order, chosen = np.argsort(weight, kind="stable"), []
    while len(order := order[group[a[order]] != group[b[order]]]):
        ends = np.column_stack([group[a[order]], group[b[order]]])
        picked = order[np.unique(np.unique(ends.ravel(), return_index=True)[1] // 2)]
        chosen.append(picked)
        x, y, top = group[a[picked]], group[b[picked]], np.arange(group.max() + 1)
        while (top[x] != top[y]).any():
            low = np.minimum(top[x], top[y])
            np.minimum.at(top, x, low)
            np.minimum.at(top, y, low)
            top = top[top]
        group = top[group]
    return np.concatenate(chosen) if chosen else order


def _close_in_units(rows: pd.DataFrame, threshold: float, every: bool) -> pd.DataFrame:
    """Pairs of one or more whole units of work, which are sorted."""
    unit = rows.groupby(["key", "low", "high"], sort=False).ngroup().to_numpy()
    group = rows.groupby(["key", "low", "high", "group"], sort=False).ngroup().to_numpy()
    chunk, one_chunk = rows["chunk"].to_numpy(), (rows["low"] == rows["high"]).to_numpy()
    sketches = Sketches(rows["sketch"].tolist(), rows["n"].to_numpy())
    left = np.searchsorted(unit, unit, side="right") - np.arange(len(unit))     # members from here on
    found, first, lag = [], np.arange(len(unit)), 0
    while len(first := first[left[first] > (lag := lag + 1)]):
        a = first[(group[first] != group[first + lag]) & (one_chunk[first] | (chunk[first] != chunk[first + lag]))]
        kept, apart = sketches.close(a, a + lag, threshold)
        found.append(np.column_stack([a[kept], a[kept] + lag, apart]))
    pairs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    if not every:
        pairs = pairs[spanning_pairs(*pairs.T, group)]
    ends = rows["node"].to_numpy()[pairs[:, :2]]
    return pd.DataFrame({"a": ends.min(axis=1), "b": ends.max(axis=1)})


def close_pairs(members: DataFrame, threshold: float, *, every: bool) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes that share a bucket, belong to different groups and may reach
    the Jaccard ``threshold``: ``every`` one, or as many as connect the groups.

    ``members`` has ``key``, ``total`` (members of the key), ``node``, ``group``, ``n`` and
    ``sketch``.  Large buckets are cut into chunks, and each pair of chunks is compared on its
    own, so no task holds a whole bucket.  Only close pairs leave a task.
    """
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[["key", "low", "high"]] == rows[["key", "low", "high"]].iloc[-1]).all(axis=1)
            held = rows[last]
            if not last.all():
                yield _close_in_units(rows[~last], threshold, every)
        if held is not None:
            yield _close_in_units(held, threshold, every)

    chunks = F.ceil(F.col("total") / CHUNK).cast("int")
    units = (members.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .select("key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                     "chunk", "node", "group", "n", "sketch"))
    return (units.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInPandas(pairs, "a bigint, b bigint").distinct())


def likely_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) that their ``sketches`` (``node``, ``n``, ``sketch``) don't rule out."""
    @F.pandas_udf("boolean")
    def close(n_a: pd.Series, n_b: pd.Series, sketch_a: pd.Series, sketch_b: pd.Series) -> pd.Series:
        count = len(n_a)
        both = Sketches([*sketch_a, *sketch_b], np.concatenate([n_a.to_numpy(), n_b.to_numpy()]))
        kept = np.zeros(count, bool)
        kept[both.close(np.arange(count), np.arange(count) + count, threshold)[0]] = True
        return pd.Series(kept)

    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(*[F.col(c).alias(new) for c, new in (
            ("node", side), ("n", f"n_{side}"), ("sketch", f"sketch_{side}"))]), side)
    return pairs.where(close("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b")
