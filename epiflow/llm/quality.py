"""Quality classifier on random-indexing word vectors.

Every word has a fixed sparse index vector with a few entries of 1 and -1.  The
vector of a word is the sum of the index vectors of its neighbours, so words that
occur in the same surroundings get similar vectors.  A document is the mean of its
word vectors, drawn towards the average document where it has few words.  A
two-layer network turns this mean into a logit, and a temperature that is fitted on
rows kept out of training makes the logit a probability.

Vectors and network are fitted on at most ``max_rows`` labelled documents.  The
fitted model has a fixed size, whatever the corpus; all documents are scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import read_table

BUCKETS = 1 << 15
DIMENSIONS = 64
ENTRIES = 4                      # entries that are not 0 in an index vector
MARKS = ("capitals", "number", "repeat")   # buckets 0, 1 and 2
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
CHUNK = 1 << 16                  # tokens handled at once
PRIOR = 8.0                      # tokens that the average document counts as


class Tokens:
    """Turns texts into bucket numbers and remembers frequent tokens."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def _bucket(self, token: str) -> int:
        if len(token) > 1 and token.isupper():
            return 0
        if token.isdigit():
            return 1
        return len(MARKS) + zlib.crc32(token.lower().encode("utf-8", "replace")) % (BUCKETS - len(MARKS))

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.known) > 500_000:
            self.known.clear()
        known, found = self.known, TOKEN.findall(text or "")
        for token in set(found).difference(known):
            known[token] = self._bucket(token)
        ids = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
        ids[1:][ids[1:] == ids[:-1]] = 2
        return ids


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the entries of every bucket's index vector."""
    rng = np.random.default_rng(7)
    return (rng.integers(0, DIMENSIONS, (BUCKETS, ENTRIES)),
            rng.choice(np.array([-1.0, 1.0]), (BUCKETS, ENTRIES)))


def context_sums(texts: Iterable[str | None], window: int = 2) -> np.ndarray:
    """Summed index vectors of the neighbours of every bucket."""
    positions, signs = index_vectors()
    total, tokens = np.zeros(BUCKETS * DIMENSIONS), Tokens()
    for text in texts:
        ids = tokens(text)
        for start in range(0, len(ids), CHUNK):
            part = ids[start:start + CHUNK + window]
            for gap in range(1, window + 1):
                for word, near in ((part[:-gap], part[gap:]), (part[gap:], part[:-gap])):
                    at = word[:, None] * DIMENSIONS + positions[near]
                    np.add.at(total, at.ravel(), signs[near].ravel())
    return total.reshape(BUCKETS, DIMENSIONS)


def pooled(texts: Iterable[str | None], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text (zeros for a text without tokens), then
    its number of tokens."""
    out, tokens = [], Tokens()
    for text in texts:
        ids = tokens(text)
        total = np.zeros(DIMENSIONS)
        for start in range(0, len(ids), CHUNK):
            total += vectors[ids[start:start + CHUNK]].sum(axis=0, dtype=np.float64)
        out.append(np.append(total / max(1, len(ids)), len(ids)))
    return np.array(out).reshape(-1, DIMENSIONS + 1)


@dataclass
class QualityModel:
    """Word vectors, the network's weights and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(standardised(x, self.mean, self.spread) @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, texts: Iterable[str | None]) -> np.ndarray:
        return sigmoid(self.logits(pooled(texts, self.vectors)) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def standardised(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Network inputs; a text without tokens is the average document."""
    count = x[:, -1:]
    return (x[:, :-1] - mean) / spread * (count / (count + PRIOR))


def fit_network(x: np.ndarray, y: np.ndarray, *, hidden: int = 32, steps: int = 3000,
                rate: float = 0.005, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Train the two layers with Adam on the cross-entropy."""
    rng = np.random.default_rng(11)
    mean, spread = x[:, :-1].mean(axis=0), x[:, :-1].std(axis=0) + 1e-6
    x = standardised(x, mean, spread)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), min(256, len(x)))
        inner = np.tanh(x[rows] @ layers[0] + layers[1])
        error = (sigmoid(inner @ layers[2] + layers[3][0]) - y[rows]) / len(rows)
        back = np.outer(error, layers[2]) * (1 - inner ** 2)
        slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, np.array([error.sum()])]
        for w, g, m, v in zip(layers, slopes, first, second, strict=True):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return mean, spread, layers


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the lowest cross-entropy."""
    def loss(t: float) -> float:
        p = np.clip(sigmoid(logits / t), 1e-9, 1 - 1e-9)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())
    return float(min(np.geomspace(0.2, 20, 200), key=loss))


def fit_quality(labelled: DataFrame, *, tasks: int = 8) -> QualityModel | None:
    """Fit on the columns ``text``, ``label`` (0 or 1) and ``calibrate``
    (boolean: for the temperature only).  None without training rows.

    Executors read the texts; the driver gets one vector per row and ``tasks``
    partial sums of fixed size.
    """
    labelled = labelled.repartition(tasks, F.xxhash64("text"))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = context_sums(t for batch in batches for t in batch["text"])
        yield pd.DataFrame({"sums": [total.astype(np.float32).tobytes()]})

    def means(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [x.tobytes() for x in pooled(batch["text"], vectors)], "label": batch["label"],
                                "calibrate": batch["calibrate"]})

    total = np.zeros(BUCKETS * DIMENSIONS)
    for row in labelled.where("NOT calibrate").select("text").mapInPandas(sums, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"], np.float32)
    vectors = total.reshape(BUCKETS, DIMENSIONS)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = (vectors / np.maximum(length, 1e-9)).astype(np.float32)
    # As bytes, since lists of Python numbers take several times the memory of the driver.
    rows = labelled.mapInPandas(means, "x binary, label int, calibrate boolean").toPandas()
    x = np.frombuffer(b"".join(rows["x"])).reshape(-1, DIMENSIONS + 1)
    y, rest = rows["label"].to_numpy(float), rows["calibrate"].to_numpy(bool)
    if rest.all():
        return None
    # In a fixed order, so that equal rows give an equal model.
    order = np.lexsort([y, *x.T[::-1]])
    x, y, rest = x[order], y[order], rest[order]
    model = QualityModel(vectors, *fit_network(x[~rest], y[~rest]))
    if len(np.unique(y[rest])) == 2:
        model.temperature = fit_temperature(model.logits(x[rest]), y[rest])
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, *, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for every row; an existing column
    of that name is replaced.

    A null text counts as empty, and an empty text gets the score of the
    average document.  Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.probabilities(batch))

    return docs.withColumn("score", score(F.col(text)))


def remainder(doc_id: Column | str, n: int = 5) -> Column:
    """crc32 of the id as text, modulo ``n``: splits documents into folds."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(n))


def fit_on_labels(documents: DataFrame, labels: DataFrame, *, max_rows: int = 20_000) -> QualityModel | None:
    """Fit on labelled documents outside fold 0, one fifth of them for the
    temperature.  Of more than ``max_rows``, those with the lowest id hashes are
    taken.  Rows without label or id are not used."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(remainder("doc_id") != 0)
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_quality(labelled.select("text", "label", (remainder("doc_id") == 1).alias("calibrate")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (remainder("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
