"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never squared into a covariance matrix, nor gathered.  Each step sends a
direction v to the tasks, which return the sum of Xᵀ(Xv) over their rows.  The long vectors Xv
stay where the rows are: each is a combination X·y of the columns, so the driver keeps the short
y and orthogonalises these.  The steps leave a small bidiagonal matrix, whose singular vectors
and values give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import read_table, write_and_read

ROUNDING = 1e-14                 # what is left of a vector below this share is rounding
SCALE = 256                      # fixed-point steps of one


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learns.  Components are sorted by falling variance."""
    count: int                   # vectors it was fitted on
    mean: np.ndarray             # of each dimension
    components: np.ndarray       # unit vectors, one a row
    variances: np.ndarray        # along the components
    total: float                 # variance of all dimensions
    identity_error: float        # largest entry of the whitened covariance less the identity

    @property
    def projection(self) -> np.ndarray:
        """Maps a centred vector to its whitened coordinates."""
        return (self.components / np.sqrt(self.variances)[:, None]).T


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def sum_over_rows(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(rows)`` over all batches of ``vector``, up to rounding.  Each task sends one array."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(b, "vector")) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]}, pa.schema([("part", pa.list_(pa.float64()))]))

    parts = vectors.select("vector").mapInArrow(rows, "part array<double>")
    return parts.select(Summarizer.sum(array_to_vector("part")).alias("sum")).first()["sum"].toArray()


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many vectors of whole numbers there are, and the exact sum of each dimension.  The upper and lower halves of the numbers are added apart, so that no sum leaves 64 bits."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                total += np.r_[len(x), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total]}, pa.schema([("part", pa.list_(pa.int64()))]))

    parts = vectors.select("vector").mapInArrow(rows, "part array<bigint>")
    found = parts.select(F.posexplode("part").alias("at", "part")).groupBy("at").agg(F.sum("part")).orderBy("at").collect()
    count, *halves = [total for _, total in found]
    size = len(halves) // 2
    return count, [(high << 32) + low for high, low in zip(halves[:size], halves[size:], strict=True)]


def orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``basis``, taken out twice against rounding."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonal_components(gram: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right singular vectors, one a row.

    ``gram(y)`` returns Xᵀ(Xy).  Steps end when these values have settled, at the latest after
    ``size`` of them, when the decomposition is complete.
    """
    random = np.random.default_rng(1)
    right, combinations, images = [], [], []     # v; y with u = Xy; Xᵀu
    diagonal, above, largest = [], [], 0.0
    v = random.standard_normal(size)
    v /= np.linalg.norm(v)
    while True:
        y = v - above[-1] * combinations[-1] if above else v
        image = gram(y)
        for _ in range(2 if images else 0):
            along = np.array(combinations) @ image           # uᵀ(Xy) for all earlier u
            y, image = y - np.array(combinations).T @ along, image - np.array(images).T @ along
        alpha = np.sqrt(max(y @ image, 0.0))
        largest = max(largest, alpha)
        if alpha > np.sqrt(ROUNDING) * largest:
            y, image = y / alpha, image / alpha
        else:                                                # Xv lies among earlier u
            alpha, y, image = 0.0, np.zeros(size), np.zeros(size)
        right.append(v)
        combinations.append(y)
        images.append(image)
        diagonal.append(alpha)
        rest = orthogonal(image - alpha * v, right)
        beta = np.linalg.norm(rest)
        left, values, vectors = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        settled = len(right) >= wanted and (beta * np.abs(left[-1, :wanted]) <= ROUNDING * values[0]).all()
        # A start that misses a direction ends early, so an exact end alone doesn't count.
        if len(right) == size or (settled and beta > ROUNDING * largest):
            return values[:wanted], vectors[:wanted] @ np.array(right)
        if beta <= ROUNDING * largest:
            beta, rest = 0.0, orthogonal(random.standard_normal(size), right)
        above.append(beta)
        v = rest / np.linalg.norm(rest)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The leading components of ``vectors`` (``vector``: usable arrays of one length), read once
    a step.  There are fewer where the vectors vary in fewer directions; None without vectors."""
    first = vectors.select(F.size("vector").alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    count = vectors.count()
    mean = sum_over_rows(vectors, lambda x: x.sum(axis=0)) / count
    total = sum_over_rows(vectors, lambda x: np.square(x - mean).sum(keepdims=True).ravel())[0]

    def gram(y: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ y)
        return sum_over_rows(vectors, product)

    if total > 0:
        values, found = bidiagonal_components(gram, size, min(components, size))
        varies = values > 1e-7 * values[0]
        values, found = values[varies], found[varies]
    else:
        values, found = np.zeros(0), np.zeros((0, size))
    model = Whitening(count, mean, found, values ** 2 / count, total / count, 0.0)
    if not len(values):
        return model
    projection = model.projection

    def products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ projection
        return (white.T @ white).ravel()

    covariance = sum_over_rows(vectors, products).reshape(len(values), -1) / count
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(model.count, model.mean, found, model.variances, model.total, error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, the coordinates of ``vector`` along the components."""
    mean, projection = model.mean, model.projection

    def white(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), len(mean))
            found = (x - mean) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            yield pa.ListArray.from_arrays(offsets, found.ravel())

    return rows.withColumn("whitened", F.arrow_udf(white, "array<double>")("vector"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened coordinates of each embedding, one a row, with its distance from
    the mean.

    Vectors are taken in fixed point, so that sums and distances are exact; the components are
    fitted on the distinct ones.  Rows without a vector of finite numbers are left out, as are
    those whose vector has another length than most.  A distance beyond 64 bits is null.
    """
    table = read_table(spark, root, "embeddings").where(usable(F.col("embedding")))
    most = table.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    rows = table.where(F.size("embedding") == (most["size"] if most else 0)).select("vec_id", fixed.alias("vector"))
    distinct = write_and_read(rows.select("vector").distinct(), "distinct-vectors")
    model = fit_whitening(distinct)
    if model is None:
        return rows.selectExpr("vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                               "0D AS explained", "0D AS identity_error").limit(0)
    count, totals = exact_sums(distinct)
    sums = F.array(*[F.lit(str(s)).try_cast("bigint") for s in totals])
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(count).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda t, x: F.try_add(t, F.try_multiply(x, x)))
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return (whiten(rows.withColumn("deviation", deviation), model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
