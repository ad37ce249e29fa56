"""Whitening of embeddings by shifted CholeskyQR.

The centred distinct vectors form a tall matrix A. A pass over the data gives the Gram matrix of
its rows, whose Cholesky factor R orthogonalises them through a triangular solve. A shift of the
first Gram matrix keeps the factor defined however close to dependent the columns are, and further
passes over the solved rows remove what the shift left (Fukaya et al., "Shifted Cholesky QR for
computing the QR factorization of ill-conditioned matrices", 2020). The product of the factors has
the singular values and right vectors of A, which are the deviations and components. Tasks return
one small matrix each; rows never leave them.

Components are stored as whole numbers, so that centring is exact whatever their offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vectors import finite_vectors, matrix
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000
#: Components beyond this do not fit the whole numbers.
LARGEST = 2.0 ** 30
COMPONENTS = 16
MAX_PASSES = 8
#: A component counts as none if its deviation is below this part of the largest one.
FLAT = 1e-7
SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


class Centre:
    """Exact means of whole numbers: `n` rows with the sums `sums`."""

    def __init__(self, n: int, sums: Sequence[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def times_n(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly."""
        return (x - self.whole) * self.n - self.rest

    def rows(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of squares of `times_n`, or null where it exceeds 64 bits."""
        fits = (self.rows(x) ** 2).sum(1) * float(self.n) ** 2 < 9e18
        return pa.array((self.times_n(x) ** 2).sum(1), mask=~fits)


def solved(rows: np.ndarray, factors: Sequence[np.ndarray]) -> np.ndarray:
    """rows * R^-1 for each upper triangular factor R in turn, by forward substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for k in range(r.shape[1]):
            out[:, k] = (rows[:, k] - out[:, :k] @ r[:k, k]) / r[k, k]
        rows = out
    return rows


def gram(fit: DataFrame, change, size: int) -> np.ndarray:
    """The sum over all rows of the products of every two columns of `change(x)`."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = change(matrix(batch["x"], np.int64))
            total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total[i, j]})

    out = np.zeros((size, size))
    for i, j, value in fit.mapInArrow(add_up, "i bigint, j bigint, value double") \
            .groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value
    return out


def triangular_factor(fit: DataFrame, centre: Centre, size: int) -> np.ndarray:
    """R of the QR decomposition of the centred rows."""
    factors: list[np.ndarray] = []
    shift = 11 * (centre.n * size + size * (size + 1)) * np.finfo(float).eps / 2
    whole = np.eye(size)
    for _ in range(MAX_PASSES):
        g = gram(fit, lambda x: solved(centre.rows(x), factors), size)
        if factors and abs(g - np.eye(size)).max() < 1e-13 * size:
            break
        try:
            r = np.linalg.cholesky(g + (0 if factors else shift * np.trace(g)) * np.eye(size)).T
        except np.linalg.LinAlgError:  # columns that depend on others
            r = np.linalg.cholesky(g + shift * max(np.trace(g), 1) * np.eye(size)).T
        factors.append(r)
        whole = r @ whole
    return whole


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the main components, scaled to variance 1.

    Returns for each vector and component, largest first: vec_id, component (from 1), n (distinct
    vectors), deviation (squared distance to the mean in whole numbers, times n squared; null
    beyond 64 bits), whitened, explained (share of the variance) and identity_error (largest
    difference between the covariance of `whitened` over distinct vectors and the identity).

    Null, empty and non-finite vectors, those of a rarer length and those with a component beyond
    2^30 are left out. Repeated vectors count once in the fit and are all returned. Directions in
    which the vectors do not differ are no components, so equal vectors alone give no row.
    """
    spark = embeddings.sparkSession
    rows = finite_vectors(embeddings, F.forall("vector", lambda v: F.abs(v) <= LARGEST)).select(
        "vec_id", F.transform("vector", lambda v: F.floor(v.cast("double") * SCALE) + OFFSET).alias("x"))
    fit = cut_lineage(rows.select("x").distinct())
    n = fit.count()
    sums = [s for _, s in sorted(fit.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)"))).collect())]
    if n < 2:
        return spark.createDataFrame([], SCHEMA)
    size, centre = len(sums), Centre(n, [int(s) for s in sums])
    _, spread, axes = np.linalg.svd(triangular_factor(fit, centre, size))
    used = min(components, int((spread > FLAT * spread[0]).sum()))
    to_white = axes[:used].T / spread[:used] * np.sqrt(n)
    explained = spread ** 2 / (spread ** 2).sum()
    error = abs(gram(fit, lambda x: centre.rows(x) @ to_white, used) / n - np.eye(used)).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], np.int64)
            each = np.repeat(np.arange(len(x)), used)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(each)),
                "component": np.tile(np.arange(1, used + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n), "deviation": centre.deviation(x).take(pa.array(each)),
                "whitened": (centre.rows(x) @ to_white).ravel(), "explained": np.tile(explained[:used], len(x)),
                "identity_error": np.full(len(each), error)})

    return rows.mapInArrow(project, SCHEMA)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 16 main components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
