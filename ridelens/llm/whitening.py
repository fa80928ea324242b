"""Whitening of vectors: leading principal components, each scaled to unit variance.

Sums and centred products are gathered per task and added up in Spark; only one
covariance matrix reaches Spark's driver, whose size depends on the dimensions alone.
Its leading eigenvalues are found by spectrum slicing: the signs of the pivots in an
LDL' factorisation of the matrix less a shift tell how many eigenvalues lie above the
shift, so halving an interval isolates the one of a given number. Rayleigh quotient
iteration then converges to it, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.workspace import scratch_table

#: Share of the largest entry that a single pivot must have, so that factors stay small.
_PIVOT_SHARE = (1 + 17 ** 0.5) / 8
#: Eigenvalues closer than this, relative to the largest, count as equal, and below it as zero.
_CLOSE = 1e-13


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its shifted LDL' factors."""
    a, found = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        size = np.abs(a)
        k = int(size.diagonal().argmax())
        i, j = np.unravel_index(int(size.argmax()), a.shape)
        if not size[i, j]:
            break
        if size[k, k] >= _PIVOT_SHARE * size[i, j]:
            chosen, found = [k], found + int(a[k, k] > 0)
        else:  # a pair of rows with one eigenvalue of either sign
            chosen, found = [i, j], found + 1
        rest = np.delete(np.arange(len(a)), chosen)
        side = a[np.ix_(rest, chosen)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(chosen, chosen)], side.T)
        a = (a + a.T) / 2
    return found


def _rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the ``known`` ones."""
    norm = np.abs(matrix).sum(axis=1).max()
    vector = np.random.default_rng(len(known)).standard_normal(len(matrix))
    value, before = shift, np.inf
    for step in range(60):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 1e-15 * norm) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector = vector / np.linalg.norm(vector)
        rayleigh = float(vector @ matrix @ vector)
        left = np.linalg.norm(matrix @ vector - rayleigh * vector)
        if left <= 1e-15 * norm or step > 4 and left >= before:
            break
        value, before = (rayleigh if step else shift), left
    return rayleigh, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Eigenvalues that are zero to double precision are left out. Equal ones get
    vectors at right angles. Each vector's largest entry is positive.
    """
    values, vectors = [], np.zeros((0, len(matrix)))
    top = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    if not top:
        return np.zeros(0), vectors
    close = _CLOSE * top
    counts = {close: eigenvalues_above(matrix, close), top * (1 + 1e-9): 0}
    for k in range(1, min(most, counts[close]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= k)
            high = min(s for s, n in counts.items() if n < k)
            middle = (low + high) / 2
            alone = counts[low] == k and counts[high] == k - 1
            if alone or high - low <= close:
                value, vector = _rayleigh(matrix, middle, vectors)
                if (high - low <= close or low < value < high) and \
                        eigenvalues_above(matrix, value - close) >= k > eigenvalues_above(matrix, value + close):
                    break
                if high - low <= close / 4:
                    raise ArithmeticError(f"eigenvalue {k} can't be told from its neighbours")
            counts[middle] = eigenvalues_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def _rows(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, kind: str, add) -> np.ndarray:
    """The sum over all rows of what ``add`` makes of a matrix of vectors, element by element."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = add(_rows(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    parts = vectors.select("vector").mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums").alias("at", "part"))
    return np.array([r.total for r in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()])


@dataclass
class Moments:
    """Number, sums by dimension (exact for whole numbers) and covariance (divisor ``n``) of a set of vectors."""
    n: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(vectors: DataFrame) -> Moments:
    """The moments of a column ``vector`` of lists of one length, centred before they are multiplied."""
    kind = "bigint" if vectors.schema["vector"].dataType.elementType.typeName() == "long" else "double"
    n = vectors.count()
    if not n:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    sums = _summed(vectors, kind, lambda rows: rows.sum(axis=0))
    mean = sums / n
    products = _summed(vectors, "double", lambda rows: (rows - mean).T @ (rows - mean)).reshape(len(mean), -1)
    return Moments(n, sums, (products + products.T) / 2 / n)


@dataclass
class Whitening:
    """What turns vectors into components of unit variance; ``identity_error`` is how far the
    covariance of the whitened vectors that it was fitted on is from the identity at most."""
    fitted: Moments
    values: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.values / max(np.trace(self.fitted.covariance), 1e-300)).tolist()

    def apply(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``whitened``, an array of components, for their column ``vector``."""
        mean, scaled = self.fitted.sums / max(1, self.fitted.n), (self.components / np.sqrt(self.values)[:, None]).T

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            if not len(vectors) or not scaled.size:
                return pa.array([[]] * len(vectors), pa.list_(pa.float64()))
            found = (_rows(vectors) - mean) @ scaled
            return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), found.ravel())

        return rows.withColumn("whitened", project("vector"))


def complete_vectors(rows: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, vector)`` of rows whose vector, as doubles, is whole and finite.

    Vectors that are NULL or hold a NULL, NaN or infinite entry are dropped, and so
    are those of another length than most (of several lengths, the longest). Repeated
    rows and NULL ids stay; other columns are ignored.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    vectors = vectors.filter(finite & (F.size("vector") > 0))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.filter(F.size("vector") == (usual["size"] if usual else 0))


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """A whitening learned from the distinct values of a column ``vector``.

    There are fewer components if the distinct vectors vary in fewer directions: none
    for no vectors or a single one.
    """
    distinct = scratch_table(vectors.sparkSession, vectors.select("vector").distinct(), "distinct-vectors")
    found = moments(distinct)
    whitening = Whitening(found, *leading_eigenpairs(found.covariance, components))
    if len(whitening.values):
        own = moments(whitening.apply(distinct).select(F.col("whitened").alias("vector"))).covariance
        whitening.identity_error = float(np.abs(own - np.eye(len(own))).max())
    return whitening
