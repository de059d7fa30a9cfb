"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors, centred, are the rows of a matrix that stays spread over the cluster.
One pass over them gives the product with a direction and the product back onto the
dimensions; both sides are made orthogonal to everything before, and the coefficients form
a small bidiagonal matrix. Its singular values and vectors are the deviations and
components. A left vector has one entry for each row, so it is never stored: it is the
matrix times a known short vector, and tasks work out their own rows of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.frames import staged

COMPONENTS = 16
STEPS = 256  # vectors of up to so many dimensions are decomposed wholly; longer ones until the components settle
ROUNDING = 1e-13

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """Rows fitted on, their sums in each dimension, and the components (columns) with their variances."""

    n: int
    sums: np.ndarray
    total: float = 0.0
    components: np.ndarray | None = None
    variances: np.ndarray | None = None

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each row from the mean, exact in whole numbers."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.apart(x) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The ``size`` numbers that ``measure`` gives for each block of rows, summed over all of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(_matrix(batch[0]))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], names=["place", "value"])

    out = np.zeros(size)
    for place, value in rows.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out


def bidiagonalise(product: Callable[[np.ndarray, np.ndarray], tuple], size: int, scale: float,
                  wanted: int = COMPONENTS, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Leading singular values, and right singular vectors as columns, of a matrix X with ``size`` columns.

    ``product(q, past)`` gives X'Xq, (X past)'Xq and the squared length of Xq. ``scale`` is the
    order of the largest singular value. Where a direction leads nowhere new, a random one
    takes its place, so equal singular values are all found.
    """
    rng = np.random.default_rng(12)

    def fresh(right: np.ndarray) -> np.ndarray:
        v = rng.normal(size=size)
        for _ in range(2):
            v -= right @ (right.T @ v)
        return v / np.linalg.norm(v)

    right, past, back = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    diagonal, above = [], []
    v = q = fresh(right)
    while True:
        right = np.column_stack([right, v])
        onto, overlap, square = product(q, past)
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        if alpha > ROUNDING * scale:
            short, onto = (q - past @ overlap) / alpha, (onto - back @ overlap) / alpha
        else:
            alpha, short, onto = 0.0, np.zeros(size), np.zeros(size)
        past, back = np.column_stack([past, short]), np.column_stack([back, onto])
        diagonal.append(alpha)
        rest = onto - alpha * v
        for _ in range(2):
            rest -= right @ (right.T @ rest)
        beta = np.linalg.norm(rest)
        left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        settled = beta * np.abs(left[-1, :wanted]).max() <= ROUNDING * scale
        if len(diagonal) == size or (len(diagonal) >= steps and settled):
            return values[:wanted], right @ turned[:wanted].T
        if beta > ROUNDING * scale:
            v, q = rest / beta, rest / beta - beta * short
        else:
            beta, v = 0.0, fresh(right)
            q = v
        above.append(beta)


def fit_whitening(rows: DataFrame, wanted: int = COMPONENTS) -> Whitening:
    """Components of ``rows``, whose only column holds whole-number vectors of one length.

    Only sums over all rows reach the driver, a few numbers for each dimension. Directions
    without variance are no components.
    """
    (name,) = rows.columns
    sums = rows.select(F.posexplode(name).alias("place", "value")).groupBy("place").agg(
        F.sum("value").alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    fit = Whitening(sums[0].n if sums else 0, np.array([r.total for r in sums], np.int64))
    if not sums:
        return fit
    fit.total = float(_summed(rows, lambda x: np.array([(fit.centred(x) ** 2).sum()]), 1)[0]) / fit.n
    size = len(sums)

    def product(q: np.ndarray, past: np.ndarray) -> tuple:
        def both(x: np.ndarray) -> np.ndarray:
            own = fit.centred(x) / np.sqrt(fit.n)
            ahead = own @ q
            return np.concatenate([ahead @ own, ahead @ (own @ past), [ahead @ ahead]])

        out = _summed(rows, both, size + past.shape[1] + 1)
        return out[:size], out[size:-1], out[-1]

    if fit.total:
        values, vectors = bidiagonalise(product, size, np.sqrt(fit.total), wanted)
        spread = values > 1e-7 * np.sqrt(fit.total)
        fit.components, fit.variances = vectors[:, spread], values[spread] ** 2
    return fit


def identity_error(rows: DataFrame, fit: Whitening) -> float:
    """Largest entry of the covariance of the whitened ``rows`` minus the identity."""
    size = len(fit.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = fit.whitened(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    found = _summed(rows, moments, size + size * size) / fit.n
    mean, square = found[:size], found[size:].reshape(size, size)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(size)).max())


def _exact_squares(apart: np.ndarray) -> list[int | None]:
    """Sum of squares of each row; null where it exceeds 64 bits."""
    if (apart.astype(float) ** 2).sum(1).max() < 2**62:
        return (apart * apart).sum(1).tolist()
    sums = [sum(v * v for v in row) for row in apart.tolist()]
    return [s if s < 2**63 else None for s in sums]


def whiten_vectors(vectors: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """Up to ``wanted`` whitened values of each row of ``vectors``: ``vec_id`` and ``x``, whole numbers.

    Each distinct vector counts once in the fit, so copies have no weight; every row is
    returned, repeated ones as often as they stand there. ``deviation`` is the squared distance from the
    mean times the square of ``n``, the number of vectors fitted on. Vectors of each length
    are fitted among themselves. Null vectors are left out; so are vectors that have no
    other to differ from, as nothing varies. Other columns play no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").where("size(x) > 0")
    distinct = staged(rows.select("x").distinct(), "whitening-rows")
    results = []
    for (length,) in distinct.select(F.size("x")).distinct().collect():  # a table holds vectors of one length, or of few
        same = distinct.where(F.size("x") == length)
        fit = fit_whitening(same, wanted)
        if fit.components is not None:
            results.append(_applied(rows.where(F.size("x") == length), fit, identity_error(same, fit)))
    return reduce(DataFrame.unionByName, results) if results else vectors.sparkSession.createDataFrame([], RESULT)


def _applied(rows: DataFrame, fit: Whitening, error: float) -> DataFrame:
    count = len(fit.variances)
    explained = fit.variances / fit.total

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                x = _matrix(batch[1])
                owner = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays([
                    batch[0].take(owner), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(owner), fit.n)), pa.array(_exact_squares(fit.apart(x)), pa.int64()).take(owner),
                    pa.array(fit.whitened(x).ravel()), pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(owner), error))], names=[c.split()[0] for c in RESULT.split(", ")])

    return rows.mapInArrow(apply, RESULT)
