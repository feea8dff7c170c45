"""Whitening of embeddings by their leading principal components.

The components are eigenvectors of the covariance matrix, which is never
built. A Jacobi-Davidson search needs only its products with a few vectors
at a time, and Spark forms each as a sum over all centred embeddings. The
search keeps a small basis, takes the best eigenvector estimates in it, and
widens it by corrections that solve a projected linear system with a few
MINRES steps. Estimates whose residual is down to rounding error are locked
and projected out of all later work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import stored

# Embeddings become whole numbers ``floor(SCALE * x) + OFFSET``, so that their sums are exact.
SCALE = 1024
OFFSET = 100_000
# Components beyond this cannot be summed exactly; no real embedding comes near.
LARGEST = 1e6

INNER_STEPS = 3
# Basis vectors kept, as a multiple of the components sought, before the basis is cut back.
BASIS = 8
# A residual is rounding error below the first share of the largest eigenvalue. Sums over very many
# rows may end a little higher: the search also ends once residuals below the second stop falling.
PRECISION = 4e-15
STALLED = 1e-12


def whole_numbers(vector: Column) -> Column:
    """The components as whole numbers, or null if the vector or a component is null, not finite or beyond ``LARGEST``."""
    fit = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    return F.when(fit, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix with a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(rows: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all batches of an array column, flat; its size must not depend on the batch."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = sum(parts)
        if np.ndim(found):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([found])})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(measure(_rows(b.column(0))).ravel() for b in batches if b.num_rows)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(_rows(b.column(0)).sum(0) for b in batches if b.num_rows)

    # A task hands on one short row, however many it has read.
    schema = f"sums array<{kind}>"
    found = rows.select(column).mapInArrow(measured, schema).repartition(1).mapInArrow(together, schema).collect()
    return np.array(found[0][0] if found else [])


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions ``x`` of ``product(x) = right`` for a symmetric ``product``, all columns side by side."""
    beta = np.linalg.norm(right, axis=0)
    v, last = right / beta, np.zeros_like(right)
    x, w, w_last = (np.zeros_like(right) for _ in range(3))
    cos, cos_last, sin, sin_last = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    rest, before = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        p = product(v)
        alpha = np.sum(v * p, 0)
        p -= alpha * v + before * last
        after = np.linalg.norm(p, axis=0)
        delta = cos * alpha - cos_last * sin * before
        one, two, three = np.hypot(delta, after), sin * alpha + cos_last * cos * before, sin_last * before
        going = one > 1e-14 * beta  # false where a column has its whole solution
        one = np.where(going, one, 1.0)
        w, w_last = (v - three * w_last - two * w) / one * going, w
        cos_last, cos, sin_last, sin = cos, delta / one, sin, after / one
        x += cos * rest * w
        rest = -sin * rest
        v, last, before = np.divide(p, after, out=np.zeros_like(p), where=after > 1e-14 * beta), v, after
    return x


def _outside(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` without their parts along the orthonormal ``basis``; twice, as once leaves rounding errors."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _orthonormal(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    added = []
    for v in (vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)).T:
        v = _outside(np.column_stack([basis, *added]), v)
        if np.linalg.norm(v) > 1e-10:
            added.append(v / np.linalg.norm(v))
    return np.column_stack(added) if added else np.zeros((len(basis), 0))


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix.

    ``product`` multiplies the matrix of ``size`` rows with the columns it is given.
    """
    locked = np.zeros((size, 0))
    basis = _orthonormal(locked, np.random.default_rng(1).normal(size=(size, min(size, 2 * count))))
    image = product(basis)
    largest, stalled, best = 0.0, 0, np.inf
    while locked.shape[1] < count:
        value, turn = np.linalg.eigh(basis.T @ image)
        value, turn = value[::-1], turn[:, ::-1]
        largest = max(largest, value[0])
        wanted = min(count - locked.shape[1], len(value))
        estimate = basis @ turn[:, :wanted]
        residual = _outside(locked, image @ turn[:, :wanted] - estimate * value[:wanted])
        error = np.linalg.norm(residual, axis=0) / (largest or 1.0)
        stalled = 0 if error.max() < best / 2 else stalled + 1
        best = min(best, error.max())
        done = (error <= PRECISION) | ((error <= STALLED) & (stalled >= 3))
        # Lock from the largest down, so that none is passed over.
        ready = wanted if done.all() else int(np.argmin(done))
        if ready:
            locked = np.column_stack([locked, _orthonormal(locked, estimate[:, :ready])])
            basis, image, stalled, best = basis @ turn[:, ready:], image @ turn[:, ready:], 0, np.inf
            if locked.shape[1] == count:
                break
            estimate, residual, value, done = estimate[:, ready:], residual[:, ready:], value[ready:], done[ready:]
        elif basis.shape[1] > BASIS * count:
            basis, image = basis @ turn[:, :2 * count], image @ turn[:, :2 * count]
        open_ = np.flatnonzero(~done)
        known = np.column_stack([locked, estimate])
        shifts = value[open_]
        correction = minres(lambda v: _outside(known, product(v) - v * shifts), -_outside(known, residual[:, open_]), INNER_STEPS)
        added = _orthonormal(np.column_stack([locked, basis]), correction)
        if not added.shape[1]:  # the corrections hold nothing new: try any other direction
            added = _orthonormal(np.column_stack([locked, basis]), np.random.default_rng(basis.shape[1]).normal(size=(size, 1)))
        if added.shape[1]:
            basis, image = np.column_stack([basis, added]), np.column_stack([image, product(added)])
    value, turn = np.linalg.eigh(locked.T @ product(locked))
    return value[::-1], locked @ turn[:, ::-1]


@dataclass
class Whitening:
    """What was learned from ``n`` embeddings; ``components`` holds a unit eigenvector per column."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Subtracts the mean: its whole part exactly, then the rest, so that no digits are lost."""
        whole = self.sums // max(1, self.n)
        part = (self.sums - whole * self.n) / max(1, self.n)
        return lambda x: (x - whole) - part

    @staticmethod
    def fit(rows: DataFrame, components: int) -> Whitening:
        """Learn from all ``rows(x)``, arrays of whole numbers of one length."""
        n = rows.count()
        sums = total(rows, "x", lambda x: x.sum(0), "long") if n else np.zeros(0, np.int64)
        model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
        if not len(sums):
            return model
        centred = model.centred()

        def covariance_times(v: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                x = centred(x)
                return x.T @ (x @ v)
            return total(rows, "x", part).reshape(v.shape) / n

        model.total_variance = float(total(rows, "x", lambda x: np.array([np.sum(centred(x) ** 2)]))[0]) / n
        if model.total_variance > 0:
            values, vectors = leading_eigenvectors(covariance_times, len(sums), min(components, len(sums)))
            spread = values > 1e-12 * values[0]
            model.variances, model.components = values[spread], vectors[:, spread]
        return model

    def whitened(self, x: Column) -> Column:
        """The centred vector along each component, in units of its standard deviation."""
        centred, scaled = self.centred(), self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def along(column: pa.Array) -> pa.Array:
            found = centred(_rows(column)) @ scaled if len(column) else np.zeros((0, scaled.shape[1]))
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * scaled.shape[1], found.ravel())

        return along(x)


def whiten(vectors: DataFrame, components: int = 8) -> tuple[DataFrame, Whitening]:
    """``(vec_id, deviation, whitened)`` for every usable row of ``vectors(vec_id, embedding)``, and the model behind it.

    ``whitened`` has unit variance along each of the leading ``components``
    and no covariance between them. ``deviation`` is the exact sum over
    dimensions of ``(n * x - S) ** 2`` for the whole numbers ``x`` that stand
    for the row's components and their sums ``S`` over ``n`` rows.

    Rows whose vector is null or holds a null, non-finite or absurdly large
    component take no part. Repeated rows each count; vectors shorter than
    the longest end in zeros. Components along which the rows do not differ
    are left out, so equal rows have none. Other columns are ignored.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where("x is not null")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(size) - F.size("x")))
    rows = stored(rows.select("vec_id", F.when(F.size("x") < size, padded).otherwise(F.col("x")).alias("x")), "whole-vectors")
    model = Whitening.fit(rows, components)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    exact = F.zip_with("x", sums, lambda x, s: x.cast("decimal(19,0)") * F.lit(model.n).cast("decimal(12,0)") - s.cast("decimal(38,0)"))
    deviation = F.aggregate(exact, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + (d * d).cast("decimal(38,0)")).cast("decimal(38,0)"))
    return rows.select("vec_id", deviation.alias("deviation"), model.whitened(F.col("x")).alias("whitened")), model


def covariance_error(rows: DataFrame, column: str = "whitened") -> float:
    """The largest difference between the covariance matrix of an array column and the identity; 0 without rows."""
    n = rows.count()
    mean = total(rows, column, lambda w: w.sum(0)) / max(1, n)
    products = total(rows, column, lambda w: (w - mean).T @ (w - mean))
    return float(np.abs(products.reshape(len(mean), -1) / n - np.eye(len(mean))).max()) if len(mean) else 0.0
