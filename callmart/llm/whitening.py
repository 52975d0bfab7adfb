"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The covariance matrix is never built.  The Jacobi-Davidson method needs only
its products with a few vectors at a time, and each product is one pass of all
tasks over the centred vectors.  The search space proposes components by
Rayleigh-Ritz; for each that is not yet exact, a projected correction equation,
solved by some steps of MINRES, gives the direction to search next.
Components that are exact to double precision are locked and leave the search.

Vectors are integers, as quantised embeddings are, so that sums are exact and a
large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.storage import stored

COMPONENTS = 8
BLOCK_BYTES = 4 << 20
PRECISION = 2.0**-46  # residual against the largest variance, near what a sum over all rows can reach
SPACE = 96  # directions searched at once before the weakest go
INNER_STEPS = 6
ROUNDS = 300
SUMS = 4  # tasks that add up the results of all others

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """Fitted on ``n`` vectors: their sums, unit ``components`` in columns, the variance along each, and in all."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def numerators(self, vectors: np.ndarray) -> np.ndarray:
        """``n * (x - mean)``, exact."""
        return self.n * vectors - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.numerators(vectors) / self.n @ self.components / np.sqrt(self.variances)


def _blocks(dims: int):
    size = max(1, BLOCK_BYTES // (8 * dims))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                vectors = part["_vector"].flatten()
                yield pa.record_batch([pa.array([part["_id"].to_pylist()], pa.list_(pa.int64())), pa.array([vectors.to_numpy().tobytes()], pa.binary())],
                                      ["ids", "vectors"])
    return run


def vector_blocks(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """The usable vectors in blocks ``ids, vectors``, and their dimension."""
    each = F.col(vector_col)
    whole = (vectors.where(each.isNotNull() & F.forall(each, lambda x: x.isNotNull()) & (F.size(each) > 0))
             .select(F.col(id_col).cast("long").alias("_id"), each.cast("array<long>").alias("_vector")))
    kinds = whole.groupBy(F.size("_vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = kinds.dims if kinds else 1
    return stored(whole.where(F.size("_vector") == dims).mapInArrow(_blocks(dims), "ids array<long>, vectors binary"), "vector-blocks"), dims


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type, dims: int) -> np.ndarray | None:
    """The sum of ``part(vectors)`` over all blocks: within tasks, then over a few tasks, then here."""
    def add(values: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for value in values:
            total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch([pa.array([total.astype(kind).tobytes()], pa.binary())], ["part"])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(np.frombuffer(v.as_buffer(), np.float64 if kind is np.float64 else np.int64).reshape(-1, dims))
                   for batch in batches for v in batch["vectors"])

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(v.as_buffer(), kind) for batch in batches for v in batch["part"])

    rows = blocks.select("vectors").mapInArrow(parts, "part binary").repartition(SUMS).mapInArrow(sums, "part binary").collect()
    return sum(np.frombuffer(r.part, kind) for r in rows) if rows else None


def _centred(model: Whitening, dims: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for v in batch["vectors"]:
                x = np.frombuffer(v.as_buffer(), np.int64).reshape(-1, dims)
                yield pa.record_batch([pa.array([(model.numerators(x) / model.n).tobytes()], pa.binary())], ["vectors"])
    return run


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Some steps towards ``x`` with ``apply(x) = right``, for every column by itself; ``apply`` is symmetric."""
    def unit(x: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return x / np.where(norm > 0, norm, 1)

    x = before = w_before = w = np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    v, eta = unit(right, beta), beta
    cos_before = cos = np.ones_like(beta)
    sin_before = sin = np.zeros_like(beta)
    for _ in range(steps):
        ahead = apply(v)
        alpha = (v * ahead).sum(axis=0)
        ahead = ahead - alpha * v - beta * before
        beta_next = np.linalg.norm(ahead, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, beta_next)
        w_before, w = w, unit(v - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w, length)
        cos_before, cos = cos, unit(diagonal, length)
        sin_before, sin = sin, unit(beta_next, length)
        x = x + cos * eta * w
        eta = -sin * eta
        before, v, beta = v, unit(ahead, beta_next), beta_next
    return x


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to the known ones."""
    old = np.hstack(known)
    norm = np.linalg.norm(new, axis=0)
    new = new[:, norm > 0] / norm[norm > 0]
    for _ in range(2):
        new = new - old @ (old.T @ new)
        basis, weight, _ = np.linalg.svd(new, full_matrices=False)
        new = basis[:, weight > 1e-10]
    return new


def leading_eigenpairs(product: Product, dims: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric positive matrix, falling, and unit eigenvectors in columns."""
    k = min(k, dims)
    nothing = np.zeros((dims, 0))
    locked, largest = nothing, 0.0
    space = _orthonormal(np.random.default_rng(0).normal(size=(dims, min(dims, 2 * k))), nothing)
    images = product(space)
    for _ in range(ROUNDS):
        values, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        turn = turn[:, ::-1]
        values, space, images = values[::-1], space @ turn, images @ turn
        want = k - locked.shape[1]
        errors = images[:, :want] - space[:, :want] * values[:want]
        errors = errors - locked @ (locked.T @ errors)
        largest = max(largest, float(values[0]))
        complete = locked.shape[1] + space.shape[1] == dims
        exact = np.linalg.norm(errors, axis=0) <= PRECISION * largest
        done = want if complete else int(np.argmin(np.append(exact, False)))  # from the largest on, without a gap
        locked = np.hstack([locked, space[:, :done]])
        space, images, values, errors = space[:, done:], images[:, done:], values[done:], errors[:, done:]
        if locked.shape[1] == k:
            image = product(locked)
            values, turn = np.linalg.eigh((locked.T @ image + image.T @ locked) / 2)
            return values[::-1], locked @ turn[:, ::-1]
        targets = values[:errors.shape[1]]
        fixed = np.hstack([locked, space[:, :errors.shape[1]]])

        def outside(x: np.ndarray, fixed: np.ndarray = fixed) -> np.ndarray:
            return x - fixed @ (fixed.T @ x)

        found = minres(lambda x, targets=targets, outside=outside: outside(product(x) - x * targets), outside(-errors), INNER_STEPS)
        if space.shape[1] + found.shape[1] > SPACE:
            space, images = space[:, :SPACE // 2], images[:, :SPACE // 2]
        new = _orthonormal(found, locked, space)
        if not new.shape[1]:  # rounding hides what is missing: search elsewhere
            new = _orthonormal(np.random.default_rng(space.shape[1]).normal(size=(dims, k)), locked, space)
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    raise RuntimeError(f"only {locked.shape[1]} of {k} components were found to double precision")


def fit(blocks: DataFrame, dims: int, k: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors of ``vector_blocks``; None without vectors.  Directions without variance are no components."""
    def sizes(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(x)], x.sum(axis=0)])

    sums = _summed(blocks, sizes, np.int64, dims)
    if sums is None:
        return None
    model = Whitening(int(sums[0]), sums[1:], np.zeros((dims, 0)), np.zeros(0), 0.0)
    centred = blocks.mapInArrow(_centred(model, dims), "vectors binary").persist()
    try:
        model.total = float(_summed(centred, lambda d: np.array([(d * d).sum()]), np.float64, dims)[0]) / model.n

        def product(vectors: np.ndarray) -> np.ndarray:
            return _summed(centred, lambda d: (d.T @ (d @ vectors)).ravel(), np.float64, dims).reshape(vectors.shape) / model.n

        values, components = leading_eigenpairs(product, dims, k)
    finally:
        centred.unpersist()
    real = values > dims * np.finfo(float).eps * max(values[0], 0)
    model.variances, model.components = values[real], components[:, real]
    return model


def identity_error(blocks: DataFrame, dims: int, model: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity."""
    k = len(model.variances)
    if not k:
        return 0.0

    def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for v in batch["vectors"]:
                white = model.whitened(np.frombuffer(v.as_buffer(), np.int64).reshape(-1, dims))
                yield pa.record_batch([pa.array([white.tobytes()], pa.binary())], ["vectors"])

    white = blocks.mapInArrow(whitened, "vectors binary")
    mean = _summed(white, lambda w: w.sum(axis=0), np.float64, k) / model.n
    spread = _summed(white, lambda w: ((w - mean).T @ (w - mean)).ravel(), np.float64, k).reshape(k, k) / model.n
    return float(np.abs(spread - np.eye(k)).max())


def _deviations(numerators: np.ndarray) -> pa.Array:
    """Sums of squares, exact; NULL where they don't fit a long."""
    if float(np.abs(numerators).max(initial=0)) ** 2 * numerators.shape[1] < 2**62:
        return pa.array((numerators * numerators).sum(axis=1))
    totals = (numerators.astype(object) ** 2).sum(axis=1)
    return pa.array([t if t < 2**63 else None for t in totals], pa.int64())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", k: int = COMPONENTS) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for each vector and component.

    Fits on all integer vectors of ``vectors`` and whitens each.  Components count
    from 1 by falling variance; ``explained`` is a component's share of it.
    ``deviation`` is the squared distance from the mean, times ``n`` squared
    (NULL beyond 63 bits).  Vectors that are NULL, empty or hold a NULL take no
    part, nor do those whose length is not the most frequent one.  Repeated
    rows each count and each have their result.  Where fewer directions than
    ``k`` have any variance, there are fewer components.  The number of vectors
    times their largest entry must stay below 2^63.
    """
    blocks, dims = vector_blocks(vectors, id_col, vector_col)
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(blocks, dims, k)
    if model is None:
        return vectors.sparkSession.createDataFrame([], f"{id_col} long, {columns}")
    size = len(model.variances)
    explained = model.variances / model.total if size else model.variances
    error = identity_error(blocks, dims, model)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, v in zip(batch["ids"], batch["vectors"], strict=True):
                x = np.frombuffer(v.as_buffer(), np.int64).reshape(-1, dims)
                each = np.repeat(np.arange(len(x)), size)
                yield pa.record_batch([
                    ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)), _deviations(model.numerators(x)).take(pa.array(each)),
                    pa.array(model.whitened(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(rows, f"{id_col} long, {columns}")
