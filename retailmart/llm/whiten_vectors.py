"""Whitening of embeddings by their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. A pass over the
vectors multiplies their covariance with a thin block of directions; the covariance
itself is never built, so memory grows with the dimensions, not with their square. A
polynomial of the covariance, applied by a three-term recurrence of such passes, damps
all directions between the smallest variance and a cut-off. Orthogonalizing what is left and solving the small
problem inside it (Rayleigh-Ritz) gives better directions and a better cut-off, until
the distance to true eigenvectors is as small as double precision lets it be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path
from retailmart.llm.task_sums import complete, fixed_point, matrix, pack, task_sums, unpack


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned; ``directions`` has one column per component."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    directions: np.ndarray
    residual: float
    identity_error: float


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each integer vector as the raw bytes of its doubles."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pack(matrix(batch.column(0)).astype(np.float64))], ["packed"])


def leading_directions(product, dimensions: int, wanted: int, block: int, degree: int, tolerance: float):
    """Largest eigenvalues of a positive semidefinite matrix, their unit eigenvectors and the certificate.

    ``product(q)`` multiplies the matrix with the columns of ``q``. The certificate is
    the largest length of ``A v - e v`` over the ``wanted`` pairs, as a part of the largest
    eigenvalue; each eigenvalue is at most this far from a true one. The search ends when
    the certificate is at most ``tolerance``, or when rounding keeps it from falling.
    """
    block = min(dimensions, max(block, wanted + 1))
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(dimensions, block)))[0]
    # Directions and their images together show both ends of the spectrum.
    q = np.linalg.qr(np.hstack([q, product(q)]))[0]
    low, best, stalled = None, None, 0
    while True:
        aq = product(q)
        small = q.T @ aq
        e, w = np.linalg.eigh((small + small.T) / 2)
        e, w = e[::-1], w[:, ::-1]
        q, aq = q @ w, aq @ w
        errors = np.linalg.norm(aq - q * e, axis=0)
        if low is None:
            low = max(0.0, e[-1] - errors[-1])
        elif e[-1] < low:  # smaller eigenvalues than seen at first
            low = 0.0
        q, aq, e = q[:, :block], aq[:, :block], e[:block]
        off = errors[:wanted].max() / max(e[0], np.finfo(float).tiny)
        stalled = 0 if best is None or off < best[0] / 2 else stalled + 1
        if best is None or off < best[0]:
            best = off, e[:wanted], q[:, :wanted], aq[:, :wanted]
        if off <= tolerance or stalled == 5 or e[0] <= 0:
            return best
        # Damp [low, cut]; the recurrence is scaled so that the largest direction keeps its length.
        cut = max(min(e[-1], 0.98 * e[wanted - 1]), low + 1e-3 * e[0])
        half, middle = (cut - low) / 2, (cut + low) / 2
        first = scale = half / (e[0] - middle)
        old, new = q, (aq - middle * q) * (scale / half)
        for _ in range(degree - 1):
            after = 1 / (2 / first - scale)
            old, new = new, 2 * after / half * (product(new) - middle * new) - scale * after * old
            scale = after
        q = np.linalg.qr(new)[0]


def _usable(vectors: DataFrame, column: str, d: int) -> DataFrame:
    return vectors.where(complete(column) & (F.size(column) == d))


def fit(
    vectors: DataFrame, components: int = 4, vector_column: str = "embedding", scale: int = 256,
    block: int = 24, degree: int = 6, tolerance: float = 1e-14,
) -> Whitening | None:
    """Learn the leading ``components`` from each distinct fixed-point vector once.

    Returns None if no vector takes part (see :func:`whiten`). Components must be below
    2**20 in size, so that squares stay exact.
    """
    spark = vectors.sparkSession
    sizes = vectors.where(complete(vector_column)).groupBy(F.size(vector_column).alias("d")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("d")).first()
    if most is None:
        return None
    d = most["d"]
    stored = scratch_path(spark, "distinct-vectors")
    # Copies are dropped before the shuffle, so many of them make no large task.
    (_usable(vectors, vector_column, d).select(fixed_point(vector_column, scale).alias("x")).distinct()
     .mapInArrow(_packed, "packed binary").write.parquet(stored))
    distinct = spark.read.parquet(stored)

    def rows(batch: pa.RecordBatch) -> np.ndarray:
        return unpack(batch.column(0), d, np.float64)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = rows(batch)
        return np.r_[len(x), x.sum(axis=0), (x * x).sum()].astype(np.int64)

    n, *sums, squares = task_sums(distinct, moments, d + 2, "long").tolist()
    mean = np.array(sums) / n

    def product(q: np.ndarray) -> np.ndarray:
        def add(batch: pa.RecordBatch) -> np.ndarray:
            centred = rows(batch) - mean
            return (centred.T @ (centred @ q)).ravel()

        return task_sums(distinct, add, q.size).reshape(q.shape) / n

    wanted = min(components, d)
    residual, values, directions, images = leading_directions(product, d, wanted, block, degree, tolerance)
    trace = (n * squares - sum(s * s for s in sums)) / n**2
    # Directions without any spread cannot be scaled to a spread of 1.
    spread = values > 1e-12 * trace
    root = np.sqrt(values[spread])
    covariance = directions[:, spread].T @ images[:, spread] / root / root[:, None]
    error = float(np.abs(covariance - np.eye(len(root))).max()) if len(root) else 0.0
    return Whitening(n, np.array(sums), trace, np.where(spread, values, 0.0), directions, float(residual), error)


def whiten(
    vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256,
) -> DataFrame:
    """Each vector's place along the leading components, scaled to a variance of 1.

    Returns a row per vector and component (from 1, by falling variance): ``n``, the distinct
    vectors learned from; ``deviation``, the squared distance of ``n`` times the vector from
    the sum of all, exactly; ``whitened``; ``explained``, the component's part of all variance;
    ``identity_error``, how far the whitened vectors' covariance is from the identity; and
    ``residual``, the certificate of :func:`leading_directions`.

    Vectors that are null, empty or hold null or non-finite components are left out, and so
    are those of another length than most. Repeated rows stay, but count once in ``n``.
    ``whitened`` is null for a component without any variance, as with a single distinct
    vector; an empty table gives no rows.
    """
    identifier = vectors.schema[id_column].dataType.simpleString()
    empty = vectors.sparkSession.createDataFrame([], (
        f"{id_column} {identifier}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double, residual double"
    ))
    model = fit(vectors, components, vector_column, scale)
    if model is None:
        return empty
    mean = model.sums / model.n
    with np.errstate(divide="ignore", invalid="ignore"):
        across = model.directions / np.sqrt(model.values)
    flat = model.values == 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            white = (x - mean) @ np.where(flat, 0, across)
            places = pa.array(white.ravel(), mask=np.tile(flat, len(x)))
            ends = pa.array(np.arange(0, white.size + 1, len(flat), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array((x * x).sum(axis=1)), pa.array(x @ model.sums), pa.ListArray.from_arrays(ends, places),
            ], ["id", "squares", "along", "white"])

    placed = _usable(vectors, vector_column, len(model.sums)).select(
        F.col(id_column).alias("id"), fixed_point(vector_column, scale).alias("x")
    ).mapInArrow(place, f"id {identifier}, squares long, along long, white array<double>")
    exact = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    deviation = (
        exact(model.n**2) * F.col("squares").cast("decimal(38,0)") - exact(2 * model.n) * F.col("along").cast("decimal(38,0)")
        + exact(sum(s * s for s in model.sums.tolist()))
    )
    part = F.array(*[F.lit(float(e / model.trace) if model.trace else 0.0) for e in model.values])
    return placed.select("*", F.posexplode("white").alias("at", "whitened")).select(
        F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        deviation.cast("decimal(38,0)").alias("deviation"), "whitened", part[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"), F.lit(model.residual).alias("residual"),
    )
