"""Clusters of vectors around centroids, with Ptolemy's inequality to skip distances.

For any vector x, centroid c and pivots p, q, the products of opposite sides of the
four points bound each other: |xc| * |pq| >= | |xp| * |cq| - |xq| * |cp| |. Distances from
every vector to a few fixed pivots are stored with it once. In each round they give a
lower bound on its distance to every centroid without looking at its components; only
centroids whose bound is not above the nearest distance found are compared exactly. Vectors
are whole numbers, so distances, ties and sums are exact and do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path
from retailmart.llm.task_sums import complete, fixed_point, matrix, pack, task_sums, unpack

# A bound is a difference of two products, each wrong by a few units of the 16th digit.
ROUNDING = 1e-14


@dataclass(frozen=True)
class Pivots:
    """Fixed points, and the pairs of them (with their distance) that give bounds."""

    points: np.ndarray
    pairs: list[tuple[int, int, float]]

    def distances(self, x: np.ndarray) -> np.ndarray:
        """From every row of ``x`` (whole numbers) to every pivot."""
        return np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in self.points], axis=1).astype(float))


def choose_pivots(points: np.ndarray, most: int = 5) -> Pivots:
    """Up to ``most`` of the points, each as far from those before it as can be, and all pairs of them."""
    chosen = [0]
    near = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < most and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    pivots = points[chosen]
    apart = Pivots(pivots, []).distances(pivots)
    return Pivots(pivots, [(p, q, apart[p, q]) for p, q in combinations(range(len(chosen)), 2)])


def lower_bounds(far: np.ndarray, to: np.ndarray, pivots: Pivots) -> np.ndarray:
    """For every vector and centroid a number not above their distance, from their distances to the pivots."""
    bound = np.zeros((len(far), len(to)))
    for p, q, apart in pivots.pairs:
        a, b = np.outer(far[:, p], to[:, q]), np.outer(far[:, q], to[:, p])
        np.maximum(bound, (np.abs(a - b) - ROUNDING * (a + b)) / apart * (1 - ROUNDING), out=bound)
    return bound


def nearest_centroids(
    x: np.ndarray, far: np.ndarray, centroids: np.ndarray, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid (the smaller number of equals), its squared distance, and the distances computed."""
    bound = lower_bounds(far, pivots.distances(centroids), pivots)
    nearest = bound.argmin(axis=1)
    distance = ((x - centroids[nearest]) ** 2).sum(axis=1)
    computed = len(x)
    bound *= bound * (1 - ROUNDING)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, c] <= distance) & (nearest != c))
        found = ((x[rows] - centroid) ** 2).sum(axis=1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (c < nearest[rows]))
        nearest[rows[better]], distance[rows[better]] = c, found[better]
        computed += len(rows)
    return nearest, distance, computed


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of every vector after ``rounds`` of assigning vectors and moving centroids.

    Vectors become whole numbers, ``floor(scale * component)``. The first centroids are the ``k``
    vectors with the smallest SHA-256 of ``<seed>:<id>``. Each round replaces a centroid by the
    floor of its vectors' mean; one without vectors stays. Returns per vector its id, ``cluster``,
    ``distance`` (squared), the sums of distances over its cluster (``cluster_inertia``) and over all
    (``inertia``), and ``centroid_sha256``, a digest of its centroid's components joined by commas.

    Vectors that are null, of another length than ``dimensions`` or hold null or non-finite
    components are left out; components must be below 2**20 in size. Repeated rows count each time. Rows without
    an id are clustered too, but become first centroids only where others are too few. With fewer vectors than ``k``
    there are as many clusters as vectors; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    identifier = vectors.schema[id_column].dataType.simpleString()
    kept = vectors.where(complete(vector_column) & (F.size(vector_column) == dimensions)).select(
        F.col(id_column).alias("id"), fixed_point(vector_column, scale).alias("x")
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "x").limit(k).collect()
    if not first:
        return spark.createDataFrame([], (
            f"{id_column} {identifier}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        ))
    centroids = np.array([r["x"] for r in first], np.int64)
    pivots = choose_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pack(x), pack(pivots.distances(x))], ["id", "x", "far"])

    path = scratch_path(spark, "pivot-distances")
    kept.mapInArrow(measure, f"id {identifier}, x binary, far binary").write.parquet(path)
    measured = spark.read.parquet(path)

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = unpack(batch.column("x"), dimensions, np.int64)
        far = unpack(batch.column("far"), len(pivots.points), np.float64)
        return x, *nearest_centroids(x, far, centroids, pivots)[:2]

    for _ in range(rounds):
        def add(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            x, nearest, _ = assign(batch, centroids)
            sums = np.zeros((len(centroids), dimensions + 1), np.int64)
            for c in np.unique(nearest):
                own = x[nearest == c]
                sums[c, 0], sums[c, 1:] = len(own), own.sum(axis=0)
            return sums.ravel()

        sums = task_sums(measured, add, len(centroids) * (dimensions + 1), "long").reshape(len(centroids), -1)
        size = sums[:, :1]
        centroids = np.where(size > 0, sums[:, 1:] // np.maximum(size, 1), centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, nearest, distance = assign(batch, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
                )

    path = scratch_path(spark, "clusters")
    measured.mapInArrow(place, f"id {identifier}, cluster int, distance long").write.parquet(path)
    placed = spark.read.parquet(path)
    # At most one row per centroid.
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    about = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digest(c)) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
