"""Whitening and clustering of small made-up vectors, against plain numpy and whole-number arithmetic."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from retailmart.llm import cluster_vectors, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, id string"
NO_VECTORS = [(9001, None), (9002, []), (9003, [float("nan")] * 8), (9004, [None] * 8), (9005, [float("inf")] * 8), (9006, [1.0] * 7)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(900, 8)) * [3, 2, 1.5, 1, 0.5, 0.4, 0.3, 0.2] + 0.7).astype(np.float32)
    x[500:800] = x[500]  # a third of all rows are copies
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors and rows that hold none; the other columns' names clash with the results'."""
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *NO_VECTORS]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)


def test_whitening_matches_the_covariance(table, vectors):
    x = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = whiten_vectors.whiten(table, components=4).collect()
    assert len(got) == 4 * len(x)
    white = np.zeros((len(x), 4))
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums)))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    for c in range(4):
        expected = (x - sums / n) @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        assert np.allclose(white[:, c] * np.sign(white[0, c]), expected * np.sign(expected[0]), atol=1e-8)


def test_whitening_without_spread(spark, table):
    assert whiten_vectors.whiten(table.where("vec_id > 9000 and vec_id < 9006")).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = whiten_vectors.whiten(same).collect()
    assert len(got) == 6 and {(r.n, r.whitened, int(r.deviation)) for r in got} == {(1, None, 0)}


def _clusters(x: dict[int, list[int]], k: int, rounds: int):
    """The same clusters from whole Python numbers, comparing every vector with every centroid."""
    centroids = [x[i] for i in sorted(x, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for step in range(rounds + 1):
        near = {i: min((far(v, c), n) for n, c in enumerate(centroids)) for i, v in x.items()}
        if step < rounds:
            for n in range(len(centroids)):
                own = [x[i] for i, (_, c) in near.items() if c == n]
                if own:
                    centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return near, centroids


@pytest.mark.parametrize(("k", "scale"), [(16, 64), (6, 1)])  # with a scale of 1 many distances tie
def test_clusters_match_plain_arithmetic(table, vectors, k, scale):
    x = {i: [int(c) for c in np.floor(v.astype(float) * scale)] for i, v in enumerate(vectors)}
    near, centroids = _clusters(x, k, 3)
    got = cluster_vectors.cluster(table, k=k, dimensions=8, scale=scale).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == near and len(got) == len(x)
    for r in got:
        assert r.cluster_inertia == sum(d for d, c in near.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in near.values())
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors_to_cluster(spark, table):
    assert cluster_vectors.cluster(table.where("vec_id > 9000"), dimensions=8).count() == 0
    few = spark.createDataFrame([(1, [0.5, 1.0]), (None, [4.0, 1.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<float>")
    got = cluster_vectors.cluster(few, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]


def test_bounds_spare_distances_and_never_exceed_them():
    rng = np.random.default_rng(6)
    centres = rng.integers(-900, 900, (12, 8))
    x = centres[rng.integers(0, 12, 3000)] + rng.integers(-40, 40, (3000, 8))
    pivots = cluster_vectors.choose_pivots(centres)
    far = pivots.distances(x)
    true = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert (cluster_vectors.lower_bounds(far, pivots.distances(centres), pivots) <= true).all()
    nearest, distance, computed = cluster_vectors.nearest_centroids(x, far, centres, pivots)
    assert np.array_equal(nearest, true.argmin(axis=1)) and np.array_equal(distance, np.rint(true.min(axis=1) ** 2))
    assert computed < 0.5 * true.size


@pytest.mark.parametrize("spectrum", [lambda i: 1 / (i + 1), lambda i: 5.0 + (i < 2) - i / 400, lambda i: 1e-9 + (i == 0)])
def test_leading_directions_of_known_spectra(spectrum):
    values = np.array([spectrum(i) for i in range(150)])
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(150, 150)))[0]
    error, found, directions, _ = whiten_vectors.leading_directions(lambda q: basis * values @ (basis.T @ q), 150, 2, 12, 6, 1e-14)
    assert error < 1e-13 and found == pytest.approx(np.sort(values)[:-3:-1], rel=1e-12)
    across = np.abs(basis[:, :2].T @ directions)  # equal variances share a plane
    assert np.linalg.norm(across[:, 0]) == pytest.approx(1, abs=1e-9)
