"""Clustering and whitening of vectors against direct calculations; all vectors are made up here."""

import hashlib

import numpy as np
import pytest

from voxtally.llm.centroid_clusters import centroid_clusters
from voxtally.llm.spectra import Spectra
from voxtally.llm.whitening import whitened_vectors

VECTORS = "vec_id long, embedding array<double>, cluster string, n string"


def table(spark, vectors, parts=5):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in enumerate(vectors)], VECTORS).repartition(parts)


ODD = [None, [], [1.0], [float("nan")] * 6, [None] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1e300] + [0.0] * 5]


def clustered(vectors, k, rounds, seed=2, scale=256):
    x = {i: [int(np.floor(scale * c)) for c in v] for i, v in vectors.items()}
    first = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [x[i] for i in first]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for v in x.values():
            groups.setdefault(nearest(v), []).append(v)
        for c, rows in groups.items():
            centroids[c] = [sum(column) // len(rows) for column in zip(*rows)]
    return {i: (nearest(v), far(v, centroids[nearest(v)])) for i, v in x.items()}, centroids


@pytest.mark.parametrize("k", [1, 7, 500])
def test_clusters_equal_direct_distances(spark, k):
    draw = np.random.default_rng(k)
    # Few distinct values, so that many vectors are equally far from two centroids; some rows repeat.
    vectors = (draw.integers(-3, 4, (150, 6)) / 256).tolist()
    vectors += vectors[:20] + ODD
    kept = {i: v for i, v in enumerate(vectors[:170])}
    expected, centroids = clustered(kept, k, 3)
    rows = centroid_clusters(table(spark, vectors), k=k, rounds=3, dimensions=6).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == expected and len(rows) == 170
    for r in rows:
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_tables_without_usable_vectors(spark):
    for vectors in ([], ODD):
        assert centroid_clusters(table(spark, vectors), dimensions=6).count() == 0
        assert whitened_vectors(table(spark, vectors), dimensions=6).count() == 0
    assert whitened_vectors(table(spark, [[1.0] * 6] * 9), dimensions=6).count() == 0  # no variance


def test_spectra_equal_direct_decomposition():
    draw = np.random.default_rng(3)
    for points in (draw.standard_normal((300, 8)) * 10.0 ** np.arange(-3, 5),  # very unequal variances
                   np.repeat(draw.integers(0, 2, (20, 8)), 15, axis=0).astype(float),  # repeated rows, equal eigenvalues
                   np.eye(8)[draw.integers(0, 8, 100)], draw.standard_normal((3, 8))):  # fewer points than dimensions
        lanes = Spectra(3, 8)
        for at in range(0, len(points), 3):
            lanes.add(points[at:at + 3])
        whole = lanes.joined()
        centred = points - points.mean(axis=0)
        scatter, axes = centred.T @ centred, whole.vectors[0]
        assert np.allclose(axes.T @ axes, np.eye(8), atol=1e-12)
        assert np.allclose(axes * whole.values[0] @ axes.T, scatter, atol=1e-8 * np.abs(scatter).max())
        assert whole.n[0] == len(points) and np.allclose(whole.mean[0], points.mean(axis=0))


def test_whitening_equals_direct_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6))).tolist()
    rows = whitened_vectors(table(spark, vectors + vectors[:5] + ODD, 40), components=4, dimensions=6).collect()
    x = np.floor(np.array(vectors + vectors[:5]) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :4] / np.sqrt(values[:4])
    found = np.full((n, 4), np.nan)
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == sum(int(n * a - s) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert abs(r["explained"] / (values[r["component"] - 1] / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9
    assert len(rows) == 4 * n
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
