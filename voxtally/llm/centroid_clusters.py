"""Clustering around centroids, each vector assigned by a tournament of bisecting planes.

The points between two centroids that are equally far from both form a plane.
Its normal and threshold are computed once for every pair, in integers.  A
vector starts with centroid 0 and meets the others in turn: the sign of one
inner product says which of the two is farther and drops out, and zero keeps
the smaller number.  After k - 1 signs the nearest centroid is left, and only
its distance is ever computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.llm.vector_dedup import usable
from voxtally.session import checkpointed

#: Scaled components stay below this, so that inner products and distances of 64 of them fit a long.
LARGEST = 1 << 27
_ROWS = 4096  # vectors that play at a time


class Bisectors:
    """The planes between all pairs of ``centroids`` (one row each, integers)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        squares = (centroids * centroids).sum(axis=1)
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each row, the smallest one of equally near."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner


def _scaled(batches: Iterable[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part.column("vec_id"), np.floor(values * scale).astype(np.int64).reshape(-1, dimensions)


def _sums(vectors: DataFrame, bisectors: Bisectors, dimensions: int, scale: int) -> dict[int, np.ndarray]:
    """The componentwise floor of the mean of each cluster that isn't empty; every task sums its own part first."""
    k = len(bisectors.centroids)
    shared = vectors.sparkSession.sparkContext.broadcast(bisectors)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, x in _scaled(batches, dimensions, scale):
            cluster = shared.value.nearest(x)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(x[order], starts)
            counts += np.bincount(cluster, minlength=k)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(summed, "cluster long, n long, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(dimensions)]).alias("s"))
    return {r["cluster"]: np.array(r["s"], np.int64) // r["n"] for r in totals.collect()}  # one row per centroid


def _first_centroids(vectors: DataFrame, order: Column, k: int, scale: int) -> np.ndarray:
    rows = vectors.select("vector", order.alias("_order")).orderBy(F.asc_nulls_last("_order"), "vector").limit(k).collect()
    return np.array([np.floor(np.array(r["vector"], np.float64) * scale) for r in rows]).astype(np.int64)


def centroid_clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, dimensions: int = 64,
                      seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of assigning all vectors and moving the centroids.

    Components become integers, ``floor(scale * x)``, so distances, sums and
    ties are exact and reruns agree.  The first centroids are the ``k`` vectors
    with the smallest SHA-256 of ``<seed>:<id>``.  A centroid moves to the
    floor of its vectors' mean; without vectors it stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (its sums over the cluster and over
    all) and ``centroid_sha256`` (of the centroid's numbers, joined by commas).

    Vectors that are null, of another length, or hold null, non-finite or huge
    components (``LARGEST`` after scaling) are left out.  With fewer than ``k``
    vectors each is a centroid; an empty table gives an empty result.  Repeated
    rows count each; null ids come last among the first centroids.  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    kept = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
            .filter(usable("vector") & (F.size("vector") == dimensions)
                    & F.forall("vector", lambda x: F.abs(x.cast("double")) < LARGEST / scale)))
    centroids = _first_centroids(kept, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), k, scale)
    names = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{names}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        for cluster, mean in _sums(kept, Bisectors(centroids), dimensions, scale).items():
            centroids[cluster] = mean
    shared = spark.sparkContext.broadcast(Bisectors(centroids))

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _scaled(batches, dimensions, scale):
            cluster = shared.value.nearest(x)
            apart = x - shared.value.centroids[cluster]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array((apart * apart).sum(axis=1))], ["vec_id", "cluster", "distance"])

    found = checkpointed(kept.mapInArrow(assigned, names))
    inertia = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    facts = spark.createDataFrame(
        [(c, s, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, s in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
