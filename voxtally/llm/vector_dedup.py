"""Near-duplicate vectors: Euclidean p-stable hashing, then exact cosine checks.

Vectors are scaled to length one.  Each of ``tables`` hash tables projects
them on ``projections`` Gaussian directions and cuts the projections into
cells of ``width``; vectors that share all cells of a table meet in a bucket.
At distance ``c`` one projection agrees with probability
``1 - 2 N(-w/c) - 2 c / (sqrt(2 pi) w) (1 - exp(-w^2 / 2 c^2))``: with the
defaults a pair at cosine 0.98 is missed once in ten thousand, a pair at 0.99
once in five million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.components import complete_groups, connected_components, paired_blocks
from voxtally.llm.textbytes import mix
from voxtally.session import checkpointed


def usable(vector: str):
    """True for vectors without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad


def _hasher(tables: int, projections: int, width: float, seed: int):
    def hashed(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(sizes) - sizes
        unit: list[bytes] = [b""] * len(vectors)
        buckets = np.zeros((len(vectors), tables), np.uint64)
        for dim in np.unique(sizes):
            rows = np.flatnonzero(sizes == dim)
            v = values[starts[rows, None] + np.arange(dim)]
            v /= np.abs(v).max(axis=1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            draw = np.random.default_rng([seed, int(dim)])
            directions = draw.standard_normal((int(dim), tables * projections))
            shifts = draw.uniform(0, width, tables * projections)
            cells = np.floor((v @ directions + shifts) / width).astype(np.int64).astype(np.uint64)
            odd = draw.integers(1, 1 << 62, tables * projections).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            buckets[rows] = (cells * odd).reshape(len(rows), tables, projections).sum(axis=2, dtype=np.uint64)
            buckets[rows] += mix(np.arange(tables) + int(dim) * tables)
            for row, x in zip(rows, v):
                unit[row] = x.tobytes()
        buckets = mix(buckets + mix(labels.to_numpy(zero_copy_only=False).astype(np.int64))[:, None])
        lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32),
                                         pa.array(buckets.view(np.int64).ravel()))
        return pa.StructArray.from_arrays(
            [pa.array(unit, pa.binary()), pa.array([b.tobytes() for b in buckets], pa.binary()), lists],
            ["unit", "marks", "buckets"])
    return F.arrow_udf(hashed, "struct<unit:binary,marks:binary,buckets:array<bigint>>")


def _roots(adjacent: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    roots = np.full(len(adjacent), -1)
    for first in range(len(adjacent)):
        if roots[first] >= 0:
            continue
        reached = frontier = np.arange(len(adjacent)) == first
        while frontier.any():
            frontier = adjacent[frontier].any(axis=0) & ~reached
            reached = reached | frontier
        roots[reached] = first
    return roots


def _comparer(threshold: float):
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for g in complete_groups(batches, ["bucket", "low", "high"]):
            n = len(g["rep"])
            if n < 2:
                continue
            order = np.argsort(g["rep"], kind="stable")
            unit = np.frombuffer(b"".join(g["unit"][order]), np.float64).reshape(n, -1)
            marks = np.frombuffer(b"".join(g["marks"][order]), np.uint64).reshape(n, -1)
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            block, table = g["block"][order], int(g["table"][0])
            if g["low"][0] != g["high"][0]:
                linked &= block[:, None] != block[None, :]
            for i in np.flatnonzero(linked.any(axis=1)) if table else ():  # a pair counts in its first common table
                partners = np.flatnonzero(linked[i])
                linked[i, partners] = ~(marks[partners, :table] == marks[i, :table]).any(axis=1)
            touched = np.flatnonzero(linked.any(axis=1))
            if len(touched):
                counts, rep, roots = linked @ g["copies"][order], g["rep"][order], _roots(linked)
                out += zip(rep[touched].tolist(), counts[touched].tolist(), rep[roots[touched]].tolist())
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["rep", "links", "root"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["rep", "links", "root"])
    return compared


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.98, tables: int = 32,
                           projections: int = 8, width: float = 1.0, block_rows: int = 2048,
                           seed: int = 17) -> DataFrame:
    """Links between vectors of the same label with cosine >= ``threshold``, and their components.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (true for that smallest one).

    Equal vectors count as one while searching and are multiplied out in
    ``n_links``, so a group of copies costs nothing.  A crowded bucket is
    compared in pairs of blocks of ``block_rows``.  Rows whose label or id is
    null, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing.  An empty table gives an empty result;
    other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    takes_part = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector")
                  & F.exists("vector", lambda x: x != 0))
    classes = (rows.filter(takes_part).groupBy("label", "vector")
               .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    classes = checkpointed(
        classes.withColumn("hashed", _hasher(tables, projections, width, seed)("label", "vector"))
        .select("label", "vector", "rep", "copies", "hashed.*"))

    entries = classes.select("rep", F.posexplode("buckets").alias("table", "bucket"))
    crowded = (entries.groupBy("bucket").agg(F.min("table").alias("table"), F.count("*").alias("members"),
                                             F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who"))
               .filter("members > 1"))
    # Near copies meet in many tables: of buckets with the same members only the first one is compared.
    chosen = (crowded.groupBy("who", "members").agg(F.min(F.struct("table", "bucket")).alias("first"))
              .select("first.bucket", "members"))
    dealt = paired_blocks(entries.join(chosen, "bucket"), "members", F.col("rep"), block_rows)
    compared = (dealt.join(classes.select("rep", "copies", "unit", "marks"), "rep")
                .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                .select("bucket", "low", "high", "block", "table", "rep", "copies", "unit", "marks")
                .mapInArrow(_comparer(threshold), "rep long, links long, root long"))
    compared = checkpointed(compared)

    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(compared, "rep", "root").withColumnRenamed("node", "rep")
    found = (classes.select("label", "vector", "rep", "copies").join(links, "rep", "left")
             .join(components, "rep", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    keyed = rows.withColumn("label", F.when(takes_part, F.col("label")))
    return (keyed.join(found, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
