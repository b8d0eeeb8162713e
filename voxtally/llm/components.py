"""Connected components of a links table, and groups of rows compared in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.session import checkpointed


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The links
    end as stars around the smallest nodes, in a number of rounds that grows
    with the logarithm of the longest chain.  Minima are combined before the
    shuffle, so a node with very many links is no hot spot.
    """
    edges = checkpointed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .filter("u > v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        # A small table in many partitions would cost more in files than in data.
        parts = -(-state[0] // 200_000)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(parts)
        large = (both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .coalesce(parts).distinct().coalesce(parts))
        lowest = large.groupBy("u").agg(F.min("v").alias("m")).coalesce(parts)
        small = large.join(lowest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.coalesce(parts).unionByName(lowest.withColumnRenamed("m", "v"))
        edges = checkpointed(small.distinct().coalesce(parts))
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def paired_blocks(members: DataFrame, size: str, key: Column, block_rows: int) -> DataFrame:
    """Split the groups of ``members`` into blocks, and deal each row to every pair of blocks it belongs to.

    ``size`` names the column with the row's group size.  Adds ``block``,
    ``low`` and ``high``: two rows of a group meet in exactly one
    (``low``, ``high``) pair, and no pair holds much over 2 x ``block_rows`` rows.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows)).cast("long")
    return (members.withColumn("block", F.pmod(F.xxhash64(key), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other"))


def complete_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Each run of rows with equal ``keys``, also across batches, as numpy columns."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        columns = {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}
        if held:
            columns = {n: np.concatenate([held[n], c]) for n, c in columns.items()}
        if not len(columns[keys[0]]):
            continue
        changes = np.logical_or.reduce([columns[k][1:] != columns[k][:-1] for k in keys])
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(bounds, bounds[1:]):
            yield {n: c[start:end] for n, c in columns.items()}
        held = {n: c[bounds[-1]:] for n, c in columns.items()}
    if held:
        yield held
