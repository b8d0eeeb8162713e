"""Exact top-k inner products with M-trees.

The candidates are cut into blocks, and each block becomes an M-tree: pages
of at most ``page_rows`` vectors below pages of routing objects, each with its
covering radius and its distance to the routing object above.  The tree needs
a metric, so every candidate gets one more coordinate that brings all of a
block to the same length ``M``: then ``distance^2 = |q|^2 + M^2 - 2 q.c``, and
the nearest candidates are those with the largest inner products.  A search
opens the most promising page first and stops when none can hold a better
score.  Stored distances rule out entries by the triangle inequality before
their own distance is computed.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.llm.vector_dedup import usable
from voxtally.session import checkpointed

_PAGE = "dim long, block long, page long, parent long, content binary"


def _build(page_rows: int):
    def pages(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        ids = rows["vec_id"].to_numpy()
        norms = (vectors ** 2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        draw, out = np.random.default_rng(0), []

        def page(members: np.ndarray, router: np.ndarray | None, parent: int) -> None:
            """Store the page of ``members`` around ``router``, and the pages below it."""
            number = len(out)
            out.append(None)
            near = np.linalg.norm(points[members] - router, axis=1) if router is not None else np.zeros(len(members))
            if len(members) <= page_rows:
                order = np.argsort(near, kind="stable")
                content = {"vectors": vectors[members[order]], "ids": ids[members[order]], "to_router": near[order]}
            else:
                fan = min(page_rows, -(-2 * len(members) // page_rows))
                routers = points[draw.choice(members, fan, replace=False)]
                distance = np.sqrt(np.maximum((points[members] ** 2).sum(1)[:, None] + (routers ** 2).sum(1)
                                              - 2 * points[members] @ routers.T, 0))
                nearest = distance.argmin(axis=1)
                if np.bincount(nearest).max() == len(members):  # copies of one vector: any even split will do
                    nearest = np.arange(len(members)) % fan
                used = np.unique(nearest)
                below = []
                for i in used:
                    own = members[nearest == i]
                    below.append(len(out))
                    page(own, routers[i], number)
                radii = [np.linalg.norm(points[members[nearest == i]] - routers[i], axis=1).max() for i in used]
                content = {"routers": routers[used], "radii": np.array(radii), "pages": below,
                           "to_router": np.linalg.norm(routers[used] - router, axis=1) if router is not None else None}
            content["length2"] = norms.max()
            out[number] = (key[0], key[1], number, parent, pickle.dumps(content))

        page(np.arange(len(ids)), None, -1)
        return pd.DataFrame(out, columns=["dim", "block", "page", "parent", "content"])
    return pages


def _best(tree: list[dict], query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, ties to the smaller id, of one M-tree."""
    length2 = query @ query + tree[0]["length2"]
    point = np.append(query, 0.0)
    scores, ids = np.zeros(0), np.zeros(0, np.int64)
    reach = np.inf  # distance of the k-th best so far
    waiting: list[tuple[float, int, float]] = [(0.0, 0, np.nan)]
    while waiting:
        bound, number, to_router = heapq.heappop(waiting)
        if bound > reach:
            break
        page = tree[number]
        if "vectors" in page:
            found, names = page["vectors"], page["ids"]
            if np.isfinite(reach) and to_router == to_router:
                first, last = np.searchsorted(page["to_router"], [to_router - reach, to_router + reach])
                last = last + np.searchsorted(page["to_router"][last:], to_router + reach, side="right")
                found, names = found[first:last], names[first:last]
            score = found @ query
            better = names != own
            if len(scores) == k:
                better &= score >= scores[-1]
            if better.any():
                scores, ids = np.concatenate([scores, score[better]]), np.concatenate([ids, names[better]])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
                if len(scores) == k:
                    reach = np.sqrt(max(length2 - 2 * scores[-1], 0)) * (1 + 1e-9) + 1e-6
            continue
        near = np.arange(len(page["radii"]))
        if page["to_router"] is not None and np.isfinite(reach):
            near = near[np.abs(to_router - page["to_router"]) - page["radii"] <= reach]
        distance = np.linalg.norm(page["routers"][near] - point, axis=1)
        for i, d in zip(near.tolist(), distance.tolist()):
            bound = max(d - page["radii"][i], 0.0) * (1 - 1e-9)
            if bound <= reach:
                heapq.heappush(waiting, (bound, page["pages"][i], d))
    return scores, ids


def _search(k: int):
    def searched(pages: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(pages):
            tree = [pickle.loads(c) for c in pages.sort_values("page")["content"]]
            for own, vector in zip(queries["vec_id"], queries["vector"]):
                scores, ids = _best(tree, vector.astype(np.float64), own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return searched


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0,
                       block_rows: int = 16_384, query_rows: int = 8_192, page_rows: int = 256) -> DataFrame:
    """Each query's ``k`` best candidates by inner product of components turned into ``floor(scale * x)``.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``embedding``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query is no candidate of its own.  Every block of
    candidates answers every block of queries, so tasks stay bounded.

    Vectors that are null, empty or hold null or non-finite components, and
    rows without an id, take no part.  Only vectors of equal length are
    compared.  Fewer than ``k`` candidates give all of them.  Scores are exact
    while they stay below 2^53.
    """
    def whole(df: DataFrame) -> DataFrame:
        steps = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
        return (df.filter(F.col("vec_id").isNotNull() & usable("embedding"))
                .select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector"),
                        F.size("embedding").cast("long").alias("dim")))

    candidates, asked = whole(vectors), whole(queries)
    blocks = max(1, -(-candidates.count() // block_rows))
    chunks = max(1, -(-asked.count() // query_rows))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    index = checkpointed(candidates.withColumn("block", part).groupBy("dim", "block")
                         .applyInPandas(_build(page_rows), _PAGE))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = (asked.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks))).withColumn("block", every(blocks)))
    best = (index.withColumn("chunk", every(chunks)).groupBy("dim", "block", "chunk")
            .cogroup(dealt.groupBy("dim", "block", "chunk"))
            .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
