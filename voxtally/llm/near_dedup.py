"""Near-duplicate documents by weighted Jaccard similarity of their word shingles, with BagMinHash signatures.

A text is the multiset of its runs of five words.  BagMinHash gives each
shingle a Poisson process over time and weight: a point counts for a text if
it lies below the shingle's weight there, and each signature component keeps
its earliest point.  Weights are discretised to whole numbers and arranged in
levels (0-1], (1-2], (2-4], (4-8], ...; each level is a process of its own,
started only where a text reaches it.  Two texts agree in a component with a
probability equal to their weighted Jaccard similarity.  As points come in
order of time, a text is done once all its components are earlier than the
next point, long before every shingle has been hashed for every component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.components import complete_groups, connected_components, paired_blocks
from voxtally.llm.textbytes import mix, run_hashes, slices, small_batches, utf8
from voxtally.session import bounded_broadcast, checkpointed

#: Bytes of words: ASCII digits and letters, and everything outside ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle hash, times it occurs), sorted.  A text of fewer words is one shingle."""
    data, offsets = utf8(texts)
    inside = _WORD[data]
    before, after = np.concatenate([[False], inside[:-1]])[:len(data)], np.concatenate([inside[1:], [False]])[:len(data)]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = run_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first = np.arange(len(starts))
    last = np.minimum(first + words, bounds[text + 1])
    whole = (last - first == words) | (first == bounds[text])
    text, hashes = text[whole], run_hashes(hashes, first[whole], last[whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[:len(text)])
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


def bag_minhash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures (``texts`` x ``size``) of the multisets given as (text, element, whole-number weight) rows."""
    entries, low = [], 0
    while True:  # one entry for each level that an element reaches
        reached = np.flatnonzero(weight > low)
        if not len(reached):
            break
        entries.append((reached, np.full(len(reached), low)))
        low = max(1, 2 * low)
    if not entries:
        return np.zeros((texts, size), np.uint64)
    which, low_of = (np.concatenate(x) for x in zip(*entries))
    width = np.maximum(low_of, 1)
    owner, limit = text[which], weight[which] - low_of
    state = mix(element[which] ^ mix(low_of))
    time = np.zeros(len(which))
    earliest = np.full(texts * size, np.inf)
    points = np.zeros(texts * size, np.uint64)
    latest = np.full(texts, np.inf)
    active = np.arange(len(which))
    while len(active):
        state[active] += _STEP
        drawn = mix(state[active])
        time[active] -= np.log(((drawn >> np.uint64(32)).astype(np.float64) + 1) / 2.0 ** 32) / width[active]
        slot = owner[active] * size + ((drawn & np.uint64(0xFFFF)).astype(np.int64) * size >> 16)
        height = ((drawn >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64) * width[active] >> 16
        good = np.flatnonzero((height < limit[active]) & (time[active] < earliest[slot]))
        slot, at = slot[good], time[active[good]]
        np.minimum.at(earliest, slot, at)
        won = at == earliest[slot]
        points[slot[won]] = drawn[good[won]]
        changed = np.unique(owner[active[good]])
        latest[changed] = earliest.reshape(texts, size)[changed].max(axis=1)
        active = active[time[active] < latest[owner[active]]]
    return points.reshape(texts, size)


def _banded(words: int, bands: int, rows: int):
    odd = mix(np.arange(bands * rows) + 1) | np.uint64(1)

    def banded(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            text, element, weight = _shingles(part, words)
            signature = bag_minhash(text, element, weight, len(part), bands * rows)
            keys = mix((mix(signature) * odd).reshape(-1, bands, rows).sum(axis=2, dtype=np.uint64)
                       + mix(np.arange(bands)))
            some = np.bincount(text, minlength=len(part)) > 0  # a text without words has no keys
            parts.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32),
                                                  pa.array(keys[some].view(np.int64).ravel())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))
    return F.arrow_udf(banded, "array<bigint>")


def _bag(words: int):
    """The shingles of each text as 32-bit hashes, copies numbered: overlaps of multisets become overlaps of sets."""
    def bags(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            text, element, weight = _shingles(part, words)
            copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            elements = mix(np.repeat(element, weight) + copy.astype(np.uint64) * _STEP)
            sizes = np.bincount(text, weights=weight, minlength=len(part)).astype(np.int64)
            parts.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                                  pa.array((elements >> np.uint64(32)).astype(np.uint32).view(np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return F.arrow_udf(bags, "array<int>")


def _bridges(threshold: float):
    """Links between different components of a bucket, until each pair of components is joined or ruled out."""
    def bridges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for g in complete_groups(batches, ["bucket", "low", "high"]):
            sizes = np.array([len(b) for b in g["bag"]])
            order = np.argsort(sizes, kind="stable")
            across = g["low"][0] != g["high"][0]
            root = {c: c for c in g["component"].tolist()}

            def top(c: int) -> int:
                while root[c] != c:
                    c = root[c]
                return c

            for n, i in enumerate(order):
                for j in order[n + 1:]:
                    if sizes[i] < threshold * sizes[j]:
                        break
                    a, b = top(g["component"][i]), top(g["component"][j])
                    if a == b or across and g["block"][i] == g["block"][j]:
                        continue
                    shared = len(np.intersect1d(g["bag"][i], g["bag"][j], assume_unique=True))
                    if shared >= threshold * (sizes[i] + sizes[j] - shared):
                        root[max(a, b)] = min(a, b)
                        found.append((int(g["rep"][i]), int(g["rep"][j])))
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return bridges


def near_duplicate_documents(documents: DataFrame, threshold: float = 0.8, words: int = 5, bands: int = 32,
                             rows: int = 6, block_rows: int = 2048) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id``, ``class_id`` (its smallest id) and ``kept``.

    Documents are linked if the multisets of their runs of ``words`` words
    overlap by ``threshold`` or more (sum of minima over sum of maxima), and
    classes are the connected groups.  ``bands`` x ``rows`` components propose
    pairs: one at similarity 0.8 is missed once in ten thousand.  Every link
    is verified on the full texts.

    Equal texts are one entry while searching.  In each bucket all texts are
    first compared with those of smallest id; only buckets that still hold
    several components are then compared further, in blocks, so a large group
    of near copies takes time in proportion to its size.

    Case and punctuation don't count.  Texts that are null, empty or without
    words are classes of their own, also if equal.  So are rows without an id
    (class null).  Rows that share an id are one document.
    """
    small_batches(documents.sparkSession)
    texts = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("key"), F.lower("text").alias("text"))
    sketches = checkpointed(texts.select("doc_id", "key", _banded(words, bands, rows)("text").alias("keys")))
    classes = checkpointed(sketches.filter(F.size("keys") > 0).groupBy("key")
                           .agg(F.min("doc_id").alias("rep"), F.any_value("keys").alias("keys")))
    entries = classes.select("rep", F.explode("keys").alias("bucket")).distinct()
    lowest = entries.groupBy("bucket").agg(F.min("rep").alias("pivot"), F.count("*").alias("n")).filter("n > 1")
    pairs = checkpointed(entries.join(lowest, "bucket").filter("rep > pivot").select("rep", "pivot").distinct())

    wanted = pairs.select("rep").unionByName(pairs.select(F.col("pivot").alias("rep"))).distinct().join(classes, "rep")
    wanted = bounded_broadcast(checkpointed(wanted.select(F.col("rep").alias("doc_id"), "key")), 1_000_000)
    bags = checkpointed(texts.join(wanted, ["doc_id", "key"], "left_semi")
                        .select(F.col("doc_id").alias("rep"), _bag(words)("text").alias("bag")).dropDuplicates(["rep"]))
    shared = F.size(F.array_intersect("bag", "other"))

    def verified(some: DataFrame) -> DataFrame:
        return checkpointed(
            some.join(bags, "rep").join(bags.select(F.col("rep").alias("pivot"), F.col("bag").alias("other")), "pivot")
            .filter(shared >= F.lit(threshold) * (F.size("bag") + F.size("other") - shared))
            .select(F.col("rep").alias("a"), F.col("pivot").alias("b")))

    # Most texts are linked by their first pair; the others are looked at only where they could join components.
    links = verified(pairs.groupBy("rep").agg(F.min("pivot").alias("pivot")))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "rep")
    ends = components.select(F.col("rep").alias("pivot"), F.col("component").alias("other"))
    apart = (pairs.join(components, "rep", "left").join(ends, "pivot", "left")
             .filter(F.coalesce("component", "rep") != F.coalesce("other", "pivot")).select("rep", "pivot"))
    links = links.unionByName(verified(apart))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "rep")

    placed = (entries.join(lowest.select("bucket"), "bucket", "left_semi").join(components, "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("c1"), F.max("component").alias("c2"),
                                          F.count("*").alias("members"),
                                          F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who"))
             .filter("c1 != c2").groupBy("who", "members").agg(F.min("bucket").alias("bucket")))
    dealt = paired_blocks(placed.join(mixed.select("bucket", "members"), "bucket"), "members", F.col("rep"), block_rows)
    bridges = checkpointed(
        dealt.join(bags, "rep").select("bucket", "low", "high", "block", "rep", "component", "bag")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_bridges(threshold), "a long, b long"))
    if not bridges.isEmpty():
        components = connected_components(links.unionByName(bridges), "a", "b").withColumnRenamed("node", "rep")

    by_text = classes.select("key", "rep").join(components, "rep", "left").select(
        "key", F.coalesce("component", "rep").alias("class_id"))
    known = (sketches.join(by_text, "key", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id")))
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id")).join(known, "doc_id", "left")
            .select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))
