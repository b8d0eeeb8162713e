"""Delete passages that repeat earlier text, found by winnowing over hashes of word runs.

A passage of ``min_words`` words holds many shorter runs.  The run with the
smallest hash stands for the passage as a fingerprint, so copies of a passage
share one wherever their lines break.  Around a fingerprint that occurs at
several places lies the stretch of all passages that it can stand for.  A copy
of a whole stretch goes at once.  In the others each passage is looked up by
its content, and goes unless it stands at the first of its places.  Overlapping
passages together cover a longer one to the word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.textbytes import run_hashes, slices, small_batches, utf8
from voxtally.session import bounded_broadcast, run_folder

_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_WORD = re.compile(r"[^\t\n\v\f\r ]+")
_PLACES = pa.struct([("content", pa.int64()), ("at", pa.int32()), ("around", pa.int64())])


def _run_size(min_words: int) -> int:
    """Words in a fingerprint: fewer make fingerprints rarer, but more of them repeat by chance."""
    return (min_words + 1) // 2


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of the first word of each text, and the end)."""
    data, offsets = utf8(texts)
    solid, edge = _SOLID[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid])[:-1]))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid, [False]])[1:])) + 1
    return run_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _over(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbouring values."""
    level = 1
    while 2 * level <= width:
        values = best(values[:-level], values[level:])
        level *= 2
    return best(values[:len(values) - (width - level)], values[width - level:])


def _places(words: np.ndarray, first: np.ndarray, at: np.ndarray, size: int, before: int = 0, after: int = 0) -> pa.Array:
    """For each text, the runs of ``size`` words from the words ``at``, and the hashes of wider runs around them."""
    counts = np.diff(np.searchsorted(at, first))
    base, end = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    around = run_hashes(words, np.maximum(at - before, base), np.minimum(at + after, end)) if after else np.zeros(len(at), np.uint64)
    found = pa.StructArray.from_arrays([pa.array(run_hashes(words, at, at + size).view(np.int64)),
                                        pa.array((at - base).astype(np.int32)), pa.array(around.view(np.int64))], fields=list(_PLACES))
    return pa.ListArray.from_arrays(np.searchsorted(at, first).astype(np.int32), found)


def _whole(first: np.ndarray, min_words: int) -> np.ndarray:
    """Whether the passage from each word ends within its text."""
    until = np.repeat(first[1:], np.diff(first))
    return (np.arange(len(until)) + min_words <= until)[:max(0, len(until) - min_words + 1)]


def _fingerprints(texts: pa.Array, min_words: int) -> pa.Array:
    words, first = _words(texts)
    size = _run_size(min_words)
    width = min_words - size + 1  # runs in a passage
    at = np.zeros(0, np.int64)
    if len(words) >= min_words:
        starts = np.arange(len(words) - size + 1)
        hashes = run_hashes(words, starts, starts + size)
        lowest = np.where(_whole(first, min_words), _over(np.minimum, hashes, width), np.uint64(0))
        beside = np.zeros(width - 1, np.uint64)
        at = np.flatnonzero(_over(np.maximum, np.concatenate([beside, lowest, beside]), width) == hashes)
    return _places(words, first, at, size, width - 1, min_words)


def _passages(texts: pa.Array, marks: pa.Array, min_words: int) -> pa.Array:
    words, first = _words(texts)
    width = min_words - _run_size(min_words) + 1
    base = np.repeat(first[:-1], pa.compute.list_value_length(marks).to_numpy(zero_copy_only=False))
    last = base + marks.flatten().to_numpy(zero_copy_only=False)
    near = np.zeros(len(words) + 1, np.int64)
    np.add.at(near, np.maximum(last - width + 1, base), 1)
    np.add.at(near, last + 1, -1)
    whole = _whole(first, min_words)
    return _places(words, first, np.flatnonzero(whole & (np.cumsum(near)[:len(whole)] > 0)), min_words)


def _in_slices(find, min_words: int, texts: pa.Array, *more: pa.Array) -> pa.Array:
    parts, start = [], 0
    for part in slices(texts):
        parts.append(find(part, *[m.slice(start, len(part)) for m in more], min_words))
        start += len(part)
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_PLACES))


def _fingerprint_finder(min_words: int):
    def found(texts: pa.Array) -> pa.Array:
        return _in_slices(_fingerprints, min_words, texts)
    return F.arrow_udf(found, "array<struct<content:bigint,at:int,around:bigint>>")


def _passage_finder(min_words: int):
    def found(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return _in_slices(_passages, min_words, texts, marks)
    return F.arrow_udf(found, "array<struct<content:bigint,at:int,around:bigint>>")


def cut_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words ``start`` to ``end`` (exclusive) of each span, and the number of lines changed or gone.

    A line goes with its last word, and a blank line if the words around it went.
    """
    gone = np.zeros(len(_WORD.findall(text)) + 2, bool)
    for start, end in spans:
        gone[start + 1:end + 1] = True
    gone[0], gone[-1] = gone[1], gone[-2]
    kept, changed, at = [], 0, 1
    for line in text.split("\n"):
        words = list(_WORD.finditer(line))
        lost = gone[at:at + len(words)]
        at += len(words)
        if not words and gone[at - 1] and gone[at] or words and lost.all():
            changed += 1
        elif lost.any():
            changed += 1
            ends = [w.start() for w in words[1:]] + [len(line)]
            rest = "".join(line[w.start():end] for w, end, out in zip(words, ends, lost) if not out)
            kept.append(line[:words[0].start()] + (rest.rstrip("\t\v\f\r ") if lost[-1] else rest))
        else:
            kept.append(line)
    return "\n".join(kept), changed


def _cutter():
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [own.as_py() and cut_words(text.as_py(), [(s["start"], s["end"]) for s in own.as_py()])
                for text, own in zip(texts, spans)]
        return pa.array([row and {"text": row[0], "lines": row[1]} for row in rows],
                        pa.struct([("text", pa.string()), ("lines", pa.int32())]))
    return F.arrow_udf(cut, "struct<text:string,lines:int>")


def without_repeated_lines(documents: DataFrame, min_words: int = 50, removed: str = "removed_lines") -> DataFrame:
    """``documents`` without the passages that stand earlier in the table.

    A passage is a run of ``min_words`` words or more, wherever it begins and
    ends and however it is broken into lines; shorter repeats stay.  Earlier
    means a smaller ``doc_id``, or further up in the same text.  The first
    occurrence stays whole.  Lines with no words left go, others keep the rest
    of their words.  The column ``removed`` (replaced if there is one) counts
    the lines deleted in whole or in part.

    A null text stays null and an empty one empty.  Rows without an id come
    first.  Rows that are alike in id and text are one document: all are
    treated as its first copy.
    """
    small_batches(documents.sparkSession)
    key, place = ["_id", "_text"], F.struct("_id", "_text", "at")
    before = min_words - _run_size(min_words)
    rows = documents.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))

    def stored(found: DataFrame) -> DataFrame:  # takes a fraction of a checkpoint's disk
        path = run_folder(found.sparkSession, "repeated_passages")
        found.write.parquet(path)
        return found.sparkSession.read.schema(found.schema).parquet(path)

    def with_first(found: DataFrame, content: str) -> DataFrame:
        first = found.groupBy(content).agg(F.min(place).alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
        return found.join(stored(first), content, "left")  # stored, so that Spark can split the passage that most texts share

    def is_copy(distance: int):
        elsewhere = ~(F.col("_id").eqNullSafe(F.col("a._id")) & (F.col("_text") == F.col("a._text")))
        return F.col("a").isNotNull() & (elsewhere | (F.col("at") >= F.col("a.at") + distance))

    def with_own(found: DataFrame, how: str) -> DataFrame:
        own = bounded_broadcast(stored(found)).withColumnsRenamed({"_id": "_i", "_text": "_t"})
        return rows.join(own, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_text") == F.col("_t")), how)

    prints = stored(rows.select(*key, F.inline(_fingerprint_finder(min_words)("_row.text"))))
    repeated = stored(prints.groupBy("content").count().filter("count > 1").select("content"))
    marks = stored(with_first(prints.join(repeated, "content", "left_semi").drop("content"), "around")
                   .select(*key, "at", is_copy(before + min_words).alias("copy")))
    own = marks.filter("not copy").groupBy(*key).agg(F.collect_set("at").alias("marks"))
    passages = stored(with_own(own, "inner").select(*key, F.inline(_passage_finder(min_words)("_row.text", "marks"))).drop("around"))
    span = lambda start, end: F.struct(F.greatest(start, F.lit(0)).alias("start"), end.alias("end")).alias("span")
    at = F.col("at")
    spans = (marks.filter("copy").select(*key, span(at - before, at + min_words))
             .unionByName(with_first(passages, "content").filter(is_copy(min_words)).select(*key, span(at, at + min_words)))
             .groupBy(*key).agg(F.collect_set("span").alias("spans")))

    affected = F.when(F.col("spans").isNotNull(), F.col("_row.text"))
    joined = with_own(spans, "left").withColumn("_cut", _cutter()(affected, "spans"))
    text = F.when(F.col("spans").isNull(), F.col("_row.text")).otherwise(F.col("_cut.text"))
    names = [c for c in documents.columns if c != removed]
    return joined.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in names],
                         F.coalesce("_cut.lines", F.lit(0)).alias(removed))
