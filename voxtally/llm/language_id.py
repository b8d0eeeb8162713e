"""Language identification by Bayesian fusion of a text with what is known about its page.

Three kinds of evidence are multiplied for each language: the likelihood of
the text under a model of byte trigrams, the likelihood that a page of this
language declares the one that its markup names, and a prior from the pages
beside it.  The prior is smoothed down a hierarchy, such as address suffix,
domain and host: a host with few pages follows its domain, a small domain its
suffix, and a small suffix the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.llm.textbytes import give_back, small_batches, utf8
from voxtally.session import bounded_broadcast, checkpointed

#: The language of texts that fit no trained one: digits, hashes, mark-up remains, other languages.
UNKNOWN = "und"
_FEATURES = 1 << 15
_LETTER = np.full(256, 32, np.uint32)
for _c in [*range(97, 123), *range(128, 256)]:
    _LETTER[_c] = _c
_LETTER[65:91] = _LETTER[97:123]


def _trigrams(texts: pa.Array, window: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' bytes in windows, so that a very long text takes no more memory than a short one.

    Each is (feature number of the trigram that starts at each byte, rows that
    the window touches, where each of them starts in it).  Trigrams that are
    blank or end their text have number 0.
    """
    data, offsets = utf8(texts)
    filled = np.flatnonzero(np.diff(offsets))
    begins, ends = offsets[:-1][filled], offsets[1:][filled]
    for start in range(0, len(data), window):
        stop = min(start + window, len(data))
        c = np.full(stop - start + 2, 32, np.uint32)
        c[:min(stop + 2, len(data)) - start] = _LETTER[data[start:stop + 2]]
        mixed = (c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D))
        codes = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int32) | 1
        codes[(c[:-2] == 32) & (c[1:-1] == 32) | (c[1:-1] == 32) & (c[2:] == 32)] = 0
        touched = slice(np.searchsorted(ends, start, "right"), np.searchsorted(begins, stop))
        for back in (1, 2):
            last = ends[touched.start:touched.stop + 1] - back
            codes[last[(last >= np.maximum(begins[touched.start:touched.stop + 1], start)) & (last < stop)] - start] = 0
        yield codes, filled[touched], np.maximum(begins[touched] - start, 0)


def _counted(rows: pa.Table) -> pa.Table:
    """How often each trigram feature occurs in the texts ``t`` of one language ``l``."""
    counts = np.zeros(_FEATURES, np.int64)
    for column in rows["t"].chunks:
        for codes, _, _ in _trigrams(column):
            counts += np.bincount(codes, minlength=_FEATURES)
    return pa.table({"l": rows["l"][:1], "counts": pa.array([counts], pa.list_(pa.int64()))})


def train_trigrams(labelled: DataFrame, text: str, language: str, sample: int = 4_000) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods by trigram feature, from at most ``sample`` texts of each language.

    Every language that labels a text is in the result, however rare it is.
    The texts are those with the smallest hashes, so reruns agree; repeated
    ones count once.  Only texts below a hash that leaves about twice the
    sample are ordered, and only counts reach the driver.  The last row is
    ``UNKNOWN``: every trigram is equally likely.
    """
    order = F.pmod(F.xxhash64("t"), F.lit(1 << 52))
    texts = (labelled.select(F.col(text).alias("t"), F.lower(language).alias("l"))
             .filter(F.col("t").isNotNull() & (F.col("l") != UNKNOWN)))
    sizes = texts.groupBy("l").agg(F.approx_count_distinct(F.xxhash64("t")).alias("n"))
    below = sizes.select("l", (F.least(F.lit(1.0), 2 * sample / F.col("n")) * (1 << 52)).alias("below"))
    drawn = texts.join(bounded_broadcast(checkpointed(below)), "l").filter(order <= F.col("below")).select("t", "l").distinct()
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("l").orderBy(order, "t"))).filter(F.col("rank") <= sample)
    rows = {r["l"]: r["counts"] for r in  # one row per language
            ranked.select("t", "l").groupBy("l").applyInArrow(_counted, "l string, counts array<bigint>").collect()}
    names = sorted(rows)
    table = np.full((len(names) + 1, _FEATURES), -np.log(_FEATURES / 2))
    for i, name in enumerate(names):
        counts = np.array(rows[name], np.float64)
        counts[0] = 0
        table[i] = np.log((counts + 0.5) / (counts.sum() + 0.5 * _FEATURES / 2))
    table[:, 0] = 0
    return [*names, UNKNOWN], table.astype(np.float32)


def _scorer(table, weight: int):
    """Log-likelihood of each text by language, as if it had ``weight`` trigrams at most: neighbours aren't independent."""
    def scored(texts: pa.Array) -> pa.Array:
        model = table.value
        n, scores = np.zeros(len(texts)), np.zeros((len(texts), len(model)))
        for codes, rows, starts in _trigrams(texts):
            n[rows] += np.add.reduceat(codes != 0, starts, dtype=np.int64)
            for language, row in enumerate(model):
                scores[rows, language] += np.add.reduceat(row[codes], starts, dtype=np.float64)
        give_back()
        scores *= (np.minimum(n, weight) / np.maximum(n, 1))[:, None]
        scores[n == 0] = np.nan
        return pa.ListArray.from_arrays(np.arange(0, scores.size + 1, len(model), dtype=np.int32), pa.array(scores.ravel()))
    return F.arrow_udf(scored, "array<double>")


def _normalized(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials of ``logs``."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, text: Column, declared: Column, levels: list[Column],
                       languages: list[str], trigrams: np.ndarray, weight: int = 60, strength: float = 20.0,
                       out: str = "language") -> DataFrame:
    """``pages`` with a struct ``out``: ``name``, ``probability`` and ``evidence`` (has the text any letters?).

    ``declared`` is the language that the page states, ``levels`` its groups
    from the widest to the narrowest.  ``languages`` and ``trigrams`` come from
    ``train_trigrams``.  A group of ``strength`` pages weighs as much as the
    wider group around it.

    A text without letters is judged by the other evidence alone.  A null or
    unheard-of declaration counts as one more value, and null groups are groups
    of their own.  A column named ``out`` is replaced.
    """
    small_batches(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(trigrams)  # languages x features
    size, numbers = len(languages), range(len(languages))
    known = F.array(*[F.lit(name) for name in languages])
    stated = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1))
    names = [f"_g{i}" for i in range(len(levels))]
    rows = pages.select(
        F.struct("*").alias("_row"), _scorer(model, weight)(text).alias("_scores"),
        F.coalesce(F.when(F.array_contains(known, stated), stated), F.lit("")).alias("_stated"),
        *[F.coalesce(g.cast("string"), F.lit("")).alias(n) for g, n in zip(levels, names)])

    # One pass over the texts sums what they say by themselves for each narrowest group and declaration.
    alone = F.when(~F.isnan(F.get("_scores", F.lit(0))), _normalized(F.col("_scores")))
    sums = lambda source: [F.sum(source(i)).alias(f"s{i}") for i in numbers]
    groups = checkpointed(rows.withColumn("_p", alone).groupBy(*names, "_stated").agg(*sums(lambda i: F.get("_p", F.lit(i)))))
    summed = lambda *keys: groups.groupBy(*keys).agg(*sums(lambda i: F.coalesce(f"s{i}", F.lit(0.0))))
    total = F.lit(0.0)
    for i in numbers:
        total = total + F.col(f"s{i}")

    everywhere = summed().first()
    overall = [(everywhere[i] or 0.0) + 1.0 for i in numbers]
    prior = F.array(*[F.lit(x / sum(overall)) for x in overall])
    priors = None
    for i, name in enumerate(names):
        level = summed(*names[:i + 1])
        if priors is not None:
            level = level.join(priors, names[:i])
            prior = F.col("_prior")
        level = level.withColumn("_total", total)
        shares = F.array(*[(F.col(f"s{k}") + strength * F.get(prior, F.lit(k))) / (F.col("_total") + strength) for k in numbers])
        priors = level.select(*names[:i + 1], shares.alias("_prior"))
    says = {r[0]: r[1:] for r in summed("_stated").collect()}  # one row per language at most
    chances = pages.sparkSession.createDataFrame(
        [(name, [(row[k] + (1.0 if name == languages[k] else 0.1)) / (overall[k] + 1 + 0.1 * size) for k in numbers])
         for name, row in says.items()], "_stated string, _chance array<double>")
    rows = rows.join(F.broadcast(chances), "_stated")

    if priors is None:
        joined = rows.withColumn("_prior", prior)
    else:
        joined = rows.join(bounded_broadcast(checkpointed(priors), 1_000_000), names)
    context = F.zip_with("_prior", "_chance", lambda a, b: F.log(a * b))
    fused = F.when(F.isnan(F.get("_scores", F.lit(0))), context).otherwise(
        F.zip_with("_scores", context, lambda a, b: a + b))
    best = F.array_max(F.zip_with(_normalized(F.col("_fused")), known, lambda p, n: F.struct(p.alias("p"), n.alias("n"))))
    return (joined.withColumn("_fused", fused).withColumn("_best", best)
            .select(*[F.col("_row")[c].alias(c) for c in pages.columns if c != out],
                    F.struct(F.col("_best.n").alias("name"), F.col("_best.p").alias("probability"),
                             (~F.isnan(F.get("_scores", F.lit(0)))).alias("evidence")).alias(out)))
