"""Toxicity of texts by a weighted lexicon that is learned from labelled ones.

Texts are folded first, so that disguised words equal plain ones: accents go,
look-alike letters of other scripts and digits inside words become the Latin
letters that they stand for.  The lexicon holds word beginnings and whole
words, each with the logarithm of how much more often toxic texts use it.  An
Aho-Corasick automaton finds all of them in one pass over a text.  Uses inside
an exception phrase, one that clean texts share, don't count.  The weights
found, in proportion to the number of words, give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.textbytes import small_batches
from voxtally.session import checkpointed

#: Cyrillic and Greek letters that look like Latin ones, each with the letter that it looks like.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "һ": "h", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits and signs that stand for letters inside words.  1 can be i or l, so l is written as i everywhere.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "i"}

_FOREIGN = re.compile("[\u0300-\u036f]+|[\u0370-\u052f]")  # accents; Greek and Cyrillic letters
_NUMBERS = re.compile(r"\d+")
_SIGNS = re.compile(r"[@$!|](?=[^\W_])")
_BETWEEN = re.compile(r"[\W_]+")
_SHORTEST = 4


def fold(text: str) -> str:
    """``text`` as folded lower-case words, each between single blanks."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    text = text.casefold()
    if not text.isascii():
        text = _FOREIGN.sub(lambda m: LOOKALIKES.get(m[0], "" if m[0] < "\u0370" else m[0]), text)

    def letters(m: re.Match) -> str:
        beside = text[max(m.start() - 1, 0):m.start()] + text[m.end():m.end() + 1]
        return "".join(SUBSTITUTES.get(c, c) for c in m[0]) if any(c.isalpha() for c in beside) else m[0]

    text = _SIGNS.sub(lambda m: SUBSTITUTES[m[0]], text)
    text = _NUMBERS.sub(letters, text)
    return f" {_BETWEEN.sub(' ', text).strip()} ".replace("l", "i")


class Lexicon(NamedTuple):
    """What a score is made of.

    ``weights`` has word beginnings (" idio") and whole words (" idiot ") in
    folded form, ``exceptions`` folded phrases between blanks, and the score is
    the logistic function of ``bias + slope * log(1 + density)``, where
    ``density`` is the weight found in 100 words.
    """
    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    bias: float = -3.0
    slope: float = 3.0


class Matcher:
    """Finds the entries of a lexicon in folded texts."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = ()):
        import ahocorasick

        self.weights, self.automaton = weights, ahocorasick.Automaton()
        for text, entry in [*((e, e) for e in weights), *((p, None) for p in exceptions)]:
            self.automaton.add_word(text, (len(text), entry))
        self.automaton.make_automaton()

    def hits(self, folded: str) -> dict[int, str]:
        """The entry of most weight at each place where one is found; those inside an exception phrase are left out."""
        found: dict[int, str] = {}
        excused: list[tuple[int, int]] = []
        if len(self.automaton):
            for end, (size, entry) in self.automaton.iter(folded):
                start = end - size + 1
                if entry is None:
                    excused.append((start, end))
                elif start not in found or self.weights[entry] > self.weights[found[start]]:
                    found[start] = entry
        for start, end in excused:
            for at in [at for at in range(start, end) if at in found]:
                del found[at]
        return found

    def density(self, folded: str) -> float:
        """Weight found in 100 words; short texts count as somewhat longer."""
        return 100 * sum(self.weights[e] for e in self.hits(folded).values()) / (folded.count(" ") + 20)


def _phrases(folded: str, start: int) -> list[str]:
    """The word that starts after the blank at ``start`` with its left and with its right neighbour."""
    end = folded.index(" ", start + 1)
    before, after = folded.rfind(" ", 0, start) if start else -1, folded.find(" ", end + 1)
    return [folded[a:b + 1] for a, b in ((before, end), (start, after)) if a >= 0 and b >= 0]


def _drawn(documents: DataFrame, labels: DataFrame, text: str, key: str, label: str, sample: int) -> DataFrame:
    """(toxic, text, share) of at most ``sample`` labelled texts of each kind, those with the smallest hashes."""
    rated = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_toxic"))
    sizes = {r[0]: r[1] for r in rated.groupBy("_toxic").count().collect()}  # two rows at most
    kinds = [rated.filter(F.col("_toxic") == kind).orderBy(F.xxhash64(key), key).limit(sample)
             .withColumn("_share", F.lit(min(1.0, sample / n))) for kind, n in sizes.items()]
    if not kinds:
        kinds = [rated.withColumn("_share", F.lit(1.0))]
    chosen = checkpointed(kinds[0].union(kinds[1]) if len(kinds) > 1 else kinds[0])
    return checkpointed(documents.select(F.col(key), F.coalesce(text, F.lit("")).alias("_text"))
                        .join(F.broadcast(chosen), key)  # 2 * sample rows at most
                        .select(F.col("_toxic").alias("toxic"), F.col("_text").alias("text"), F.col("_share").alias("share")))


def _word_uses(rows: DataFrame) -> DataFrame:
    """(word, toxic, clean): how many texts of each kind use a folded word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: tuple[Counter, Counter] = Counter(), Counter()

        def out() -> pa.RecordBatch:
            words = list(uses[0].keys() | uses[1].keys())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *[pa.array([u[w] for w in words], pa.int64()) for u in (uses[1], uses[0])]],
                                              ["word", "toxic", "clean"])
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                uses[toxic].update(set(fold(text.as_py()).split()))
                if len(uses[0]) + len(uses[1]) > 200_000:
                    yield out()
                    uses[0].clear(), uses[1].clear()
        yield out()
    return (rows.select("toxic", "text").mapInArrow(counted, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _closed(stems: dict[str, tuple[int, int]], loss: float) -> list[str]:
    """Beginnings that can't be made longer by a letter without losing a part ``loss`` of their uses in toxic texts.

    Of those, only the ones that no shorter one covers.
    """
    longer = {}
    for stem, (toxic, _) in stems.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic)
    closed = {s for s, (toxic, _) in stems.items() if longer.get(s, 0) < (1 - loss) * toxic}
    return [s for s in closed if not any(s[:n] in closed for n in range(_SHORTEST, len(s)))]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic regression, held near small values so that separable data have a result."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 0.01 * beta
        curvature = design.T @ (design * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(beta[0]), float(beta[1])


def learn_lexicon(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                  sample: int = 20_000, least_uses: float = 0.01, least_weight: float = 2.5, least_variety: float = 6.0,
                  longest: int = 16) -> Lexicon:
    """Learn a lexicon from at most ``sample`` toxic and ``sample`` clean texts.

    An entry is used by a share ``least_uses`` of the toxic texts, five at
    least, and e^``least_weight`` times as often as by clean ones.  It stands in
    varied phrases, ``least_variety`` in effect: the words of one text that was
    copied many times don't, and are no entries.  A phrase of two words that
    holds an entry is an exception if three clean texts or more share it and
    toxic ones use it no more often.

    The labels are 0 and 1; others, and those of unknown documents, are left
    out, and a document with both counts as toxic.  Without toxic or without
    clean texts the lexicon is empty.
    """
    drawn = _drawn(documents, labels, text, key, label, sample)
    counts = {r["toxic"]: r["count"] for r in drawn.groupBy("toxic").count().collect()}  # two rows at most
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    weight = lambda a, b: F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    n = F.char_length("word")
    cuts = F.transform(F.sequence(F.lit(_SHORTEST), F.least(n, F.lit(longest))), lambda k: F.col("word").substr(F.lit(1), k))
    entry = F.explode(F.concat(F.when(n >= _SHORTEST, cuts).otherwise(F.array().cast("array<string>")), F.array(F.concat("word", F.lit(" ")))))
    found = (_word_uses(drawn).select(entry.alias("entry"), "toxic", "clean").groupBy("entry")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= max(5.0, least_uses * toxic)) & (weight(F.col("toxic"), F.col("clean")) >= least_weight))
             .orderBy(F.desc("toxic"), "entry").limit(100_000).collect())
    stems = {r["entry"]: (r["toxic"], r["clean"]) for r in found}
    odds = lambda a, b: float(np.log((a + 0.5) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1)))
    weights = {" " + s: odds(*stems[s]) for s in _closed(stems, 0.1)}

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(weights)
        for batch in batches:
            rows = []
            for kind, value in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                folded = fold(value.as_py())
                rows += [(e, p, kind) for e, p in {(e, p) for at, e in matcher.hits(folded).items() for p in _phrases(folded, at)}]
            yield pa.RecordBatch.from_pylist([dict(zip(("entry", "phrase", "toxic"), r)) for r in rows], uses)

    uses = pa.schema([("entry", pa.string()), ("phrase", pa.string()), ("toxic", pa.int32())])
    phrases = checkpointed(drawn.select("toxic", "text").mapInArrow(around, "entry string, phrase string, toxic int").groupBy("entry", "phrase")
                           .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    varied = phrases.filter("toxic > 0").groupBy("entry").agg(
        (F.pow(F.sum("toxic"), 2) / F.sum(F.pow("toxic", 2))).alias("variety"))
    lasting = {r["entry"] for r in varied.filter(F.col("variety") >= least_variety).collect()}  # entries, as above
    weights = {e: w for e, w in weights.items() if e in lasting}
    shared = phrases.filter((F.col("clean") >= 3) & (weight(F.col("toxic"), F.col("clean")) <= 0))
    exceptions = frozenset(r["phrase"] for r in shared.collect() if r["entry"] in weights)  # phrases of the sample

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(weights, exceptions)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), batch.column("share"), pa.array([matcher.density(fold(t.as_py())) for t in batch.column("text")], pa.float64())],
                ["toxic", "share", "density"])

    points = drawn.mapInArrow(densities, "toxic int, share double, density double").toPandas()  # 2 * sample numbers
    bias, slope = _logistic(np.log1p(points["density"].to_numpy()), points["toxic"].to_numpy(), 1 / points["share"].to_numpy())
    return Lexicon(weights, exceptions, bias, slope)


def toxicity(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """The score of each whole text, from 0 to 1; a null text scores as an empty one."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(lexicon)

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, exceptions, bias, slope = shared.value
        matcher = Matcher(weights, exceptions)
        for texts in batches:
            found = np.array([matcher.density(fold(t.as_py() or "")) for t in texts], np.float64)
            yield pa.array(1 / (1 + np.exp(-np.clip(bias + slope * np.log1p(found), -500, 500))))
    return F.arrow_udf(scored, "double")(text)
