"""Mix document sources to target weights by repeating whole documents.

A source's target divided by its size is its repetition rate.  Each document
is taken ``floor(rate)`` times, and once more with a probability equal to the
fraction, decided by a seeded hash of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.llm.ordered import with_total_before
from voxtally.session import bounded_broadcast, checkpointed

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources in code-point order, null last, weigh ``weights``, repeating.
    Together they share the sum of all sizes; a target stops at ``most``
    times its source's size, and the excess is shared by weight among the
    others until none is above.
    """
    ranked = with_total_before(sizes.withColumn("_one", F.lit(1)), [F.col("source").asc_nulls_last()], "_one", "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = checkpointed(ranked.select("source", "source_size",
                                        F.get(cycle, F.pmod("rank", F.lit(len(weights))).cast("int")).alias("weight")))
    full = F.col("source_size") * F.lit(float(most))
    level, capped = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(level) >= full
        total, held, open_weight, n = ranked.agg(
            F.sum("source_size"), F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, F.col("weight"))),
            F.count_if(is_full)).first()
        if n == capped or not open_weight:
            break
        capped, level = n, (total - (held or 0.0)) / open_weight
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(level), full).alias("target"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0,
                    trials: int = 32, seed: int = 0) -> DataFrame:
    """``documents`` with how often the mix takes each of them.

    Adds a struct ``mix``: ``size`` (words), ``source_size``, ``target`` (of
    the source, in words) and ``copies``.  All rows stay; those with 0 copies
    are not in the mix.  A column ``mix`` of the input is replaced.

    ``trials`` seeds are tried for each source, and the one whose taken words
    come nearest to the target decides, so that sources of a few long
    documents come near it too.  Reruns agree: seeds and hashes depend on the
    id and the text alone, so repeated rows are decided alike.  A null text
    has size 0; a null source is a source of its own; an empty table gives an
    empty result.
    """
    source, size = F.col("source"), word_count("text")
    name = F.xxhash64(F.col("doc_id"), F.col("text"))
    light = checkpointed(documents.select("source", size.alias("size"), name.alias("name")))
    sizes = light.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.least(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(float(most))),
                      F.lit(0.0))
    targets = checkpointed(source_targets(sizes, weights, most).withColumn("rate", rate))

    def copies(number: Column) -> Column:
        chance = F.pmod(F.xxhash64("name", F.lit(seed), number), F.lit(1 << 52)) / F.lit(float(1 << 52))
        return (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("long")

    rated = _with_targets(light, targets)
    taken = rated.groupBy("source").agg(*[F.sum(F.col("size") * copies(F.lit(i))).alias(f"t{i}") for i in range(trials)])
    offs = F.array(*[F.struct(F.abs(F.col(f"t{i}") - F.col("target")).alias("off"), F.lit(i).alias("trial"))
                     for i in range(trials)])
    chosen = (taken.withColumnRenamed("source", "_s").join(targets, F.col("_s").eqNullSafe(source))
              .select("source", "source_size", "target", "rate", F.array_min(offs)["trial"].alias("trial")))
    full = _with_targets(documents.select(F.struct("*").alias("row"), "source", size.alias("size"), name.alias("name")),
                         checkpointed(chosen))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() != "mix"]
    return full.select(*kept, F.struct("size", F.col("source_size").cast("long").alias("source_size"),
                                         "target", copies(F.col("trial")).alias("copies")).alias("mix"))


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    per_source = targets.withColumnRenamed("source", "_s")
    return rows.join(bounded_broadcast(per_source), rows["source"].eqNullSafe(per_source["_s"])).drop("_s")
