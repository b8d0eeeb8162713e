"""Paged listings for every group at once.

A page is the rows numbered ``(size*index, size*(index+1)]`` within a group.
The numbering is ``row_number()`` filtered by an upper bound, which Spark
plans as a group limit *before* the shuffle: a group holding a third of all
polls sends at most ``size*(index+1)`` rows per map task, not all its rows.
The total beside the page is a separate partial aggregate joined to the
(small) page rows, so it does not block that rewrite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.visibility import results_hidden
from voxtally.operators.polls import enabled_polls, group_totals
from voxtally.operators.tally import vote_counts
from voxtally.session import checkpointed

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100


def clamp_page(size: int | None, index: int | None, default_size: int = DEFAULT_PAGE_SIZE) -> tuple[int, int]:
    """Page size clamped to 1..100 (default when None); negative index becomes 0."""
    size = default_size if size is None else int(size)
    size = max(1, min(MAX_PAGE_SIZE, size))
    index = max(0, int(index or 0))
    return size, index


def ranked_page(rows: DataFrame, partition: list[str], order: list[Column], size: int, index: int) -> DataFrame:
    """Rows of page ``index`` per partition, with ``position`` (1-based) and ``total_count``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    lo, hi = size * index, size * (index + 1)
    page = (rows.withColumn("position", F.row_number().over(w).cast("bigint"))
            .filter(F.col("position") <= hi).filter(F.col("position") > lo))
    totals = rows.groupBy(*partition).agg(F.count(F.lit(1)).alias("total_count"))
    return page.join(totals, partition)


def newest_page(polls: DataFrame, size: int, index: int) -> DataFrame:
    """Page ``index`` of each group's enabled polls, newest first."""
    return ranked_page(enabled_polls(polls), ["group_id"], [F.col("created_utc").desc(), F.col("poll_id").asc()],
                       size, index)


def page_contents(ranked: DataFrame, answers: DataFrame, counts: DataFrame, as_of, size: int, index: int) -> DataFrame:
    """The polls of ``ranked`` pages as a listing shows them, with totals and masked answer counts.

    ``counts`` has one row per answer.  A column ``score`` of ``ranked`` is kept.
    """
    # The page (at most size rows per group) feeds three joins below: rank once and keep it.
    ranked = checkpointed(ranked)
    hidden = ranked.select("poll_id", results_hidden(as_of).alias("_hidden"))
    shown = (counts.join(hidden, "poll_id").join(answers.select("answer_id", "name"), "answer_id")
             .withColumn("shown_count", F.when(F.col("_hidden"), F.lit(0).cast("bigint")).otherwise(F.col("vote_count"))))
    lists = shown.groupBy("poll_id").agg(
        F.sum("vote_count").alias("total_votes"),
        F.array_sort(F.collect_list(F.struct("answer_id", "name", "shown_count"))).alias("answers"))
    empty = F.array().cast("array<struct<answer_id:string,name:string,shown_count:bigint>>")
    return (ranked.join(lists, "poll_id", "left")
            .select("group_id", F.lit(index).cast("int").alias("page_index"), F.lit(size).cast("int").alias("page_size"),
                    "position", F.col("total_count").cast("bigint").alias("total_count"), "poll_id", "name",
                    F.coalesce("description", F.lit("")).alias("description"),
                    *[c for c in ("score",) if c in ranked.columns], "created_utc", "voting_end_utc",
                    F.coalesce("total_votes", F.lit(0)).cast("bigint").alias("total_votes"),
                    F.coalesce("answers", empty).alias("answers")))


def group_poll_pages(polls: DataFrame, answers: DataFrame, votes: DataFrame, as_of, size: int, index: int) -> DataFrame:
    """One listing page of enabled polls per group, newest first, with masked answer counts."""
    return page_contents(newest_page(polls, size, index), answers, vote_counts(answers, votes), as_of, size, index)


def page_summaries(polls: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Index, size and total of each page of every group's listing, and of the empty page past its end.

    The empty page reports a total of 0.  Groups that only polls name count too.
    """
    ids = groups.select("group_id").unionByName(polls.select("group_id")).distinct()
    n, start = F.coalesce("enabled_polls", F.lit(0)), F.col("page_index").cast("bigint") * size
    return (ids.join(group_totals(polls), "group_id", "left").select("group_id", n.alias("n"))
            .withColumn("page_index", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / size).cast("int"))))
            .select("group_id", "page_index", F.lit(size).cast("int").alias("page_size"),
                    F.greatest(F.lit(0), F.least(F.lit(size), F.col("n") - start)).cast("bigint").alias("polls_on_page"),
                    F.when(start < F.col("n"), F.col("n")).otherwise(0).cast("bigint").alias("total_count")))


def top_polls_page(scores: DataFrame, polls: DataFrame, size: int, index: int) -> DataFrame:
    """Per group, page ``index`` of polls by score descending, ties by poll_id; disabled polls are not filtered."""
    scored = scores.select("poll_id", "group_id", "score").join(polls.select("poll_id", "name"), "poll_id")
    page = ranked_page(scored, ["group_id"], [F.col("score").desc(), F.col("poll_id").asc()], size, index)
    return page.select("group_id", "position", "poll_id", "name", "score",
                       F.col("total_count").cast("bigint").alias("total_count"))
