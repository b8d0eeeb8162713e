"""Vote tallies: counts per answer, totals per poll, shares and masked counts.

Counting is always a ``groupBy(poll_id, answer_id)`` over the votes *before*
any join, so the partial (map-side) aggregate collapses a viral poll's votes
to one row per answer and map task; the join to the answers then moves only
those partial counts.  A vote counts for an answer only when both its poll id
and its answer id match the answer row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.visibility import results_hidden, results_hidden_as_coded


def count_votes(votes: DataFrame) -> DataFrame:
    """(poll_id, answer_id, vote_count) over the votes as given."""
    return votes.groupBy("poll_id", "answer_id").agg(F.count(F.lit(1)).alias("vote_count"))


def vote_counts(answers: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per answer: (answer_id, poll_id, vote_count); answers without votes count 0."""
    counted = count_votes(votes)
    return (answers.select("answer_id", "poll_id")
            .join(counted, ["poll_id", "answer_id"], "left")
            .select("answer_id", "poll_id", F.coalesce("vote_count", F.lit(0)).cast("bigint").alias("vote_count")))


def recount_answers(answers: DataFrame, votes: DataFrame) -> DataFrame:
    """The answers table with ``vote_count`` recounted from the votes (the stored tally is ignored)."""
    counted = count_votes(votes)
    return (answers.drop("vote_count")
            .join(counted, ["poll_id", "answer_id"], "left")
            .select("answer_id", "poll_id", "name",
                    F.coalesce("vote_count", F.lit(0)).cast("bigint").alias("vote_count")))


def tally_drift(answers: DataFrame, votes: DataFrame) -> DataFrame:
    """Answers whose stored vote_count differs from a recount: (answer_id, poll_id, stored, recounted, drift)."""
    counted = count_votes(votes).withColumnRenamed("vote_count", "recounted")
    return (answers.select("answer_id", "poll_id", F.col("vote_count").cast("bigint").alias("stored"))
            .join(counted, ["poll_id", "answer_id"], "left")
            .select("answer_id", "poll_id", "stored",
                    F.coalesce("recounted", F.lit(0)).cast("bigint").alias("recounted"))
            .filter(F.col("stored") != F.col("recounted"))
            .withColumn("drift", F.col("stored") - F.col("recounted")))


def poll_totals(counts: DataFrame) -> DataFrame:
    """Per poll of the counts: (poll_id, answer_count, total_votes)."""
    return counts.groupBy("poll_id").agg(F.count(F.lit(1)).alias("answer_count"),
                                         F.sum("vote_count").cast("bigint").alias("total_votes"))


def total_votes(polls: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per poll: (poll_id, answer_count, total_votes), never masked; 0 without answers or votes."""
    return (polls.select("poll_id")
            .join(poll_totals(counts), "poll_id", "left")
            .select("poll_id",
                    F.coalesce("answer_count", F.lit(0)).cast("bigint").alias("answer_count"),
                    F.coalesce("total_votes", F.lit(0)).cast("bigint").alias("total_votes")))


def share_percent(count: str, total: str) -> F.Column:
    """floor((count / total) * 100) in double precision; 0 when the total is 0."""
    pct = F.floor((F.col(count).cast("double") / F.col(total).cast("double")) * F.lit(100.0))
    return F.when(F.col(total) == 0, F.lit(0)).otherwise(pct).cast("bigint")


def answer_shares(counts: DataFrame, polls: DataFrame) -> DataFrame:
    """Per answer of an existing poll: count, poll total, percent and result-bar width."""
    per_poll = Window.partitionBy("poll_id")
    return (counts.join(polls.select("poll_id"), "poll_id", "left_semi")
            .withColumn("poll_total", F.sum("vote_count").over(per_poll).cast("bigint"))
            .withColumn("percent", share_percent("vote_count", "poll_total"))
            .withColumn("bar_width", F.greatest(F.lit(1).cast("bigint"), F.col("percent")))
            .select("answer_id", "poll_id", "vote_count", "poll_total", "percent", "bar_width"))


def masked_counts(counts: DataFrame, polls: DataFrame, as_of, mode: str = "web") -> DataFrame:
    """Per answer of an existing poll: the count a viewer is shown at ``as_of``.

    ``mode='web'`` hides counts while a hiding poll's end is still ahead;
    ``mode='as_coded'`` keeps the public interface's reversed comparison and
    hides them once the end has passed.
    """
    hidden = results_hidden if mode == "web" else results_hidden_as_coded
    return (counts.join(polls.select("poll_id", "hide_results", "voting_end_utc"), "poll_id")
            .withColumn("is_hidden", hidden(as_of))
            .withColumn("shown_count", F.when(F.col("is_hidden"), F.lit(0).cast("bigint")).otherwise(F.col("vote_count")))
            .select("answer_id", "poll_id", "vote_count", "shown_count", "is_hidden"))
