"""Votes judged by their poll as it stood when they were cast, while polls are being edited.

Edits don't depend on votes, so they are settled first (``operators.edits``).
What they leave behind is small: each poll's versions, with the time from
which each holds, and the life span of each answer.  Both are put on the poll
as lists, so the vote log is joined by poll once and picks the version of its
time from the list, instead of being sorted together with the edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.operators.access import public_groups
from voxtally.operators.tally import recount_answers
from voxtally.operators.votelog import GROUP_BROADCAST_ROWS, with_reject_reason
from voxtally.session import bounded_broadcast


def poll_versions(polls: DataFrame, outcomes: DataFrame, groups: DataFrame, grants: DataFrame) -> DataFrame:
    """(poll_id, versions): end of voting and group, each with the time since when they hold (null: from the start)."""
    stored = polls.select("poll_id", F.lit(None).cast("timestamp").alias("since"), F.lit(None).cast("bigint").alias("edit_id"),
                          F.col("voting_end_utc").alias("end"), "group_id")
    edited = outcomes.filter(F.col("reject_reason").isNull()).select(
        "poll_id", F.col("submitted_utc").alias("since"), "edit_id", F.col("voting_end_utc").alias("end"), "group_id")
    facts = (groups.select("group_id").distinct().withColumn("known", F.lit(True))
             .join(public_groups(grants).withColumn("public", F.lit(True)), "group_id", "left"))
    return (stored.unionByName(edited).join(bounded_broadcast(facts, GROUP_BROADCAST_ROWS), "group_id", "left").groupBy("poll_id")
            .agg(F.sort_array(F.collect_list(F.struct("since", "edit_id", "end", "group_id", "known", "public"))).alias("versions")))


def dropped_answers(outcomes: DataFrame) -> DataFrame:
    """(answer_id, dropped_utc) of the answers that accepted edits removed."""
    return (outcomes.select("submitted_utc", F.explode("dropped").alias("answer_id"))
            .groupBy("answer_id").agg(F.min("submitted_utc").alias("dropped_utc")))


def made_answers(outcomes: DataFrame) -> DataFrame:
    """(answer_id, poll_id, name, since) of the answers that accepted edits added, as first named."""
    return outcomes.select("poll_id", F.col("submitted_utc").alias("since"), F.inline("created")).select("answer_id", "poll_id", "name", "since")


def judged_actions(actions: DataFrame, versions: DataFrame, answers: DataFrame, made: DataFrame, dropped: DataFrame,
                   users: DataFrame, grants: DataFrame) -> DataFrame:
    """Distinct ``actions`` with their poll's ``group_id`` and ``voting_end_utc`` at that moment, and their ``reject_reason``.

    An edit of the same time comes first.
    """
    spans = (answers.select("answer_id", "poll_id", F.lit(None).cast("timestamp").alias("since"))
             .unionByName(made.select("answer_id", "poll_id", "since")).join(dropped, "answer_id", "left")
             .groupBy("poll_id").agg(F.collect_list(F.struct("answer_id", "since", "dropped_utc")).alias("_spans")))
    now = F.col("action_utc")
    current = F.try_element_at(F.filter("versions", lambda v: v["since"].isNull() | (v["since"] <= now)), F.lit(-1))
    lives = F.exists("_spans", lambda a: (a["answer_id"] == F.col("answer_id")) & (a["since"].isNull() | (a["since"] <= now))
                     & (a["dropped_utc"].isNull() | (a["dropped_utc"] > now)))
    rows = (actions.join(versions.join(spans, "poll_id", "left"), "poll_id", "left")
            .withColumn("_now", current).withColumn("_answer", lives)
            .select(*actions.columns, "_answer", F.when(F.col("_now").isNotNull(), F.lit(True)).alias("_poll"), F.col("_now.end").alias("_end"),
                    F.col("_now.end").alias("voting_end_utc"), F.col("_now.group_id").alias("group_id"), F.col("_now.known").alias("_group"),
                    F.col("_now.public").alias("_public")))
    return with_reject_reason(rows, [*actions.columns, "voting_end_utc"], users, grants)


def edited_answers(answers: DataFrame, outcomes: DataFrame, votes: DataFrame) -> DataFrame:
    """The answers table after every accepted edit, with counts from ``votes``."""
    named = outcomes.select("submitted_utc", "edit_id", F.inline(F.concat("created", "renamed")))
    names = named.groupBy("answer_id").agg(F.max_by("name", F.struct("submitted_utc", "edit_id")).alias("_name"))
    made = made_answers(outcomes).select("answer_id", "poll_id", "name", F.lit(0).alias("vote_count"))
    kept = (answers.select("answer_id", "poll_id", "name", "vote_count").unionByName(made)
            .join(dropped_answers(outcomes), "answer_id", "left_anti").join(names, "answer_id", "left")
            .withColumn("name", F.coalesce("_name", "name")).drop("_name"))
    return recount_answers(kept, votes).withColumn("vote_count", F.col("vote_count").cast("int")).select(*answers.columns)
