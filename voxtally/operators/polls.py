"""Poll lookups, filters, stored-value defaults and orphan detection.

Per-id calls of a web service become set operators here: every lookup takes
a DataFrame of requested ids or keys and answers them all in one semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions import visibility as vis
from voxtally.functions.times import local_wall, zone_name

POLL_COLUMNS = ["poll_id", "name", "description", "author_user_id", "group_id", "is_enabled", "is_indexed",
                "created_utc", "last_updated_utc", "hide_results", "voting_end_utc"]


def normalize_polls(polls: DataFrame) -> DataFrame:
    """Stored-value defaults: null description is '', hide flag false when unset or without an end date."""
    hide = vis.hide_flag("hide_results") & F.col("voting_end_utc").isNotNull()
    return polls.select(
        *[F.coalesce("description", F.lit("")).alias("description") if c == "description"
          else hide.alias("hide_results") if c == "hide_results" else F.col(c) for c in POLL_COLUMNS])


def enabled_polls(polls: DataFrame, group_ids: list[int] | None = None) -> DataFrame:
    """Enabled polls, optionally of the listed groups only (both filters reach the parquet scan)."""
    cond = F.col("is_enabled")
    if group_ids is not None:
        cond = cond & F.col("group_id").isin([int(g) for g in group_ids])
    return polls.filter(cond)


def open_polls(polls: DataFrame, as_of) -> DataFrame:
    """Polls accepting votes at ``as_of`` (equality is still open); the enabled flag plays no part."""
    return polls.filter(vis.voting_open(as_of))


def poll_status(polls: DataFrame, as_of) -> DataFrame:
    """(poll_id, status, can_show_results, can_vote) at ``as_of``."""
    return polls.select("poll_id", vis.status(as_of).alias("status"),
                        vis.can_show_results(as_of).alias("can_show_results"),
                        vis.voting_open(as_of).alias("can_vote"))


def group_totals(polls: DataFrame) -> DataFrame:
    """Enabled polls per group: (group_id, enabled_polls)."""
    return enabled_polls(polls).groupBy("group_id").agg(F.count(F.lit(1)).alias("enabled_polls"))


def answer_lists(answers: DataFrame, fields: list[str], name: str = "answers") -> DataFrame:
    """Per poll, its answers as an array of structs sorted by answer_id (first field)."""
    return answers.groupBy("poll_id").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def polls_with_answers(polls: DataFrame, answers: DataFrame) -> DataFrame:
    """Each poll with its answers folded into a sorted list; polls without answers keep []."""
    lists = answer_lists(answers, ["answer_id", "name", "vote_count"])
    empty = F.array().cast("array<struct<answer_id:string,name:string,vote_count:int>>")
    return (polls.select("poll_id", "name").join(lists, "poll_id", "left")
            .select("poll_id", "name", F.coalesce("answers", empty).alias("answers")))


def polls_by_id(polls: DataFrame, ids: DataFrame) -> DataFrame:
    """Polls for the requested ``poll_id`` rows, enabled or not; unknown ids give nothing."""
    return (polls.join(ids.select("poll_id").distinct(), "poll_id", "left_semi")
            .select("poll_id", "name", F.coalesce("description", F.lit("")).alias("description"),
                    "group_id", "is_enabled"))


def answers_by_id(answers: DataFrame, polls: DataFrame, ids: DataFrame) -> DataFrame:
    """Answers for the requested ``answer_id`` rows whose poll exists."""
    return (answers.join(ids.select("answer_id").distinct(), "answer_id", "left_semi")
            .join(polls.select("poll_id"), "poll_id", "left_semi")
            .select("answer_id", "poll_id", "name"))


def votes_by_key(votes: DataFrame, polls: DataFrame, keys: DataFrame) -> DataFrame:
    """Current votes for the requested (poll_id, user_id) keys whose poll exists."""
    return (votes.join(keys.select("poll_id", "user_id").distinct(), ["poll_id", "user_id"], "left_semi")
            .join(polls.select("poll_id"), "poll_id", "left_semi")
            .select("poll_id", "user_id", "answer_id", "created_utc", "last_updated_utc"))


def orphans(rows: DataFrame, polls: DataFrame) -> DataFrame:
    """Rows whose poll_id is not a poll (ids are never null, so NOT IN is a plain anti join)."""
    return rows.join(polls.select("poll_id"), "poll_id", "left_anti")


def comments_by_author_flag(comments: DataFrame, polls: DataFrame) -> DataFrame:
    """Comments of existing polls, flagged when written by the poll's author."""
    return (comments.join(polls.select("poll_id", "author_user_id"), "poll_id")
            .select("comment_id", "poll_id", "user_id",
                    (F.col("user_id") == F.col("author_user_id")).alias("is_poll_author")))


def local_times(polls: DataFrame, users: DataFrame) -> DataFrame:
    """Creation and voting-end times as wall-clock times in the author's time zone ('UTC' when unknown)."""
    zones = users.select(F.col("user_id").alias("author_user_id"), "time_zone")
    return (polls.select("poll_id", "author_user_id", "created_utc", "voting_end_utc")
            .join(zones, "author_user_id", "left")
            .withColumn("zone", zone_name("time_zone"))
            .select("poll_id", "zone",
                    local_wall("created_utc", "zone").alias("created_local"),
                    local_wall("voting_end_utc", "zone").alias("voting_end_local")))
