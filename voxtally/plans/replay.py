"""Replay of poll edits and vote actions in the order they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators import replay, votelog
from voxtally.operators.edits import edit_outcomes, edited_polls
from voxtally.session import run_folder
from voxtally.sources.sinks import read_committed, write_table, write_tables_together
from voxtally.sources.tables import SCHEMAS, Tables


def replay_edits_and_votes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply edits and votes in time order, each vote judged by its poll as it stood then; returns the votes at the end.

    Writes the new polls, answers and votes as one committed change set,
    together with the rejected edits and the rejected actions and their
    reasons.  An answer that an edit drops takes its votes along.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "replay_edits_and_votes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{out_dir}/{name}"))

    outcomes = stored(edit_outcomes(t.poll_edits, t.polls, t.community_groups, t.site_users, t.permission_grants, t.poll_answers), "edit_outcomes")
    dropped = replay.dropped_answers(outcomes)
    judged = stored(replay.judged_actions(
        votelog.distinct_actions(t.vote_actions), replay.poll_versions(t.polls, outcomes, t.community_groups, t.permission_grants),
        t.poll_answers, replay.made_answers(outcomes), dropped, t.site_users, t.permission_grants), "judged_actions")
    changes = stored(votelog.vote_changes(judged.filter(F.col("reject_reason").isNull()), t.poll_votes, dropped), "vote_changes")
    votes = stored(votelog.fold_votes(t.poll_votes, changes).join(dropped, "answer_id", "left_anti")
                   .select(*SCHEMAS["poll_votes"].fieldNames()), "folded_votes")
    refused = outcomes.filter(F.col("reject_reason").isNotNull()).select("edit_id", "reject_reason")
    write_tables_together(out_dir, {
        "polls": votelog.bump_polls(edited_polls(t.polls, outcomes), votelog.effective_touches(changes)),
        "poll_answers": replay.edited_answers(t.poll_answers, outcomes, votes),
        "poll_votes": votes,
        "poll_edit_rejections": t.poll_edits.join(refused, "edit_id"),
        "vote_action_rejections": judged.filter(F.col("reject_reason").isNotNull())})
    return read_committed(spark, out_dir, "poll_votes")
