"""Change sets re-expressed as table-to-table functions.

Parquet tables have no MERGE, and a job must never half-apply a change, so
every change set here is a pure function from the current tables to the new
ones (plus a report of what changed); the caller writes the new versions
together.  Deletes are anti joins against small id sets; updates are left
joins that add a match flag and rewrite only the matched rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.operators.access import MODERATE, user_grants
from voxtally.operators.tally import count_votes, recount_answers


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def delete_polls(polls: DataFrame, answers: DataFrame, votes: DataFrame, ids: DataFrame):
    """Delete the polls of ``ids`` with their answers and votes.

    Returns (polls, answers, votes, report) where the report has one row per
    deleted poll: (poll_id, answers_removed, votes_removed).
    """
    gone = polls.select("poll_id").join(ids.select("poll_id").distinct(), "poll_id", "left_semi")
    report = (gone.join(_count_by(answers, "poll_id", "answers_removed"), "poll_id", "left")
              .join(_count_by(votes, "poll_id", "votes_removed"), "poll_id", "left")
              .select("poll_id", F.coalesce("answers_removed", F.lit(0)).cast("bigint").alias("answers_removed"),
                      F.coalesce("votes_removed", F.lit(0)).cast("bigint").alias("votes_removed")))
    return (polls.join(gone, "poll_id", "left_anti"), answers.join(gone, "poll_id", "left_anti"),
            votes.join(gone, "poll_id", "left_anti"), report)


def missing_groups(polls: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct group ids of polls whose group is not in the groups table."""
    return polls.select("group_id").distinct().join(groups.select("group_id"), "group_id", "left_anti")


def delete_groups(polls: DataFrame, answers: DataFrame, votes: DataFrame, group_ids: DataFrame):
    """Delete the polls of the groups, then every answer and vote whose poll no longer exists anywhere.

    Returns (polls, answers, votes, report); the report has rows
    (kind, poll_id, answer_id, user_id) for each removed poll, answer and vote.
    """
    removed = polls.join(group_ids.select("group_id").distinct(), "group_id", "left_semi")
    remaining = polls.join(removed.select("poll_id"), "poll_id", "left_anti")
    alive = remaining.select("poll_id")
    dead_answers = answers.join(alive, "poll_id", "left_anti")
    dead_votes = votes.join(alive, "poll_id", "left_anti")
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    report = (removed.select(F.lit("poll").alias("kind"), "poll_id", null_s.alias("answer_id"), null_l.alias("user_id"))
              .unionByName(dead_answers.select(F.lit("answer").alias("kind"), "poll_id", "answer_id",
                                               null_l.alias("user_id")))
              .unionByName(dead_votes.select(F.lit("vote").alias("kind"), "poll_id", "answer_id", "user_id")))
    return (remaining, answers.join(alive, "poll_id", "left_semi"), votes.join(alive, "poll_id", "left_semi"), report)


def bump_to(polls: DataFrame, poll_ids: DataFrame, ts: F.Column) -> DataFrame:
    """Polls listed in ``poll_ids`` get ``last_updated_utc = ts``."""
    hit = poll_ids.select("poll_id").distinct().withColumn("_hit", F.lit(True))
    cols = [F.when(F.col("_hit"), ts).otherwise(F.col("last_updated_utc")).alias("last_updated_utc")
            if c == "last_updated_utc" else F.col(c) for c in polls.columns]
    return polls.join(hit, "poll_id", "left").select(*cols)


def delete_answers(polls: DataFrame, answers: DataFrame, votes: DataFrame, ids: DataFrame, ts: F.Column):
    """Delete answers by id with the votes on them, recount the rest, bump the touched polls.

    Returns (polls, answers, votes, report (answer_id, poll_id, votes_removed)).
    """
    gone = answers.join(ids.select("answer_id").distinct(), "answer_id", "left_semi").select("answer_id", "poll_id")
    removed_votes = votes.join(gone, ["poll_id", "answer_id"], "left_semi")
    report = (gone.join(count_votes(removed_votes), ["poll_id", "answer_id"], "left")
              .select("answer_id", "poll_id", F.coalesce("vote_count", F.lit(0)).cast("bigint").alias("votes_removed")))
    new_votes = votes.join(gone, ["poll_id", "answer_id"], "left_anti")
    new_answers = recount_answers(answers.join(gone.select("answer_id"), "answer_id", "left_anti"), new_votes)
    return bump_to(polls, gone, ts), new_answers, new_votes, report


def delete_stray_votes(polls: DataFrame, answers: DataFrame, votes: DataFrame, ts: F.Column):
    """Delete votes whose (poll_id, answer_id) matches no answer; recount; bump polls that lost a vote.

    Returns (polls, answers, votes, report (poll_id, user_id, answer_id)).
    """
    keys = answers.select("poll_id", "answer_id")
    stray = votes.join(keys, ["poll_id", "answer_id"], "left_anti")
    kept = votes.join(keys, ["poll_id", "answer_id"], "left_semi")
    return (bump_to(polls, stray, ts), recount_answers(answers, kept), kept,
            stray.select("poll_id", "user_id", "answer_id"))


def answer_elements(edits: DataFrame) -> DataFrame:
    """One row per submitted answer of an update edit: (edit_id, poll_id, actor_user_id, position, answer_id, name)."""
    return (edits.filter(F.col("poll_id").isNotNull() & F.col("answers").isNotNull())
            .select("edit_id", "poll_id", "actor_user_id", F.posexplode("answers").alias("_pos", "_a"))
            .select("edit_id", "poll_id", "actor_user_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_a.answer_id").alias("answer_id"), F.col("_a.name").alias("name")))


def answer_changeset(edits: DataFrame, answers: DataFrame) -> DataFrame:
    """Diff each submitted answer set with the stored answers of its poll.

    'NEW' → create; a stored id of the poll → update; another id → unknown;
    a stored answer named by no element → delete (position null).
    """
    elems = answer_elements(edits)
    stored = answers.select("poll_id", "answer_id", F.lit(True).alias("_stored"))
    element_rows = (elems.join(stored, ["poll_id", "answer_id"], "left")
                    .select("edit_id", "poll_id", "position",
                            F.when(F.col("answer_id") == "NEW", F.lit(None).cast("string"))
                            .otherwise(F.col("answer_id")).alias("answer_id"),
                            "name",
                            F.when(F.col("answer_id") == "NEW", F.lit("create"))
                            .when(F.col("_stored"), F.lit("update")).otherwise(F.lit("unknown")).alias("op")))
    submitted = (edits.filter(F.col("poll_id").isNotNull() & F.col("answers").isNotNull())
                 .select("edit_id", "poll_id"))
    deletes = (submitted.join(answers.select("poll_id", "answer_id", "name"), "poll_id")
               .join(elems.select("edit_id", "answer_id"), ["edit_id", "answer_id"], "left_anti")
               .select("edit_id", "poll_id", F.lit(None).cast("int").alias("position"), "answer_id", "name",
                       F.lit("delete").alias("op")))
    return element_rows.unionByName(deletes)


def validate_answer_edits(edits: DataFrame, polls: DataFrame, groups: DataFrame, grants: DataFrame) -> DataFrame:
    """Each submitted answer with its reject_reason (null when valid), first failing rule wins."""
    elems = answer_elements(edits)
    p = polls.select("poll_id", F.col("group_id").alias("_group"), F.col("author_user_id").alias("_author"),
                     F.lit(True).alias("_poll"))
    g = groups.select(F.col("group_id").alias("_group"), F.lit(True).alias("_group_ok"))
    mods = user_grants(grants, MODERATE).select(F.col("group_id").alias("_group"),
                                                 F.col("user_id").alias("actor_user_id"), F.lit(True).alias("_mod"))
    j = (elems.join(p, "poll_id", "left").join(g, "_group", "left")
         .join(mods, ["_group", "actor_user_id"], "left"))
    reason = (F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("name_missing"))
              .when(F.col("_poll").isNull(), F.lit("poll_missing"))
              .when(F.col("_group_ok").isNull(), F.lit("group_missing"))
              .when((F.col("actor_user_id") != F.col("_author")) & F.col("_mod").isNull(), F.lit("not_author")))
    return j.select("edit_id", "position", "poll_id", "answer_id", reason.alias("reject_reason"))


class AnswerHooks:
    """Functions that may change an answer's name before it is stored, by event and in the order of their registration."""

    EVENTS = {"create": "BeforeCreate", "update": "BeforeUpdate"}

    def __init__(self) -> None:
        self._hooks: dict[str, list[Callable[[Column], Column]]] = {event: [] for event in self.EVENTS.values()}

    def register(self, event: str, hook: Callable[[Column], Column]) -> None:
        """Run ``hook``, from the name to the new name, at ``event``: 'BeforeCreate' or 'BeforeUpdate'."""
        self._hooks[event].append(hook)

    def renamed(self, changeset: DataFrame) -> DataFrame:
        """``changeset`` with the names that its created and updated answers are stored with."""
        name = F.col("name")
        for op, event in self.EVENTS.items():
            new = F.col("name")
            for hook in self._hooks[event]:
                new = hook(new)
            name = F.when(F.col("op") == op, new).otherwise(name)
        return changeset.withColumn("name", name)


def hooked_answers(edits: DataFrame, polls: DataFrame, answers: DataFrame, groups: DataFrame, grants: DataFrame,
                   hooks: AnswerHooks) -> DataFrame:
    """The valid submitted answers with their names before and after ``hooks``, which run after validation."""
    valid = validate_answer_edits(edits, polls, groups, grants).filter(F.col("reject_reason").isNull()).select("edit_id", "position")
    stored = answer_changeset(edits, answers).filter(F.col("op").isin(*hooks.EVENTS)).withColumn("submitted_name", F.col("name"))
    event = F.element_at(F.create_map(*[F.lit(x) for pair in hooks.EVENTS.items() for x in pair]), F.col("op"))
    return hooks.renamed(stored).join(valid, ["edit_id", "position"]).select(
        "edit_id", "position", "poll_id", "answer_id", event.alias("event"), "submitted_name", F.col("name").alias("stored_name"))


def apply_verdicts(polls: DataFrame, answers: DataFrame, votes: DataFrame, verdicts: DataFrame):
    """Apply moderation verdicts: confirmed deletes with cascade; otherwise the last verdict sets is_enabled.

    Returns (polls, answers, votes, report (poll_id, is_deleted, is_enabled, last_updated_utc)).
    """
    known = verdicts.join(polls.select("poll_id"), "poll_id", "left_semi")
    per_poll = known.groupBy("poll_id").agg(
        F.max(F.col("verdict") == "confirmed").alias("_confirmed"),
        F.max_by(F.struct("verdict", "decided_utc"), F.struct("decided_utc", "verdict_id")).alias("_last"))
    j = polls.join(per_poll, "poll_id", "left")
    has = F.col("_last").isNotNull()
    enabled = (F.when(has & (F.col("_last.verdict") == "suspected"), F.lit(False))
               .when(has & (F.col("_last.verdict") == "cleared"), F.lit(True)).otherwise(F.col("is_enabled")))
    updated = F.when(has, F.greatest("last_updated_utc", "_last.decided_utc")).otherwise(F.col("last_updated_utc"))
    changed = j.withColumn("is_enabled", enabled).withColumn("last_updated_utc", updated)
    deleted = F.coalesce("_confirmed", F.lit(False))
    report = (changed.filter(has).select(
        "poll_id", deleted.alias("is_deleted"),
        F.when(deleted, F.lit(None).cast("boolean")).otherwise(F.col("is_enabled")).alias("is_enabled"),
        F.when(deleted, F.lit(None).cast("timestamp")).otherwise(F.col("last_updated_utc")).alias("last_updated_utc")))
    gone = per_poll.filter("_confirmed").select("poll_id")
    new_polls = changed.filter(~deleted).select(*polls.columns)
    return (new_polls, answers.join(gone, "poll_id", "left_anti"), votes.join(gone, "poll_id", "left_anti"), report)


def check_user_map(user_map: DataFrame) -> None:
    """Refuse maps with chains (a→b and b→c), self-merges, or one old user mapped twice."""
    olds = user_map.select(F.col("old_user_id").alias("u"))
    news = user_map.select(F.col("new_user_id").alias("u"))
    if olds.join(news, "u", "left_semi").limit(1).count():
        raise ValueError("user map has chains or self-merges; resolve them to final users first")
    if user_map.groupBy("old_user_id").count().filter("count > 1").limit(1).count():
        raise ValueError("user map sends one old user to several new users")


def merge_conflicts(votes: DataFrame, user_map: DataFrame) -> DataFrame:
    """Votes of an old user on polls where its new user also voted, with both answers."""
    old = votes.join(user_map.withColumnRenamed("old_user_id", "user_id"), "user_id").select(
        "poll_id", F.col("user_id").alias("old_user_id"), "new_user_id", F.col("answer_id").alias("old_answer_id"))
    new = votes.select("poll_id", F.col("user_id").alias("new_user_id"), F.col("answer_id").alias("new_answer_id"))
    return old.join(new, ["poll_id", "new_user_id"]).select("poll_id", "old_user_id", "new_user_id", "old_answer_id",
                                                            "new_answer_id")


def merge_users(polls: DataFrame, answers: DataFrame, votes: DataFrame, user_map: DataFrame):
    """Merge old users into new ones. Returns (polls, answers, votes).

    A moved vote is dropped where the new user already voted on the poll; of
    several old users moving into one poll the smallest old id wins.  Moved
    authorship marks the poll for re-indexing.  Nothing bumps update times.
    """
    m = user_map.select(F.col("old_user_id").alias("user_id"), "new_user_id")
    moving = votes.join(m, "user_id")
    staying = votes.join(m.select("user_id"), "user_id", "left_anti")
    targets = votes.select("poll_id", F.col("user_id").alias("new_user_id"))
    free = moving.join(targets, ["poll_id", "new_user_id"], "left_anti")
    winners = (free.groupBy("poll_id", "new_user_id").agg(
        F.min_by(F.struct("answer_id", "created_utc", "last_updated_utc"), F.col("user_id")).alias("_v"))
        .select("poll_id", F.col("new_user_id").alias("user_id"), "_v.answer_id", "_v.created_utc",
                "_v.last_updated_utc"))
    new_votes = staying.select(*votes.columns).unionByName(winners.select(*votes.columns))
    authors = m.select(F.col("user_id").alias("author_user_id"), F.col("new_user_id").alias("_new"))
    pj = polls.join(authors, "author_user_id", "left")
    cols = [F.coalesce("_new", "author_user_id").alias("author_user_id") if c == "author_user_id"
            else F.when(F.col("_new").isNotNull(), F.lit(False)).otherwise(F.col("is_indexed")).alias("is_indexed")
            if c == "is_indexed" else F.col(c) for c in polls.columns]
    return pj.select(*cols), recount_answers(answers, new_votes), new_votes


def fresh_answer_id(edit_id: F.Column, position: F.Column) -> F.Column:
    """A stable lower-case 8-4-4-4-12 id for an answer created by element ``position`` of an edit."""
    h = F.sha2(F.concat_ws(":", F.lit("answer-create"), edit_id.cast("string"), position.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def apply_answer_edits(polls: DataFrame, answers: DataFrame, votes: DataFrame, edits: DataFrame, groups: DataFrame,
                       grants: DataFrame, hooks: AnswerHooks | None = None):
    """Make each poll's answers equal the desired set of its last fully valid answer edit.

    An answer list is the editor's whole desired set, so the last edit of a
    poll (by submitted_utc, then edit_id) that passes the answer rules --
    existing poll and group, editor is the author or a moderator, every
    element named and either 'NEW' or a stored id of the poll -- supersedes
    earlier ones.  Its diff creates answers ('NEW', zero votes, a stable new
    id), renames stored ones and deletes the stored answers it leaves out,
    with their votes.  Tallies are recounted; edited polls get
    last_updated_utc = the edit's submitted_utc.  ``hooks`` may change the names.

    Returns (polls, answers, votes, report (edit_id, poll_id, answer_id, op, name, votes_removed)).
    """
    submitted = edits.filter(F.col("poll_id").isNotNull() & F.col("answers").isNotNull())
    p = polls.select("poll_id", F.col("group_id").alias("_group"), F.col("author_user_id").alias("_author"))
    g = groups.select(F.col("group_id").alias("_group"), F.lit(True).alias("_group_ok"))
    mods = user_grants(grants, MODERATE).select(F.col("group_id").alias("_group"),
                                                 F.col("user_id").alias("actor_user_id"), F.lit(True).alias("_mod"))
    allowed = (submitted.join(p, "poll_id").join(g, "_group").join(mods, ["_group", "actor_user_id"], "left")
               .filter((F.col("actor_user_id") == F.col("_author")) | F.col("_mod").isNotNull())
               .select("edit_id", "poll_id", "submitted_utc"))
    diff = answer_changeset(submitted, answers)
    bad = (diff.filter((F.col("op") == "unknown")
                       | ((F.col("op") != "delete") & (F.col("name").isNull() | (F.col("name") == ""))))
           .select("edit_id"))
    chosen = (allowed.join(bad, "edit_id", "left_anti")
              .groupBy("poll_id").agg(F.max_by(F.struct("edit_id", "submitted_utc"),
                                               F.struct("submitted_utc", "edit_id")).alias("_e"))
              .select("poll_id", F.col("_e.edit_id").alias("edit_id"), F.col("_e.submitted_utc").alias("submitted_utc")))
    plan = (hooks or AnswerHooks()).renamed(diff.join(chosen.select("edit_id"), "edit_id", "left_semi"))
    creates = (plan.filter(F.col("op") == "create")
               .select("poll_id", fresh_answer_id(F.col("edit_id"), F.col("position")).alias("answer_id"), "name",
                       F.lit(0).cast("bigint").alias("vote_count")))
    # An id listed twice in one desired set is renamed once, to its last listed name.
    renames = (plan.filter(F.col("op") == "update").groupBy("answer_id")
               .agg(F.max_by("name", "position").alias("_new_name")))
    deletes = plan.filter(F.col("op") == "delete").select("poll_id", "answer_id")
    kept_votes = votes.join(deletes, ["poll_id", "answer_id"], "left_anti")
    removed = count_votes(votes.join(deletes, ["poll_id", "answer_id"], "left_semi"))
    kept_answers = (answers.join(deletes.select("answer_id"), "answer_id", "left_anti")
                    .join(renames, "answer_id", "left")
                    .withColumn("name", F.coalesce("_new_name", "name")).drop("_new_name"))
    new_answers = recount_answers(kept_answers.unionByName(creates.withColumn("vote_count", F.col("vote_count")
                                                                              .cast("int"))), kept_votes)
    touched = chosen.select("poll_id", "submitted_utc").withColumn("_hit", F.lit(True))
    cols = [F.when(F.col("_hit"), F.col("submitted_utc")).otherwise(F.col("last_updated_utc")).alias("last_updated_utc")
            if c == "last_updated_utc" else F.col(c) for c in polls.columns]
    new_polls = polls.join(touched, "poll_id", "left").select(*cols)
    report = (plan.withColumn("answer_id", F.when(F.col("op") == "create",
                                                  fresh_answer_id(F.col("edit_id"), F.col("position")))
                              .otherwise(F.col("answer_id")))
              .join(removed, ["poll_id", "answer_id"], "left")
              .select("edit_id", "poll_id", "answer_id", "op", "name",
                      F.when(F.col("op") == "delete", F.coalesce("vote_count", F.lit(0)))
                      .otherwise(F.lit(0)).cast("bigint").alias("votes_removed")))
    return new_polls, new_answers, kept_votes, report
