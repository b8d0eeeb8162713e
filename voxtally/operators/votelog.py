"""The vote log: validation, the effective change feed, and the fold into current votes.

A vote action is a request: cast or change a vote (``vote``) or withdraw it
(``delete``).  Validation runs first, in the service's order; rejected
actions never enter a user's sequence.  The effective change of an accepted
action depends only on the user's current answer for that poll, and the
answer *after* any action is known from the action alone (the voted answer,
or none after a delete).  So the answer *before* an action is simply the
``lag`` of that value over the key's actions ordered by (action_utc,
action_id), seeded on the first row with the answer of the current-votes
table.  One window partitioned by (poll_id, user_id) computes the whole feed;
because the key includes the user, a viral poll spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.times import utc_date, utc_wall
from voxtally.operators.access import READ, public_groups, user_grants, with_system_flag
from voxtally.session import bounded_broadcast

CHANGE_COLUMNS = ["action_id", "poll_id", "user_id", "action_utc", "op", "old_answer_id", "new_answer_id"]
# Groups and system accounts are bounded dimensions of the site; above this many rows the join is left to the planner.
GROUP_BROADCAST_ROWS = 100_000


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per action_id.

    Of retried deliveries the first to arrive counts, also if a later one
    differs from it.
    """
    others = [c for c in actions.columns if c not in ("action_id", "received_utc")]
    first = F.min(F.struct("received_utc", *others)).alias("first")
    return actions.groupBy("action_id").agg(first).select("action_id", "first.*").select(*actions.columns)


def validate_actions(actions: DataFrame, polls: DataFrame, answers: DataFrame, groups: DataFrame,
                     users: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when accepted) and the poll's ``group_id`` to each action.

    Rules, first failing wins: malformed, poll_missing, voting_ended (end
    strictly before the action; equal is allowed), answer_not_on_poll (votes
    only), group_missing, no_permission (system account, or no read grant for
    the user or for everyone).  The enabled flag plays no part.

    All that a poll decides, its answers and its group included, is put on
    the poll first, so the log is joined by poll only once.
    """
    p = polls.select("poll_id", F.col("voting_end_utc").alias("_end"), F.col("group_id"),
                     F.lit(True).alias("_poll"))
    a = answers.groupBy("poll_id").agg(F.collect_set("answer_id").alias("_answers"))
    g = bounded_broadcast(groups.select(F.col("group_id").alias("_g"), F.lit(True).alias("_group")),
                          GROUP_BROADCAST_ROWS)
    pub = public_groups(grants).select(F.col("group_id").alias("_pg"), F.lit(True).alias("_public"))
    facts = (p.join(a, "poll_id", "left").join(g, F.col("group_id") == F.col("_g"), "left")
             .join(pub, F.col("group_id") == F.col("_pg"), "left"))
    j = (actions.join(facts, "poll_id", "left")
         .withColumn("_answer", F.array_contains("_answers", F.col("answer_id"))).drop("_answers"))
    return with_reject_reason(j, actions.columns, users, grants)


def with_reject_reason(j: DataFrame, columns: list[str], users: DataFrame, grants: DataFrame) -> DataFrame:
    """``columns``, ``group_id`` and ``reject_reason`` of actions that carry what their poll decides.

    That is ``_poll`` (null if missing), its ``_end``, whether it has the
    ``_answer``, its ``group_id``, and whether that ``_group`` exists and is
    ``_public``.
    """
    readers = user_grants(grants, READ).select(F.col("group_id").alias("_rg"), F.col("user_id").alias("_ru"),
                                               F.lit(True).alias("_reader"))
    j = j.join(readers, (F.col("group_id") == F.col("_rg")) & (F.col("user_id") == F.col("_ru")), "left")
    j = with_system_flag(j, bounded_broadcast(users.filter("is_system"), GROUP_BROADCAST_ROWS))
    is_vote = F.col("action") == "vote"
    malformed = ~F.coalesce(F.col("action").isin("vote", "delete"), F.lit(False)) | (is_vote & F.col("answer_id").isNull())
    can_read = F.coalesce("_public", F.lit(False)) | F.coalesce("_reader", F.lit(False))
    reason = (F.when(malformed, F.lit("malformed"))
              .when(F.col("_poll").isNull(), F.lit("poll_missing"))
              .when(F.col("_end").isNotNull() & (F.col("_end") < F.col("action_utc")), F.lit("voting_ended"))
              .when(is_vote & ~F.coalesce("_answer", F.lit(False)), F.lit("answer_not_on_poll"))
              .when(F.col("_group").isNull(), F.lit("group_missing"))
              .when(F.col("is_system") | ~can_read, F.lit("no_permission")))
    return j.select(*columns, F.col("group_id"), reason.alias("reject_reason"))


def effect(action: Column, answer: Column, old: Column) -> Column:
    """What an accepted action does to a user's vote on the ``old`` answer (null: none): 'create', 'update', 'delete' or 'noop'."""
    is_vote = action == "vote"
    return (F.when(is_vote & old.isNull(), F.lit("create"))
            .when(is_vote & (old == answer), F.lit("noop"))
            .when(is_vote, F.lit("update"))
            .when(old.isNotNull(), F.lit("delete"))
            .otherwise(F.lit("noop")))


def vote_changes(accepted: DataFrame, votes: DataFrame, dropped: DataFrame | None = None) -> DataFrame:
    """The effective change feed of accepted actions.

    ``dropped`` (answer_id, dropped_utc) names answers that were removed
    meanwhile; a vote on one ends with it, so the user's next vote creates one.

    Columns: action_id, poll_id, user_id, action_utc, op ('create', 'update',
    'delete', 'noop'), old_answer_id, new_answer_id, plus any ``group_id``
    carried by the input.
    """
    never = F.lit(None).cast("timestamp")
    if dropped is None:
        accepted, votes = accepted.withColumn("_until", never), votes.withColumn("_until", never)
    else:
        until = dropped.select("answer_id", F.col("dropped_utc").alias("_until"))
        accepted, votes = accepted.join(until, "answer_id", "left"), votes.join(until, "answer_id", "left")
    start = votes.select("poll_id", "user_id", F.struct("answer_id", F.col("_until").alias("until")).alias("_start"))
    w = Window.partitionBy("poll_id", "user_id").orderBy("action_utc", "action_id")
    is_vote = F.col("action") == "vote"
    after = F.when(is_vote, F.struct("answer_id", F.col("_until").alias("until")))
    before = F.when(F.row_number().over(w) == 1, F.col("_start")).otherwise(F.lag(after).over(w))
    rows = (accepted.join(start, ["poll_id", "user_id"], "left")
            .withColumn("_before", before)
            .withColumn("old_answer_id", F.when(F.coalesce(F.col("_before.until") > F.col("action_utc"), F.lit(True)), F.col("_before.answer_id")))
            .withColumn("new_answer_id", F.when(is_vote, F.col("answer_id"))))
    extra = [c for c in ("group_id",) if c in accepted.columns]
    op = effect(F.col("action"), F.col("answer_id"), F.col("old_answer_id"))
    return rows.select("action_id", "poll_id", "user_id", "action_utc", op.alias("op"), "old_answer_id",
                       "new_answer_id", *extra)


def last_effective(changes: DataFrame) -> DataFrame:
    """Per touched key: last non-noop op, its answer and time, and the time of the last create."""
    eff = changes.filter(F.col("op") != "noop")
    order = F.struct("action_utc", "action_id")
    return eff.groupBy("poll_id", "user_id").agg(
        F.max_by(F.struct("op", "new_answer_id", "action_utc"), order).alias("_last"),
        F.max(F.when(F.col("op") == "create", F.col("action_utc"))).alias("_last_create"))


def fold_votes(votes: DataFrame, changes: DataFrame) -> DataFrame:
    """The new current-votes table after the change feed.

    Untouched keys keep their row (orphans included).  A touched key exists
    iff its last effective op is not a delete; it takes the last answer, the
    time of the last effective op as last update, and the time of its last
    create as creation (the stored creation when it never was re-created).
    """
    last = last_effective(changes)
    j = votes.join(last, ["poll_id", "user_id"], "full")
    touched = F.col("_last").isNotNull()
    return (j.filter(~touched | (F.col("_last.op") != "delete"))
            .select("poll_id", "user_id",
                    F.when(touched, F.col("_last.new_answer_id")).otherwise(F.col("answer_id")).alias("answer_id"),
                    F.when(touched, F.coalesce("_last_create", "created_utc")).otherwise(F.col("created_utc"))
                    .alias("created_utc"),
                    F.when(touched, F.col("_last.action_utc")).otherwise(F.col("last_updated_utc"))
                    .alias("last_updated_utc")))


def bump_polls(polls: DataFrame, touched: DataFrame) -> DataFrame:
    """Polls with ``last_updated_utc`` raised to the latest touch time of ``touched`` (poll_id, touched_utc)."""
    t = touched.groupBy("poll_id").agg(F.max("touched_utc").alias("_t"))
    cols = [F.greatest("last_updated_utc", "_t").alias("last_updated_utc") if c == "last_updated_utc" else F.col(c)
            for c in polls.columns]
    return polls.join(t, "poll_id", "left").select(*cols)


def effective_touches(changes: DataFrame) -> DataFrame:
    """(poll_id, touched_utc) of every non-noop change."""
    return changes.filter(F.col("op") != "noop").select("poll_id", F.col("action_utc").alias("touched_utc"))


def unscored_polls(changes: DataFrame) -> DataFrame:
    """Polls to rescore: (poll_id, changes, last_change_utc) over non-noop changes."""
    return (changes.filter(F.col("op") != "noop").groupBy("poll_id")
            .agg(F.count(F.lit(1)).alias("changes"), F.max("action_utc").alias("last_change_utc")))


def story_updates(polls: DataFrame, changes: DataFrame) -> DataFrame:
    """Per enabled poll: last_update_utc = latest of creation and vote creates; new_votes = creates."""
    creates = (changes.filter(F.col("op") == "create").groupBy("poll_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.max("action_utc").alias("_last")))
    return (polls.filter(F.col("is_enabled")).select("poll_id", "created_utc")
            .join(creates, "poll_id", "left")
            .select("poll_id", F.greatest("created_utc", "_last").alias("last_update_utc"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("new_votes")))


def stories_with_actors(stories: DataFrame, polls: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """``stories`` (poll_id, author_user_id and created_utc as the poll was added) with their ``actors`` and first adder.

    ``polls`` gives the name and group of today.  Stories whose adder or group
    doesn't exist are left out.
    """
    added = F.struct(F.col("author_user_id").alias("user_id"), F.lit("Add").alias("verb"), F.col("created_utc").alias("date"))
    first = F.get(F.filter("actors", lambda a: a["verb"] == "Add"), F.lit(0))["user_id"]
    names = users.select(F.col("user_id").alias("primary_user_id"), F.coalesce("display_name", "username").alias("primary_user_name"))
    return (stories.withColumn("actors", F.array(added)).withColumn("primary_user_id", first)
            .join(polls.select("poll_id", "name", "group_id"), "poll_id").join(names, "primary_user_id")
            .join(groups.select("group_id"), "group_id", "left_semi"))


def daily_activity(validated: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (group_id, UTC day): creates, updates, deletes, noops and rejected actions.

    ``validated`` carries the poll's group_id and reject_reason of every
    distinct action; ``changes`` carries group_id through the fold.  The two
    are unioned and counted in one aggregate instead of being joined on
    action_id.
    """
    rejected = (validated.filter(F.col("reject_reason").isNotNull())
                .select("group_id", "action_utc", F.lit("rejected").alias("kind")))
    accepted = changes.select("group_id", "action_utc", F.col("op").alias("kind"))
    rows = rejected.unionByName(accepted).withColumn("day", utc_date("action_utc"))
    counts = [F.count(F.when(F.col("kind") == k, 1)).cast("bigint").alias(name)
              for k, name in [("create", "creates"), ("update", "updates"), ("delete", "deletes"),
                              ("noop", "noops"), ("rejected", "rejected")]]
    return rows.groupBy("group_id", "day").agg(*counts)


def hourly_velocity(changes: DataFrame) -> DataFrame:
    """Per poll and UTC hour of action: effective creates, updates and deletes (noops excluded)."""
    hour = F.date_trunc("hour", utc_wall("action_utc")).alias("hour_utc")
    counts = [F.count(F.when(F.col("op") == k, 1)).cast("bigint").alias(name)
              for k, name in [("create", "creates"), ("update", "updates"), ("delete", "deletes")]]
    return changes.filter(F.col("op") != "noop").groupBy("poll_id", hour).agg(*counts)


def late_arrivals(actions: DataFrame) -> DataFrame:
    """Per client and UTC arrival day: actions, how many arrived after a later action of their (poll, user), and the
    largest arrival delay in seconds.

    An action is late when some action of the same key that comes after it in
    action order (action_utc, action_id) was received before it: the minimum
    arrival time over the following rows of the key's window tells.
    """
    later = (Window.partitionBy("poll_id", "user_id").orderBy("action_utc", "action_id")
             .rowsBetween(1, Window.unboundedFollowing))
    flagged = actions.withColumn("_late", F.coalesce(F.min("received_utc").over(later) < F.col("received_utc"),
                                                      F.lit(False)))
    delay = (F.unix_micros("received_utc") - F.unix_micros("action_utc")).cast("double") / F.lit(1_000_000.0)
    return (flagged.groupBy("client", utc_date("received_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("actions"), F.count(F.when(F.col("_late"), 1)).alias("late_actions"),
                 F.max(delay).alias("max_delay_seconds")))


def tally_history(changes: DataFrame, counts: DataFrame) -> DataFrame:
    """Per answer and UTC day with changes: votes gained and lost, and the count at the end of the day.

    ``counts`` has each answer's count before the first change.
    """
    gain = F.when(F.col("op").isin("create", "update"), F.struct(F.col("new_answer_id").alias("answer_id"), F.lit(1).alias("gained"), F.lit(0).alias("lost")))
    loss = F.when(F.col("op").isin("update", "delete"), F.struct(F.col("old_answer_id").alias("answer_id"), F.lit(0).alias("gained"), F.lit(1).alias("lost")))
    days = (changes.filter("op != 'noop'").select("poll_id", utc_date("action_utc").alias("day"), F.explode(F.array(gain, loss)).alias("c"))
            .filter("c is not null").groupBy("poll_id", "c.answer_id", "day")
            .agg(F.sum("c.gained").alias("gained"), F.sum("c.lost").alias("lost")))
    so_far = Window.partitionBy("poll_id", "answer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(counts, ["poll_id", "answer_id"])
            .withColumn("closing_count", F.col("vote_count") + F.sum(F.col("gained") - F.col("lost")).over(so_far))
            .select("answer_id", "day", "poll_id", "gained", "lost", "closing_count"))
