"""Behaviour that is easy to get subtly wrong, pinned with tiny hand-made tables.

All rows here are made up for the tests.
"""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from voxtally.operators import changes, tally, votelog
from voxtally.operators.access import with_access
from voxtally.operators.polls import normalize_polls, poll_status

UTC = timezone.utc
END = datetime(2026, 5, 20, 18, 0, tzinfo=UTC)
POLLS = ("poll_id string, name string, description string, author_user_id long, group_id long, is_enabled boolean, "
         "is_indexed boolean, created_utc timestamp, last_updated_utc timestamp, hide_results boolean, "
         "voting_end_utc timestamp")
T0 = datetime(2026, 4, 1, tzinfo=UTC)


def polls_df(spark, rows):
    return spark.createDataFrame(rows, POLLS)


def test_masking_rules_at_and_around_the_end(spark):
    polls = polls_df(spark, [
        ("hidden", "n", None, 1, 1, True, False, T0, T0, True, END),
        ("unset", "n", None, 1, 1, True, False, T0, T0, None, END),      # hide flag never set: shows
        ("no_end", "n", None, 1, 1, True, False, T0, T0, True, None),    # hiding without an end: shows
    ])
    counts = spark.createDataFrame([("a1", "hidden", 5), ("a2", "unset", 3), ("a3", "no_end", 2)],
                                   "answer_id string, poll_id string, vote_count long")

    def shown(as_of, mode):
        return {r.answer_id: r.shown_count for r in tally.masked_counts(counts, polls, as_of, mode).collect()}

    before, at, after = datetime(2026, 5, 20, 17, 59, tzinfo=UTC), END, datetime(2026, 5, 20, 18, 1, tzinfo=UTC)
    assert shown(before, "web") == {"a1": 0, "a2": 3, "a3": 2}
    assert shown(at, "web") == {"a1": 5, "a2": 3, "a3": 2}          # equality shows counts
    assert shown(after, "web") == {"a1": 5, "a2": 3, "a3": 2}
    assert shown(before, "as_coded") == {"a1": 5, "a2": 3, "a3": 2}  # the reversed public rule
    assert shown(at, "as_coded") == {"a1": 5, "a2": 3, "a3": 2}
    assert shown(after, "as_coded") == {"a1": 0, "a2": 3, "a3": 2}
    st = {r.poll_id: (r.status, r.can_show_results, r.can_vote) for r in poll_status(polls, at).collect()}
    assert st == {"hidden": ("open_hidden", False, True), "unset": ("open", True, True),
                  "no_end": ("no_deadline", True, True)}


def test_share_is_floor_of_a_double_product(spark):
    polls = polls_df(spark, [("p", "n", None, 1, 1, True, False, T0, T0, False, None),
                             ("empty", "n", None, 1, 1, True, False, T0, T0, False, None)])
    counts = spark.createDataFrame([("a", "p", 29), ("b", "p", 71), ("c", "empty", 0)],
                                   "answer_id string, poll_id string, vote_count long")
    got = {r.answer_id: (r.percent, r.bar_width) for r in tally.answer_shares(counts, polls).collect()}
    # (29 / 100) * 100 is 28.999999999999996 in doubles: the bar shows 28, not 29.
    assert got == {"a": (28, 28), "b": (71, 71), "c": (0, 1)}


def test_votes_count_only_on_matching_poll_and_answer(spark):
    answers = spark.createDataFrame([("a1", "p1", "x", 9), ("a2", "p2", "y", 9)],
                                    "answer_id string, poll_id string, name string, vote_count int")
    votes = spark.createDataFrame([("p1", 1, "a1"), ("p1", 2, "a2"), ("p9", 3, "a1")],
                                  "poll_id string, user_id long, answer_id string")
    got = {r.answer_id: r.vote_count for r in tally.vote_counts(answers, votes).collect()}
    assert got == {"a1": 1, "a2": 0}
    drift = {r.answer_id: r.drift for r in tally.tally_drift(answers, votes).collect()}
    assert drift == {"a1": 8, "a2": 9}


def test_fold_rules(spark):
    t = [datetime(2026, 4, 2, h, tzinfo=UTC) for h in range(8)]
    actions = spark.createDataFrame([
        (1, t[1], "p", 7, "a", "vote"),     # same as the stored answer: noop, times kept
        (2, t[2], "p", 7, "b", "vote"),     # update
        (3, t[3], "p", 7, None, "delete"),  # delete
        (4, t[4], "p", 7, None, "delete"),  # nothing to delete: noop
        (6, t[5], "p", 7, "a", "vote"),     # after a delete: create, creation time restarts
        (5, t[5], "p", 8, "a", "vote"),     # new key: create
        (8, t[6], "q", 9, None, "delete"),  # delete of a stored vote
    ], "action_id long, action_utc timestamp, poll_id string, user_id long, answer_id string, action string")
    votes = spark.createDataFrame([("p", 7, "a", t[0], t[0]), ("q", 9, "z", t[0], t[0]), ("r", 1, "y", t[0], t[0])],
                                  "poll_id string, user_id long, answer_id string, created_utc timestamp, "
                                  "last_updated_utc timestamp")
    ch = votelog.vote_changes(actions, votes)
    ops = {r.action_id: (r.op, r.old_answer_id, r.new_answer_id) for r in ch.collect()}
    assert ops == {1: ("noop", "a", "a"), 2: ("update", "a", "b"), 3: ("delete", "b", None), 4: ("noop", None, None),
                   6: ("create", None, "a"), 5: ("create", None, "a"), 8: ("delete", "z", None)}
    new = {(r.poll_id, r.user_id): (r.answer_id, r.created_utc.replace(tzinfo=UTC), r.last_updated_utc.replace(tzinfo=UTC))
           for r in votelog.fold_votes(votes, ch).collect()}
    assert new == {("p", 7): ("a", t[5], t[5]), ("p", 8): ("a", t[5], t[5]), ("r", 1): ("y", t[0], t[0])}


def test_validation_order_and_deadline(spark):
    polls = polls_df(spark, [("p", "n", None, 1, 10, True, False, T0, T0, False, END),
                             ("lost", "n", None, 1, 99, True, False, T0, T0, False, None)])
    answers = spark.createDataFrame([("a", "p", "x", 0), ("b", "lost", "x", 0)],
                                    "answer_id string, poll_id string, name string, vote_count int")
    groups = spark.createDataFrame([(10, "g", None, "PublicOpen", T0)],
                                   "group_id long, name string, parent_group_id long, group_type string, created_utc timestamp")
    users = spark.createDataFrame([(1, "system", None, 10, True, None, T0), (5, "u", "U", 10, False, None, T0)],
                                  "user_id long, username string, display_name string, home_group_id long, "
                                  "is_system boolean, time_zone string, joined_utc timestamp")
    grants = spark.createDataFrame([(10, 1, None, "Group_ReadGroup", T0)],
                                   "group_id long, role_id long, user_id long, permission string, granted_utc timestamp")
    later = datetime(2026, 5, 21, tzinfo=UTC)
    actions = spark.createDataFrame([
        (1, END, END, "p", 5, "a", "vote"),          # at the end instant: still allowed
        (2, later, later, "p", 5, None, "delete"),   # withdrawing after the end is refused too
        (3, T0, T0, "p", 5, "b", "vote"),            # answer of another poll
        (4, T0, T0, "p", 5, None, "vote"),           # a vote without an answer
        (5, T0, T0, "p", 1, "a", "vote"),            # system account
        (6, T0, T0, "lost", 5, "b", "vote"),         # poll of a deleted group
        (7, T0, T0, "gone", 5, "a", "vote"),         # unknown poll
        (8, later, later, "gone", 5, None, "undo"),  # malformed wins over everything
    ], "action_id long, action_utc timestamp, received_utc timestamp, poll_id string, user_id long, "
       "answer_id string, action string")
    got = {r.action_id: r.reject_reason
           for r in votelog.validate_actions(actions, polls, answers, groups, users, grants).collect()}
    assert got == {1: None, 2: "voting_ended", 3: "answer_not_on_poll", 4: "malformed", 5: "no_permission",
                   6: "group_missing", 7: "poll_missing", 8: "malformed"}


def test_repeated_grants_do_not_repeat_rows(spark):
    grants = spark.createDataFrame([(1, 1, 5, "Group_ReadGroup", T0), (1, 2, 5, "Group_ReadGroup", T0),
                                    (1, 2, 5, "Group_ReadGroup", T0), (1, 3, 5, "Group_ModifyGroup", T0)],
                                   "group_id long, role_id long, user_id long, permission string, granted_utc timestamp")
    pairs = spark.createDataFrame([(5, "p", 1), (6, "q", 1)], "user_id long, poll_id string, group_id long")
    rows = with_access(pairs, grants).collect()
    assert sorted((r.user_id, r.can_read, r.can_moderate) for r in rows) == [(5, True, True), (6, False, False)]


def test_merge_keeps_new_users_vote_and_smallest_old(spark):
    polls = polls_df(spark, [("p", "n", None, 3, 1, True, True, T0, T0, False, None),
                             ("q", "n", None, 9, 1, True, True, T0, T0, False, None)])
    answers = spark.createDataFrame([("a", "p", "x", 0), ("b", "p", "y", 0), ("c", "q", "z", 0)],
                                    "answer_id string, poll_id string, name string, vote_count int")
    votes = spark.createDataFrame([("p", 3, "a", T0, T0), ("p", 4, "b", T0, T0), ("p", 10, "b", T0, T0),
                                   ("q", 3, "c", T0, T0), ("q", 4, "c", T0, T0)],
                                  "poll_id string, user_id long, answer_id string, created_utc timestamp, "
                                  "last_updated_utc timestamp")
    user_map = spark.createDataFrame([(3, 10), (4, 10)], "old_user_id long, new_user_id long")
    new_polls, new_answers, new_votes = changes.merge_users(polls, answers, votes, user_map)
    got = sorted((r.poll_id, r.user_id, r.answer_id) for r in new_votes.collect())
    # On p the new user already voted: both old votes go.  On q the smaller old id (3) wins.
    assert got == [("p", 10, "b"), ("q", 10, "c")]
    authors = {r.poll_id: (r.author_user_id, r.is_indexed) for r in new_polls.collect()}
    assert authors == {"p": (10, False), "q": (9, True)}
    assert {r.answer_id: r.vote_count for r in new_answers.collect()} == {"a": 0, "b": 1, "c": 1}
    conflicts = changes.merge_conflicts(votes, user_map).collect()
    assert sorted((r.poll_id, r.old_user_id) for r in conflicts) == [("p", 3), ("p", 4)]


def test_group_delete_removes_every_orphan(spark):
    polls = polls_df(spark, [("p", "n", None, 1, 1, True, True, T0, T0, False, None),
                             ("q", "n", None, 1, 2, True, True, T0, T0, False, None)])
    answers = spark.createDataFrame([("a", "p", "x", 0), ("b", "q", "y", 0), ("c", "old", "z", 0)],
                                    "answer_id string, poll_id string, name string, vote_count int")
    votes = spark.createDataFrame([("p", 1, "a", T0, T0), ("old", 2, "c", T0, T0)],
                                  "poll_id string, user_id long, answer_id string, created_utc timestamp, "
                                  "last_updated_utc timestamp")
    ids = spark.createDataFrame([(1,)], "group_id long")
    p, a, v, report = changes.delete_groups(polls, answers, votes, ids)
    assert [r.poll_id for r in p.collect()] == ["q"]
    assert [r.answer_id for r in a.collect()] == ["b"]
    assert v.count() == 0
    kinds = sorted((r.kind, r.poll_id) for r in report.collect())
    assert kinds == [("answer", "old"), ("answer", "p"), ("poll", "p"), ("vote", "old"), ("vote", "p")]


def test_normalize_keeps_text_and_fixes_flags(spark):
    polls = polls_df(spark, [("p", "  Pad\t", None, 1, 1, True, False, T0, T0, True, None),
                             ("q", "x", "d", 1, 1, True, False, T0, T0, None, END)])
    got = {r.poll_id: (r.name, r.description, r.hide_results) for r in normalize_polls(polls).collect()}
    assert got == {"p": ("  Pad\t", "", False), "q": ("x", "d", False)}
    assert normalize_polls(polls).filter(F.col("voting_end_utc").isNull()).count() == 1


def test_answer_listed_twice_is_renamed_once(spark):
    polls = polls_df(spark, [("p", "n", None, 5, 1, True, True, T0, T0, False, None)])
    answers = spark.createDataFrame([("a", "p", "x", 0), ("b", "p", "y", 0)],
                                    "answer_id string, poll_id string, name string, vote_count int")
    votes = spark.createDataFrame([("p", 1, "b", T0, T0)], "poll_id string, user_id long, answer_id string, "
                                                           "created_utc timestamp, last_updated_utc timestamp")
    groups = spark.createDataFrame([(1, "g", None, "PublicOpen", T0)],
                                   "group_id long, name string, parent_group_id long, group_type string, created_utc timestamp")
    grants = spark.createDataFrame([], "group_id long, role_id long, user_id long, permission string, granted_utc timestamp")
    later = datetime(2026, 4, 5, tzinfo=UTC)
    edits = spark.createDataFrame(
        [(1, later, 5, "p", None, None, None, None, None, None, None,
          [("a", "first"), ("a", "second"), ("NEW", "z")])],
        "edit_id long, submitted_utc timestamp, actor_user_id long, poll_id string, name string, description string, "
        "group_id long, author_user_id long, hide_results boolean, voting_end_utc timestamp, clear_voting_end boolean, "
        "answers array<struct<answer_id:string,name:string>>")
    p, a, v, report = changes.apply_answer_edits(polls, answers, votes, edits, groups, grants)
    names = sorted(r.name for r in a.collect())
    assert names == ["second", "z"]          # 'b' left out: deleted with its vote
    assert v.count() == 0
    assert p.first().last_updated_utc.replace(tzinfo=UTC) == later
    assert {r.op for r in report.collect()} == {"update", "create", "delete"}
