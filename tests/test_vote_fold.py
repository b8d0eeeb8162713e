"""The vote-log fold against a literal, sequential reading of its rules."""

from collections import defaultdict

import pytest

from table_checks import data_dir
from voxtally.sources.sinks import committed_tables_dir
from voxtally.operators import votelog as votelog_ops
from voxtally.plans import votelog
from voxtally.sources.tables import Tables


def brute_force(accepted, start):
    """Walk each (poll, user) key's actions in (action_utc, action_id) order, one at a time."""
    by_key = defaultdict(list)
    for r in accepted:
        by_key[(r["poll_id"], r["user_id"])].append(r)
    changes, new_votes = {}, dict(start)
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r["action_utc"], r["action_id"]))
        cur = start.get(key, (None,))[0]
        created = start.get(key, (None, None))[1]
        last_op = None
        for r in rows:
            if r["action"] == "vote":
                op = "create" if cur is None else ("noop" if cur == r["answer_id"] else "update")
                new = r["answer_id"]
            else:
                op = "delete" if cur is not None else "noop"
                new = None
            changes[r["action_id"]] = (op, cur, new)
            if op != "noop":
                last_op = (op, new, r["action_utc"])
                if op == "create":
                    created = r["action_utc"]
            cur = new
        if last_op is None:
            continue
        if last_op[0] == "delete":
            new_votes.pop(key, None)
        else:
            new_votes[key] = (last_op[1], created, last_op[2])
    return changes, new_votes


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_fold_matches_sequential_rules(spark, dataset):
    d = data_dir(dataset)
    ingested = votelog.ingest_vote_actions(spark, d)
    accepted = [r.asDict() for r in ingested.filter("reject_reason is null").collect()]
    votes = Tables(spark, d).poll_votes.collect()
    start = {(v.poll_id, v.user_id): (v.answer_id, v.created_utc, v.last_updated_utc) for v in votes}
    want_changes, want_votes = brute_force(accepted, start)

    got = {r.action_id: (r.op, r.old_answer_id, r.new_answer_id) for r in votelog.vote_changes(spark, d).collect()}
    assert got == want_changes

    got_votes = {(r.poll_id, r.user_id): (r.answer_id, r.created_utc, r.last_updated_utc)
                 for r in votelog.apply_vote_log(spark, d).collect()}
    assert got_votes == want_votes


def test_creates_minus_deletes_law(spark):
    d = data_dir("sf0.01")
    ch = votelog.vote_changes(spark, d)
    votes = Tables(spark, d).poll_votes.selectExpr("poll_id", "user_id", "1 as existed")
    per_key = ch.groupBy("poll_id", "user_id").agg(
        {"op": "count"}).drop("count(op)").join(
        ch.selectExpr("poll_id", "user_id", "case op when 'create' then 1 when 'delete' then -1 else 0 end as d")
        .groupBy("poll_id", "user_id").sum("d"), ["poll_id", "user_id"])
    bad = (per_key.join(votes, ["poll_id", "user_id"], "left")
           .selectExpr("`sum(d)` + coalesce(existed, 0) as after").filter("after not in (0, 1)").count())
    assert bad == 0


def test_applying_the_log_twice_changes_nothing(spark):
    import os
    import shutil
    import tempfile

    d = data_dir("odd")
    first = tempfile.mkdtemp(prefix="run-apply1-")
    votelog.apply_vote_log(spark, d, out_dir=first)
    # The next input folder: the new votes, answers and polls, with every other table as it was.
    again = tempfile.mkdtemp(prefix="run-apply-in-")
    for f in os.listdir(d):
        if f.endswith(".parquet") and f not in ("poll_votes.parquet", "poll_answers.parquet", "polls.parquet"):
            shutil.copy(os.path.join(d, f), again)
    for name in ("poll_votes", "poll_answers", "polls"):
        shutil.copytree(os.path.join(committed_tables_dir(spark, first), f"{name}.parquet"), os.path.join(again, f"{name}.parquet"))
    second = tempfile.mkdtemp(prefix="run-apply2-")
    votelog.apply_vote_log(spark, again, out_dir=second)
    for name in ("poll_votes", "poll_answers", "polls"):
        a = spark.read.parquet(os.path.join(committed_tables_dir(spark, first), f"{name}.parquet"))
        b = spark.read.parquet(os.path.join(committed_tables_dir(spark, second), f"{name}.parquet"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_fold_with_one_poll_holding_a_third_of_the_log(spark):
    from pyspark.sql import functions as F

    d = data_dir("odd")
    t = Tables(spark, d)
    # Made-up skew: every third action is re-pointed at one poll and one of its answers.
    public = t.permission_grants.filter("permission = 'Group_ReadGroup' and user_id is null").select("group_id")
    open_polls = (t.polls.filter("voting_end_utc is null").join(public, "group_id", "left_semi")
                  .join(t.community_groups.select("group_id"), "group_id", "left_semi").select("poll_id"))
    hot = t.poll_answers.join(open_polls, "poll_id").orderBy("poll_id", "answer_id").first()
    pick = F.col("action_id") % 3 == 0
    actions = (votelog_ops.distinct_actions(t.vote_actions)
               .withColumn("poll_id", F.when(pick, F.lit(hot.poll_id)).otherwise(F.col("poll_id")))
               .withColumn("answer_id", F.when(pick & (F.col("action") == "vote"), F.lit(hot.answer_id))
                           .otherwise(F.col("answer_id"))))
    validated = votelog_ops.validate_actions(actions, t.polls, t.poll_answers, t.community_groups, t.site_users,
                                             t.permission_grants)
    accepted = validated.filter("reject_reason is null")
    got = {r.action_id: (r.op, r.old_answer_id, r.new_answer_id)
           for r in votelog_ops.vote_changes(accepted, t.poll_votes).collect()}
    start = {(v.poll_id, v.user_id): (v.answer_id, v.created_utc, v.last_updated_utc) for v in t.poll_votes.collect()}
    want, _ = brute_force([r.asDict() for r in accepted.collect()], start)
    assert got == want
    on_hot = accepted.filter(F.col("poll_id") == hot.poll_id).count()
    assert on_hot > len(got) / 10, (on_hot, hot.poll_id)
