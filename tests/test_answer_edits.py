"""Applying answer edits against a literal reading of the desired-set rule."""

import tempfile

import pytest

from table_checks import data_dir
from voxtally.sources.sinks import committed_tables_dir
from voxtally.plans import changes
from voxtally.sources.tables import Tables


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_answer_edits_make_answers_equal_last_valid_set(spark, dataset):
    d = data_dir(dataset)
    t = Tables(spark, d)
    polls = {p.poll_id: p for p in t.polls.collect()}
    groups = {g.group_id for g in t.community_groups.collect()}
    mods = {(g.group_id, g.user_id) for g in t.permission_grants.collect() if g.permission == "Group_ModifyGroup"}
    stored = {}
    for a in t.poll_answers.collect():
        stored.setdefault(a.poll_id, {})[a.answer_id] = a.name
    chosen = {}
    for e in sorted(t.poll_edits.collect(), key=lambda e: (e.submitted_utc, e.edit_id)):
        if e.poll_id is None or e.answers is None or e.poll_id not in polls:
            continue
        p = polls[e.poll_id]
        if p.group_id not in groups or (e.actor_user_id != p.author_user_id and (p.group_id, e.actor_user_id) not in mods):
            continue
        ids = stored.get(e.poll_id, {})
        if any(not x.name or (x.answer_id != "NEW" and x.answer_id not in ids) for x in e.answers):
            continue
        chosen[e.poll_id] = e
    out = tempfile.mkdtemp(prefix="run-answers-")
    report = changes.apply_answer_edits(spark, d, out_dir=out)
    new = {}
    for a in spark.read.parquet(committed_tables_dir(spark, out) + "/poll_answers.parquet").collect():
        new.setdefault(a.poll_id, {})[a.answer_id] = a.name
    for pid, e in chosen.items():
        want = sorted(x.name for x in e.answers)
        assert sorted(new.get(pid, {}).values()) == want, pid
        kept = {x.answer_id for x in e.answers if x.answer_id != "NEW"}
        assert kept <= set(new.get(pid, {}))
    for pid, answers in stored.items():
        if pid not in chosen:
            assert new.get(pid) == answers, pid
    votes = spark.read.parquet(committed_tables_dir(spark, out) + "/poll_votes.parquet")
    gone = report.filter("op = 'delete'").select("poll_id", "answer_id")
    assert votes.join(gone, ["poll_id", "answer_id"], "left_semi").count() == 0
    removed = report.groupBy().sum("votes_removed").first()[0] or 0
    assert t.poll_votes.count() - votes.count() == removed
