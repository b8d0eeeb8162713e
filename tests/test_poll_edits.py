"""Poll edits against a literal, one-at-a-time reading of the edit rules."""

import tempfile

import pytest

from table_checks import data_dir
from voxtally.sources.sinks import committed_tables_dir
from voxtally.plans import edits
from voxtally.sources.tables import Tables


def sequential(t):
    groups = {r.group_id for r in t.community_groups.collect()}
    system = {r.user_id: bool(r.is_system) for r in t.site_users.collect()}
    grants = t.permission_grants.collect()
    public = {g.group_id for g in grants if g.permission == "Group_ReadGroup" and g.user_id is None}
    readers = {(g.group_id, g.user_id) for g in grants if g.permission == "Group_ReadGroup" and g.user_id is not None}
    mods = {(g.group_id, g.user_id) for g in grants if g.permission == "Group_ModifyGroup" and g.user_id is not None}
    fields = ["name", "description", "group_id", "author_user_id", "hide_results", "voting_end_utc"]
    current = {p.poll_id: {f: getattr(p, f) for f in fields} for p in t.polls.collect()}
    out = {}
    for e in sorted(t.poll_edits.collect(), key=lambda e: (e.submitted_utc, e.edit_id)):
        if e.poll_id is not None:
            if e.poll_id not in current:
                out[e.edit_id] = ("poll_missing",)
                continue
            s = dict(current[e.poll_id])
            for f in fields:
                if getattr(e, f) is not None:
                    s[f] = getattr(e, f)
            if e.clear_voting_end:
                s["voting_end_utc"] = None
        else:
            s = {f: getattr(e, f) for f in fields}
            if s["description"] is None:
                s["description"] = ""
        if s["author_user_id"] is None or s["author_user_id"] <= 0:
            s["author_user_id"] = e.actor_user_id
        s["hide_results"] = bool(s["hide_results"]) and s["voting_end_utc"] is not None
        g, a = s["group_id"], e.actor_user_id
        if s["name"] is None or s["name"] == "":
            reason = "name_missing"
        elif g not in groups:
            reason = "group_missing"
        elif system.get(a, False) or not (g in public or (g, a) in readers):
            reason = "no_permission"
        elif s["author_user_id"] != a and (g, a) not in mods:
            reason = "not_author"
        else:
            reason = None
        if reason:
            out[e.edit_id] = (reason,)
            continue
        if e.poll_id is not None:
            current[e.poll_id] = s
        out[e.edit_id] = (None,) + tuple(s[f] for f in fields) + (e.submitted_utc,)
    return out, current


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_edits_match_sequential_rules(spark, dataset):
    d = data_dir(dataset)
    t = Tables(spark, d)
    want, final = sequential(t)
    got = {}
    out = tempfile.mkdtemp(prefix="run-edits-")
    for r in edits.apply_poll_edits(spark, d, out_dir=out).collect():
        if r.reject_reason:
            assert r.poll_id is None and r.name is None
            got[r.edit_id] = (r.reject_reason,)
        else:
            got[r.edit_id] = (None, r.name, r.description, r.group_id, r.author_user_id, r.hide_results,
                              r.voting_end_utc, r.last_updated_utc)
    assert got == want

    new_polls = {p.poll_id: p for p in spark.read.parquet(committed_tables_dir(spark, out) + "/polls.parquet").collect()}
    old_polls = {p.poll_id: p for p in t.polls.collect()}
    for pid, state in final.items():
        p = new_polls[pid]
        for f, v in state.items():
            assert getattr(p, f) == v, (pid, f)
        o = old_polls[pid]
        assert (p.created_utc, p.is_enabled, p.is_indexed) == (o.created_utc, o.is_enabled, o.is_indexed)
    creates = sum(1 for e in t.poll_edits.collect() if e.poll_id is None and want[e.edit_id][0] is None)
    assert len(new_polls) == len(old_polls) + creates


def test_alternating_edits_of_one_poll(spark):
    """A thousand made-up edits of one poll, every other one rejected for what the one before it did."""
    from pyspark.sql import functions as F

    from voxtally.operators.edits import edit_outcomes

    t = Tables(spark, data_dir("odd"))
    mods = t.permission_grants.filter("permission = 'Group_ModifyGroup' and user_id is not null").select("group_id", "user_id")
    public = t.permission_grants.filter("permission = 'Group_ReadGroup' and user_id is null").select("group_id")
    users = t.site_users.filter("not is_system").select("user_id")
    spot = (t.polls.join(public, "group_id", "left_semi").join(t.community_groups, "group_id", "left_semi")
            .join(mods.select("group_id", F.col("user_id").alias("m")).join(users.select(F.col("user_id").alias("m")), "m"), "group_id").first())
    outsider = 10 ** 9  # may read, moderates nothing
    # The outsider's edits pass only while they are the author, which the moderator makes them and takes back in turn.
    edits = spark.range(1000).select(
        F.col("id").alias("edit_id"), F.timestamp_seconds(F.col("id") + 1_780_000_000).alias("submitted_utc"),
        F.when(F.col("id") % 2 == 0, F.lit(spot.m)).otherwise(F.lit(outsider)).alias("actor_user_id"), F.lit(spot.poll_id).alias("poll_id"),
        F.lit("n").alias("name"), F.lit(None).cast("string").alias("description"), F.lit(None).cast("bigint").alias("group_id"),
        F.when(F.col("id") % 4 == 0, F.lit(outsider)).when(F.col("id") % 4 == 2, F.lit(spot.m)).alias("author_user_id"),
        F.lit(None).cast("boolean").alias("hide_results"), F.lit(None).cast("timestamp").alias("voting_end_utc"),
        F.lit(None).cast("boolean").alias("clear_voting_end"), F.lit(None).cast("array<struct<answer_id:string,name:string>>").alias("answers"))
    found = edit_outcomes(edits, t.polls, t.community_groups, t.site_users, t.permission_grants)
    assert {r.edit_id: r.reject_reason for r in found.collect()} == {i: "not_author" if i % 4 == 3 else None for i in range(1000)}
