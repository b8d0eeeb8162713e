"""Edits and votes replayed together, against a literal reading of the rules that takes one event at a time."""

import tempfile

import pytest

from table_checks import data_dir
from voxtally.operators.votelog import distinct_actions
from voxtally.plans.replay import replay_edits_and_votes
from voxtally.sources.sinks import committed_tables_dir
from voxtally.sources.tables import Tables

FIELDS = ["name", "description", "group_id", "author_user_id", "hide_results", "voting_end_utc"]


class Site:
    """The tables as dictionaries, changed by one event after the other."""

    def __init__(self, t):
        self.groups = {r.group_id for r in t.community_groups.collect()}
        self.system = {r.user_id for r in t.site_users.collect() if r.is_system}
        grants = [(g.permission, g.group_id, g.user_id) for g in t.permission_grants.collect()]
        self.read = {g[1:] for g in grants if g[0] == "Group_ReadGroup"}
        self.moderate = {g[1:] for g in grants if g[0] == "Group_ModifyGroup" and g[2] is not None}
        self.polls = {p.poll_id: {f: p[f] for f in FIELDS} | {"touched": p.last_updated_utc} for p in t.polls.collect()}
        self.answers = {a.answer_id: [a.poll_id, a.name] for a in t.poll_answers.collect()}
        self.votes = {(v.poll_id, v.user_id): [v.answer_id, v.created_utc, v.last_updated_utc] for v in t.poll_votes.collect()}
        self.rejected_edits, self.rejected_actions = {}, {}

    def reads(self, group, user):
        return user not in self.system and ((group, None) in self.read or (group, user) in self.read)

    def edit(self, e):
        poll_id = e.poll_id or f"made by {e.edit_id}"
        old = {f: None for f in FIELDS} | {"description": ""} if e.poll_id is None else self.polls.get(poll_id)
        if old is None:
            return "poll_missing"
        s = {f: old[f] if e[f] is None else e[f] for f in FIELDS}
        if e.clear_voting_end and e.poll_id is not None:
            s["voting_end_utc"] = None
        if (s["author_user_id"] or 0) <= 0:
            s["author_user_id"] = e.actor_user_id
        s["hide_results"] = bool(s["hide_results"]) and s["voting_end_utc"] is not None
        moderator = (s["group_id"], e.actor_user_id) in self.moderate
        if not s["name"]:
            return "name_missing"
        if s["group_id"] not in self.groups:
            return "group_missing"
        if not self.reads(s["group_id"], e.actor_user_id):
            return "no_permission"
        if s["author_user_id"] != e.actor_user_id and not moderator:
            return "not_author"
        self.polls[poll_id] = s | {"touched": e.submitted_utc}
        own = {a for a, (p, _) in self.answers.items() if p == poll_id}
        if e.answers is None or any(not a.name or a.answer_id != "NEW" and a.answer_id not in own for a in e.answers):
            return None
        for a in own - {a.answer_id for a in e.answers}:
            del self.answers[a]
            self.votes = {k: v for k, v in self.votes.items() if v[0] != a}
        for i, a in enumerate(e.answers):
            self.answers[a.answer_id if a.answer_id != "NEW" else f"made by {e.edit_id}, {i}"] = [poll_id, a.name]

    def act(self, a):
        poll, key = self.polls.get(a.poll_id), (a.poll_id, a.user_id)
        if a.action not in ("vote", "delete") or a.action == "vote" and a.answer_id is None:
            return "malformed"
        if poll is None:
            return "poll_missing"
        if poll["voting_end_utc"] is not None and poll["voting_end_utc"] < a.action_utc:
            return "voting_ended"
        if a.action == "vote" and self.answers.get(a.answer_id, [None])[0] != a.poll_id:
            return "answer_not_on_poll"
        if poll["group_id"] not in self.groups:
            return "group_missing"
        if not self.reads(poll["group_id"], a.user_id):
            return "no_permission"
        old = self.votes.get(key)
        if a.action == "delete":
            if old is None:
                return None
            del self.votes[key]
        elif old is None:
            self.votes[key] = [a.answer_id, a.action_utc, a.action_utc]
        elif old[0] == a.answer_id:
            return None
        else:
            self.votes[key] = [a.answer_id, old[1], a.action_utc]
        poll["touched"] = max(poll["touched"], a.action_utc)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_replay_equals_one_event_at_a_time(spark, dataset):
    t = Tables(spark, data_dir(dataset))
    site = Site(t)
    events = [(e.submitted_utc, 0, e.edit_id, e) for e in t.poll_edits.collect()]
    events += [(a.action_utc, 1, a.action_id, a) for a in distinct_actions(t.vote_actions).collect()]
    for _, kind, number, event in sorted(events, key=lambda e: e[:3]):
        reason = site.act(event) if kind else site.edit(event)
        if reason:
            (site.rejected_actions if kind else site.rejected_edits)[number] = reason

    out = tempfile.mkdtemp(prefix="run-replay-")
    rows = replay_edits_and_votes(spark, data_dir(dataset), out).collect()
    assert {(r.poll_id, r.user_id): [r.answer_id, r.created_utc, r.last_updated_utc] for r in rows} == site.votes
    assert len(rows) == len(site.votes)
    read = lambda name: spark.read.parquet(f"{committed_tables_dir(spark, out)}/{name}.parquet").collect()
    assert {r.edit_id: r.reject_reason for r in read("poll_edit_rejections")} == site.rejected_edits
    assert {r.action_id: r.reject_reason for r in read("vote_action_rejections")} == site.rejected_actions

    polls = {p.poll_id: p for p in read("polls")}
    assert len(polls) == len(site.polls)
    for poll_id, state in site.polls.items():
        if not poll_id.startswith("made by"):
            assert {f: polls[poll_id][f] for f in FIELDS} | {"touched": polls[poll_id].last_updated_utc} == state
    counts = {}
    for (poll_id, _), (answer, *_) in site.votes.items():
        counts[poll_id, answer] = counts.get((poll_id, answer), 0) + 1
    want = sorted((a, p, n, counts.get((p, a), 0)) for a, (p, n) in site.answers.items() if not a.startswith("made by"))
    stored = {a.answer_id for a in t.poll_answers.collect()}
    answers = read("poll_answers")
    assert sorted((a.answer_id, a.poll_id, a.name, a.vote_count) for a in answers if a.answer_id in stored) == want
    assert len(answers) == len(site.answers)
