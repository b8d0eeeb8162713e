"""Generated vote-action sequences: the window-based fold equals the one-at-a-time rules.

All rows are made up by the generator.
"""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_vote_fold import brute_force
from voxtally.operators import votelog

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)

action = st.tuples(
    st.sampled_from(["p1", "p2"]),          # poll
    st.integers(1, 3),                      # user
    st.integers(0, 4),                      # minute: equal times are common, ties break by id
    st.sampled_from(["vote", "delete"]),
    st.sampled_from(["a", "b", "c"]),
)
start_vote = st.tuples(st.sampled_from(["p1", "p2"]), st.integers(1, 3), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(actions=st.lists(action, min_size=1, max_size=25), starts=st.lists(start_vote, max_size=4))
def test_fold_equals_sequential_rules(spark, actions, starts):
    rows = [(i + 1, T0 + timedelta(minutes=m), p, u, (ans if act == "vote" else None), act)
            for i, (p, u, m, act, ans) in enumerate(actions)]
    seen, start_rows = set(), []
    for p, u, ans in starts:
        if (p, u) not in seen:
            seen.add((p, u))
            start_rows.append((p, u, ans, T0 - timedelta(days=1), T0 - timedelta(days=1)))
    acc = spark.createDataFrame(rows, "action_id long, action_utc timestamp, poll_id string, user_id long, "
                                      "answer_id string, action string")
    votes = spark.createDataFrame(start_rows, "poll_id string, user_id long, answer_id string, "
                                              "created_utc timestamp, last_updated_utc timestamp")
    changes = votelog.vote_changes(acc, votes)
    got = {r.action_id: (r.op, r.old_answer_id, r.new_answer_id) for r in changes.collect()}
    accepted = [dict(action_id=i, action_utc=t, poll_id=p, user_id=u, answer_id=a, action=act)
                for i, t, p, u, a, act in rows]
    start = {(p, u): (a, c, lu) for p, u, a, c, lu in start_rows}
    want_changes, want_votes = brute_force(accepted, start)
    assert got == want_changes
    new = {(r.poll_id, r.user_id): (r.answer_id, r.created_utc, r.last_updated_utc)
           for r in votelog.fold_votes(votes, changes).collect()}
    norm = {k: (a, c.replace(tzinfo=None) if c.tzinfo is None else c.astimezone(timezone.utc).replace(tzinfo=None),
                lu.astimezone(timezone.utc).replace(tzinfo=None)) for k, (a, c, lu) in want_votes.items()}
    assert new == norm
