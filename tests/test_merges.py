"""Account merges in series, against merging one account after the other."""

import random
import tempfile

import pytest

from table_checks import data_dir
from voxtally.plans.changes import apply_user_merges
from voxtally.sources.sinks import read_committed
from voxtally.sources.tables import Tables


def one_by_one(votes, polls, merges):
    votes, polls = dict(votes), dict(polls)
    for _, old, new in sorted((at, old, new) for old, new, at in merges if old != new):
        for (poll, user), vote in list(votes.items()):
            if user == old:
                del votes[poll, old]
                votes.setdefault((poll, new), vote)
        for poll, (author, indexed) in polls.items():
            if author == old:
                polls[poll] = (new, False)
    return votes, polls


@pytest.mark.parametrize("kind", ["chain", "reversed chain", "random", "one target", "none"])
def test_merges_equal_one_after_the_other(spark, kind):
    from pyspark.sql import functions as F

    t = Tables(spark, data_dir("sf0.001"))
    users = [r.user_id for r in t.poll_votes.select("user_id").distinct().orderBy("user_id").limit(300).collect()]
    draw = random.Random(kind)
    n = {"none": 0}.get(kind, len(users) - 1)
    new = {"random": lambda i: draw.choice(users), "one target": lambda i: users[-1]}.get(kind, lambda i: users[i + 1])
    at = {"chain": lambda i: i, "reversed chain": lambda i: -i}.get(kind, lambda i: draw.randrange(40))  # many at the same time
    merges = [(users[i], new(i), at(i)) for i in range(n)]  # random ones hold cycles, and accounts merged into themselves
    frame = spark.createDataFrame(merges, "old_user_id long, new_user_id long, s long").withColumn("merged_utc", F.timestamp_seconds("s"))
    out = tempfile.mkdtemp(prefix="run-merges-")
    rows = apply_user_merges(spark, data_dir("sf0.001"), frame, out).collect()

    before = {(v.poll_id, v.user_id): tuple(v)[2:] for v in t.poll_votes.collect()}
    votes, polls = one_by_one(before, {p.poll_id: (p.author_user_id, p.is_indexed) for p in t.polls.collect()}, merges)
    assert {(v.poll_id, v.user_id): tuple(v)[2:] for v in rows} == votes and len(rows) == len(votes)
    assert {p.poll_id: (p.author_user_id, p.is_indexed) for p in read_committed(spark, out, "polls").collect()} == polls
    counts = read_committed(spark, out, "poll_answers")
    assert {a.answer_id: a.vote_count for a in counts.collect()} == {
        a.answer_id: sum(p == a.poll_id and v[0] == a.answer_id for (p, _), v in votes.items()) for a in t.poll_answers.collect()}


def test_an_account_is_merged_once(spark):
    merges = spark.sql("select * from values (1L, 2L, now()), (1L, 3L, now()) as m(old_user_id, new_user_id, merged_utc)")
    with pytest.raises(ValueError, match="only once"):
        apply_user_merges(spark, data_dir("sf0.001"), merges)
