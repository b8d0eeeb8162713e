"""Work queues (scores, search index), activity feeds and answer hooks beyond what their SQL statements show."""

import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from voxtally.operators.changes import AnswerHooks
from voxtally.operators.numbering import numbered
from voxtally.plans import changes, documents, edits, scoring, votelog
from voxtally.sources.sinks import read_all_committed, read_committed
from voxtally.sources.tables import Tables

AS_OF_US = 1_780_272_000_000_000  # 2026-06-01


def test_numbers_in_and_across_groups(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"), F.when(F.col("id") % 3 > 0, 1).alias("g"))  # one hot group, one null
    assert sorted((r.x, r.position) for r in numbered(rows, [F.desc("x")]).collect()) == [(x, 5000 - x) for x in range(5000)]
    for group in (1, None):
        found = sorted((r.x, r.position) for r in numbered(rows, [F.asc("x")], "g").collect() if r.g == group)
        assert [p for _, p in found] == list(range(1, len(found) + 1))
    assert numbered(rows.limit(0), [F.asc("x")], "g").count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_refreshed_scores_equal_a_full_refresh(spark, dataset):
    d, out, applied = data_dir(dataset), tempfile.mkdtemp(prefix="run-scores-"), tempfile.mkdtemp(prefix="run-votes-")
    moved = scoring.refresh_queued_scores(spark, d, out_dir=out).collect()
    t = Tables(spark, d)
    votelog.apply_vote_log(spark, d, applied)
    t._cache["poll_votes"] = read_committed(spark, applied, "poll_votes")
    full = {r.poll_id: r for r in scoring.ScoreSpec().score(t, scoring.DEFAULT_SCORE_AS_OF).collect()}
    assert {r.poll_id: tuple(r) for r in read_committed(spark, out, "poll_scores").collect()} == {p: tuple(r) for p, r in full.items()}
    assert {r.poll_id for r in moved} == {r.poll_id for r in votelog.unscored_polls(spark, d).collect()}
    assert read_committed(spark, f"{out}/score_queue", "score_queue").count() == 0

    created = {p.poll_id: p.us for p in t.polls.select("poll_id", F.unix_micros("created_utc").alias("us")).collect()}
    decimal.getcontext().prec = 60
    log2 = {k: decimal.Decimal(k).ln() / decimal.Decimal(2).ln() for k in range(1, 41)}

    def places(scores):  # by exact scores, to sixty digits
        def order(r):
            k = round(r.metric_mean * 40)
            age = decimal.Decimal(max(0, AS_OF_US - created[r.poll_id])) / 864_000_000_000
            return (-round(log2[k] - age, 40) if k else decimal.Decimal("Infinity"), r.poll_id)
        found, counts = {}, {}
        for r in sorted(scores.values(), key=order):
            found[r.poll_id] = counts[r.group_id] = counts.get(r.group_id, 0) + 1
        return found

    old = {r.poll_id: r for r in scoring.poll_score(spark, d).collect()}
    before, after = places(old), places(full)
    for r in moved:
        assert (r.position_before, r.position_after, r.score_before, r.score_after) == (
            before[r.poll_id], after[r.poll_id], old[r.poll_id].score, full[r.poll_id].score)


def test_index_queue_goes_on_after_a_stop(spark, monkeypatch):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-index-")
    write, parts = documents.write_tables_together, []

    def stops(run_dir, tables, **more):
        if "documents" in tables:
            parts.append(run_dir)
            if len(parts) == 3:
                raise OSError("made-up failure")
        return write(run_dir, tables, **more)

    monkeypatch.setattr(documents, "write_tables_together", stops)
    size = max(1, documents.search_documents(spark, d).count() // 5)
    with pytest.raises(OSError):
        documents.drain_index_queue(spark, d, size, 1, out)
    assert read_all_committed(spark, out, "documents").count() == 2 * size
    rows = documents.drain_index_queue(spark, d, size, 1, out).collect()
    written = read_all_committed(spark, out, "documents")
    want = {tuple(r) for r in documents.search_documents(spark, d).select("poll_id", "title").collect()}
    assert written.count() == len(rows) == len(want) and {tuple(r) for r in written.select("poll_id", "title").collect()} == want
    marked = read_committed(spark, f"{out}/marked", "polls")
    assert marked.filter("not is_indexed").isEmpty() and marked.drop("is_indexed").exceptAll(Tables(spark, d).polls.drop("is_indexed")).isEmpty()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_feeds_credit_the_first_adder(spark, dataset):
    d, out = data_dir(dataset), tempfile.mkdtemp(prefix="run-feeds-")
    t = Tables(spark, d)
    outcomes = [r for r in edits.apply_poll_edits(spark, d, out).collect() if r.reject_reason is None]
    now = {p.poll_id: p for p in read_committed(spark, out, "polls").collect()}
    users = {u.user_id: u.display_name if u.display_name is not None else u.username for u in t.site_users.collect()}
    groups = {g.group_id for g in t.community_groups.collect()}
    stored = {p.poll_id: p for p in t.polls.collect()}
    stories = [(r.poll_id, None, stored[r.poll_id].author_user_id, stored[r.poll_id].created_utc, r.last_update_utc)
               for r in votelog.story_updates(spark, d).collect()]
    stories += [(r.poll_id, r.edit_id, r.author_user_id, r.last_updated_utc, r.last_updated_utc) for r in outcomes if r.poll_id not in stored]
    want, places = {}, {}
    for poll, edit, adder, date, last in sorted(stories, key=lambda s: (-s[4].timestamp(), s[1] is not None, s[1] or 0, s[0])):
        group = now[poll].group_id
        if adder in users and group in groups:
            places[group] = places.get(group, 0) + 1
            want[group, places[group]] = (poll, edit, now[poll].name, last, [(adder, "Add", date)], adder, users[adder])
    got = {(r.group_id, r.position): (*tuple(r)[2:6], [tuple(a) for a in r.actors], *tuple(r)[7:]) for r in votelog.group_activity_feeds(spark, d).collect()}
    assert got == want


def test_hooks_run_in_order_and_by_event(spark):
    d = data_dir("sf0.01")
    assert all(r.stored_name == r.submitted_name for r in changes.apply_answer_hooks(spark, d, AnswerHooks()).collect())
    hooks = AnswerHooks()
    hooks.register("BeforeCreate", F.upper)
    hooks.register("BeforeCreate", lambda name: F.concat(name, F.lit("!a")))
    rows = changes.apply_answer_hooks(spark, d, hooks).collect()
    assert {r.event for r in rows} == {"BeforeCreate", "BeforeUpdate"}
    assert all(r.stored_name == (r.submitted_name.upper() + "!a" if r.event == "BeforeCreate" else r.submitted_name) for r in rows)
    with pytest.raises(KeyError):
        hooks.register("AfterCreate", F.upper)
