"""The streaming vote pipeline equals the batch jobs, across restarts and out-of-order arrival."""

import os
import shutil
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from table_checks import assert_same, data_dir, duck
from test_plans import plan
from voxtally.plans import votelog
from voxtally.streaming import jobs
from voxtally.streaming.differences import EVENT_SCHEMA, EventTable
from voxtally.streaming.votes import VoteStream

SMALL = {"sf0.001", "odd"}


def land_in_arrival_order(src: str, landing: str, parts: int) -> list[str]:
    """Split the vote actions into files by arrival time, oldest first, as a landing process would."""
    table = pq.read_table(os.path.join(src, "vote_actions.parquet")).sort_by("received_utc")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(landing, f"vote_actions-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def stage(tables: str, into: str) -> None:
    """Copy every table except the vote actions, which arrive through the landing folder."""
    for f in os.listdir(tables):
        if f.endswith(".parquet") and f != "vote_actions.parquet":
            shutil.copy(os.path.join(tables, f), os.path.join(into, f))


@pytest.mark.parametrize("dataset", sorted(SMALL))
def test_stream_with_restart_equals_batch(spark, dataset):
    d = data_dir(dataset)
    tables = tempfile.mkdtemp(prefix="run-tables-")
    stage(d, tables)
    landing = tempfile.mkdtemp(prefix="run-landing-")
    split = tempfile.mkdtemp(prefix="run-split-")
    files = land_in_arrival_order(d, split, 6)
    out = tempfile.mkdtemp(prefix="run-out-")

    for f in files[:3]:
        shutil.copy2(f, landing)
    VoteStream(spark, tables, landing, out, max_files_per_trigger=1).run_available()
    for f in files[3:]:
        shutil.copy2(f, landing)
    # A restart resumes from the checkpoints: processed files are not read again.
    stream = VoteStream(spark, tables, landing, out, max_files_per_trigger=1)
    stream.run_available()
    stream.run_available()

    con = duck(d)
    assert_same(stream.changes(), con, votelog.VOTE_CHANGES_SQL)
    assert_same(stream.score_queue(), con, votelog.UNSCORED_POLLS_SQL)
    assert_same(stream.story_table(), con, votelog.STORY_UPDATES_SQL)
    assert_same(stream.tallies(), con, votelog.LIVE_TALLIES_SQL)
    rejected = con.execute("with " + votelog.VOTE_LOG_SQL + " select count(*) from ing where reject_reason is not null")
    assert stream.quarantine().count() == rejected.fetchall()[0][0]


def test_stream_job_single_pass(spark):
    d = data_dir("sf0.001")
    assert_same(jobs.stream_vote_changes(spark, d), duck(d), votelog.VOTE_CHANGES_SQL)


def test_continuous_mode_equals_batch(spark):
    d = data_dir("odd")
    stream = VoteStream(spark, d, d, tempfile.mkdtemp(prefix="run-live-"))
    queries = stream.start(interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert_same(stream.changes(), duck(d), votelog.VOTE_CHANGES_SQL)


T = [datetime(2026, 4, 2, h, tzinfo=timezone.utc) for h in range(6)]
KEYS = ("poll_id string, user_id long, start_answer_id string, batch_time timestamp, history array<struct<"
        "action_id:long, action_utc:timestamp, answer_id:string, action:string, batch_time:timestamp>>")


def test_micro_batches_update_tables_and_tell_consumers(spark):
    """A late action undoes a poll's last change; each batch is also repeated, as after a crash."""
    tables = tempfile.mkdtemp(prefix="run-small-")
    pq.write_table(pa.table({"answer_id": ["a", "b"], "poll_id": ["p", "p"]}), f"{tables}/poll_answers.parquet")
    pq.write_table(pa.table({"poll_id": ["p"], "user_id": [2], "answer_id": ["a"]}), f"{tables}/poll_votes.parquet")
    told = []
    stream = VoteStream(spark, tables, tables, tempfile.mkdtemp(prefix="run-replay-"),
                        consumers=[lambda events, batch: told.append((batch, sorted(tuple(r)[:5] for r in events.collect())))])

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    # Made-up actions of three users; the second batch brings a retry of 10, and 13, which comes before 11.
    one = [(10, T[1], "a", "vote", T[0]), (11, T[3], "b", "vote", T[0])]
    first = spark.createDataFrame([("p", 1, None, T[0], one), ("p", 2, "a", T[0], [(12, T[2], None, "delete", T[0])])], KEYS)
    second = spark.createDataFrame([("p", 1, None, T[5], one + [(10, T[1], "a", "vote", T[5]), (13, T[2], "b", "vote", T[5])])], KEYS)
    for _ in range(2):
        stream._fold_batch(first, 0)
        assert rows(stream.tallies()) == [("a", "p", 0), ("b", "p", 1)]
        assert [(r.changes, r.creates) for r in stream.poll_activity().collect()] == [(3, 1)]
        assert stream.score_queue().first().last_change_utc.hour == T[3].astimezone().hour
    for _ in range(2):
        stream._fold_batch(second, 1)
        assert rows(stream.tallies()) == [("a", "p", 0), ("b", "p", 1)]
        assert [(r.changes, r.creates) for r in stream.poll_activity().collect()] == [(3, 1)]
        assert stream.score_queue().first().last_change_utc.hour == T[2].astimezone().hour
    assert [(r.action_id, r.op) for r in stream.changes().sort("action_id").collect()] == [
        (10, "create"), (11, "noop"), (12, "delete"), (13, "update")]
    assert told[0] == told[1] == (0, [(10, "AfterCreate", "p", 1, "a"), (11, "AfterUpdate", "p", 1, "b"), (12, "AfterDelete", "p", 2, "a")])
    assert told[2] == told[3] == (1, [(11, "Withdrawn", "p", 1, "b"), (13, "AfterUpdate", "p", 1, "b")])


def test_consumer_that_fails_once_misses_no_event(spark):
    d = data_dir("odd")
    tables, landing, split, out = (tempfile.mkdtemp(prefix=f"run-e{n}-") for n in ("tables", "landing", "split", "out"))
    stage(d, tables)
    files = land_in_arrival_order(d, split, 3)
    table, failed = EventTable(spark, f"{out}/events"), []

    def fails_once(events, batch):
        if batch == 1 and not failed:
            failed.append(batch)
            raise RuntimeError("made up: the consumer is not reachable")

    stream = VoteStream(spark, tables, landing, out, max_files_per_trigger=1, consumers=[table, fails_once])
    for i in (0, 2, 1):
        shutil.copy2(files[i], landing)
        try:
            stream.run_available()
        except StreamingQueryException:
            stream.run_available()
    assert failed
    con = duck(d)
    assert_same(table.read(), con, votelog.VOTE_EVENTS_SQL)
    assert_same(stream.score_queue(), con, votelog.UNSCORED_POLLS_SQL)
    assert_same(stream.tallies(), con, votelog.LIVE_TALLIES_SQL)


def test_late_files_lose_no_action(spark):
    d = data_dir("sf0.001")
    tables, landing, split = (tempfile.mkdtemp(prefix=f"run-l{n}-") for n in ("tables", "landing", "split"))
    stage(d, tables)
    files = land_in_arrival_order(d, split, 4)
    stream = VoteStream(spark, tables, landing, tempfile.mkdtemp(prefix="run-lout-"), max_files_per_trigger=1)
    for i in (0, 3, 1, 2):
        shutil.copy2(files[i], landing)
        stream.run_available()
    con = duck(d)
    assert_same(stream.changes(), con, votelog.VOTE_CHANGES_SQL)
    landed = con.execute("select count(distinct action_id) from vote_actions").fetchall()[0][0]
    assert stream.changes().count() + stream.quarantine().count() == landed


def test_table_stored_as_folder_and_empty_log(spark):
    d = data_dir("odd")
    tables = tempfile.mkdtemp(prefix="run-ftables-")
    stage(d, tables)
    actions = spark.read.parquet(f"{d}/vote_actions.parquet")
    actions.repartition(3).write.parquet(f"{tables}/vote_actions.parquet")
    assert_same(jobs.stream_vote_changes(spark, tables), duck(d), votelog.VOTE_CHANGES_SQL)
    empty = tempfile.mkdtemp(prefix="run-etables-")
    stage(d, empty)
    actions.limit(0).write.parquet(f"{empty}/vote_actions.parquet")
    assert votelog.ingest_vote_actions(spark, empty).count() == 0
    assert jobs.stream_vote_changes(spark, empty).count() == 0


def test_events_are_read_without_shuffling_them_all(spark):
    """Made-up events: one is corrected by a later batch, which is also repeated."""
    table = EventTable(spark, tempfile.mkdtemp(prefix="run-events-"))
    row = lambda action, event, corrects: (action, event, "p", 1, "a", T[0], corrects)
    table(spark.createDataFrame([row(1, "AfterCreate", False), row(2, "AfterDelete", False)], EVENT_SCHEMA), 0)
    for _ in range(2):
        table(spark.createDataFrame([row(1, "AfterUpdate", True), row(3, "AfterCreate", False)], EVENT_SCHEMA), 1)
    assert "Exchange hashpartitioning(action_id" not in plan(table.read()).split("BroadcastExchange")[0]
    assert sorted((r.action_id, r.event) for r in table.read().collect()) == [(1, "AfterUpdate"), (2, "AfterDelete"), (3, "AfterCreate")]
