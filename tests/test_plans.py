"""Plan shapes that keep the jobs scalable, read from ``explain`` output."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from table_checks import data_dir
from voxtally.llm.word_pieces import encode_texts
from voxtally.operators import community, documents, listing, votelog
from voxtally.operators.polls import enabled_polls
from voxtally.plans import access, tallies
from voxtally.plans import votelog as votelog_jobs
from voxtally.sources.tables import Tables
from voxtally.streaming.differences import feed_differences


def plan(df, mode="simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_counts_aggregate_before_the_shuffle(spark):
    p = plan(tallies.vote_counts(spark, data_dir("sf0.01")))
    assert "partial_count" in p
    assert re.search(r"Exchange hashpartitioning\(poll_id#\d+, answer_id#\d+", p)


def test_fold_is_keyed_by_poll_and_user(spark):
    t = Tables(spark, data_dir("sf0.01"))
    accepted = t.vote_actions.filter(F.col("action").isNotNull())
    p = plan(votelog.vote_changes(accepted, t.poll_votes))
    window_exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    assert any("poll_id" in e and "user_id" in e for e in window_exchanges)
    assert not any(re.fullmatch(r"poll_id#\d+, \d+", e) for e in window_exchanges)


def test_group_pages_limit_before_the_shuffle(spark):
    t = Tables(spark, data_dir("sf0.01"))
    ranked = listing.ranked_page(enabled_polls(t.polls), ["group_id"], [F.col("created_utc").desc()], 20, 0)
    p = plan(ranked)
    limit_then_exchange = re.search(r"Exchange hashpartitioning\(group_id#\d+.*?\n.*?WindowGroupLimit", p, re.S)
    assert "WindowGroupLimit" in p and limit_then_exchange


def test_filters_reach_the_scan(spark):
    t = Tables(spark, data_dir("sf0.01"))
    p = plan(enabled_polls(t.polls, [1, 2]).select("poll_id"), "formatted")
    assert re.search(r"PushedFilters: \[.*EqualTo\(is_enabled,true\).*In\(group_id", p)
    assert "ReadSchema: struct<poll_id:string,group_id:bigint,is_enabled:boolean>" in p


def test_index_batch_is_a_distributed_top_k(spark):
    t = Tables(spark, data_dir("sf0.01"))
    assert "TakeOrderedAndProject" in plan(documents.reindex_batch(t.polls, 500, 2))


def test_no_nested_loop_or_cartesian_joins(spark):
    d = data_dir("sf0.01")
    for df in (access.comment_permissions(spark, d), access.votable_polls(spark, d), tallies.answer_shares(spark, d)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_vote_log_is_shuffled_four_times_at_most(spark):
    t = Tables(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(votelog_jobs.unwritten_feed(t, t.vote_actions, t.poll_votes))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The log is the left side of every join, so its scan is the first one in the plan.
    shuffles = p[:p.index("FileScan")].count("Exchange hashpartitioning")
    assert "action_utc" in p[p.index("FileScan"):].splitlines()[0]
    assert 1 <= shuffles <= 4, p


def test_pairs_of_polls_are_shuffled_by_number_and_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    p = plan(community.related_polls(t.polls, t.poll_votes, t.permission_grants, 10))
    pairs = [e for e in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p) if "other_" in e or "related_" in e]
    assert pairs and not any("poll_id" in e for e in pairs)
    assert re.search(r"\(poll#\d+L? < other_poll#\d+L?\)", p)


def test_micro_batch_is_compared_without_a_shuffle(spark):
    keys = spark.createDataFrame([], "poll_id string, user_id long, start_answer_id string, batch_time timestamp, history array<struct<"
                                 "action_id:long, action_utc:timestamp, answer_id:string, action:string, batch_time:timestamp>>")
    assert "Exchange" not in plan(feed_differences(keys))


def test_lattices_stay_where_their_words_are(spark):
    docs = spark.createDataFrame([(1, "two words"), (2, "a" * 100)], "doc_id long, text string")
    p = plan(encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", p)) == {"part"}
