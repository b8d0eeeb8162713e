"""Committed change sets, shared work folders and bounded broadcasts."""

import tempfile

import pytest

from voxtally.session import bounded_broadcast, run_folder, shared_folder
from voxtally.sources.sinks import committed_tables_dir, read_committed, write_table, write_tables_together


def test_change_set_visible_only_after_commit(spark):
    run = tempfile.mkdtemp(prefix="run-sinks-")
    a = spark.range(5).withColumnRenamed("id", "x")
    b = spark.range(3).withColumnRenamed("id", "y")
    # A table written outside a committed set cannot be read as part of one.
    write_table(a, f"{run}/half/tables/polls.parquet")
    with pytest.raises(Exception):
        read_committed(spark, f"{run}/half", "polls")
    write_tables_together(f"{run}/full", {"polls": a, "poll_votes": b})
    assert read_committed(spark, f"{run}/full", "polls").count() == 5
    assert read_committed(spark, f"{run}/full", "poll_votes").count() == 3
    with pytest.raises(KeyError):
        read_committed(spark, f"{run}/full", "poll_answers")
    # A rerun into the same run folder writes a new attempt instead of failing or deleting the first.
    write_tables_together(f"{run}/full", {"polls": a, "poll_votes": b})
    assert read_committed(spark, f"{run}/full", "polls").count() == 5
    assert committed_tables_dir(spark, f"{run}/full").endswith("/tables")


def test_run_folders_are_fresh_and_shared(spark):
    base = shared_folder(spark)
    one, two = run_folder(spark, "job"), run_folder(spark, "job")
    assert one != two and one.startswith(base) and two.startswith(base)


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    hinted = bounded_broadcast(small, 100)
    assert hinted is not small and hinted.count() == 10
    assert bounded_broadcast(big, 100) is big


def test_reruns_are_read_back_in_order(spark):
    run = tempfile.mkdtemp(prefix="run-order-")
    for n in range(1, 6):
        write_tables_together(run, {"polls": spark.range(n)})
        assert read_committed(spark, run, "polls").count() == n
    assert write_table(spark.range(1), f"{run}/report") != write_table(spark.range(2), f"{run}/report")
