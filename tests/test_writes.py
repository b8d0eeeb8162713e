"""Jobs write what they promise: partitioned pages, and an index batch marked only after its documents."""

import os
import tempfile

from table_checks import data_dir
from voxtally.plans import documents, listing
from voxtally.sources.sinks import read_committed
from voxtally.sources.tables import Tables


def test_pages_are_written_partitioned_by_group(spark):
    out = tempfile.mkdtemp(prefix="run-pages-")
    pages = listing.publish_group_poll_pages(spark, data_dir("odd"), size=3, out_dir=out)
    folders = {f for f in os.listdir(os.path.join(out, "group_poll_pages")) if f.startswith("group_id=")}
    groups = {r.group_id for r in pages.select("group_id").distinct().collect()}
    assert folders == {f"group_id={g}" for g in groups}


def test_index_run_marks_exactly_the_written_batch(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-index-")
    batch = {r.poll_id for r in documents.search_index_run(spark, d, size=40, out_dir=out).collect()}
    written = {r.poll_id for r in spark.read.parquet(os.path.join(out, "documents")).collect()}
    assert batch == written and len(batch) == 40
    before = {r.poll_id: r for r in Tables(spark, d).polls.collect()}
    after = {r.poll_id: r for r in read_committed(spark, out, "polls").collect()}
    assert set(before) == set(after)
    for pid, row in after.items():
        expected = True if pid in batch else before[pid].is_indexed
        assert row.is_indexed == expected
        assert row.asDict() | {"is_indexed": None} == before[pid].asDict() | {"is_indexed": None}
