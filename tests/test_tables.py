"""Typed reads: declared schemas, older files without the later columns."""

import os
import tempfile

from table_checks import data_dir
from voxtally.plans import polls as poll_jobs
from voxtally.sources.tables import SCHEMAS, Tables


def test_older_polls_file_reads_missing_columns_as_null(spark):
    d = data_dir("odd")
    old = tempfile.mkdtemp(prefix="run-oldschema-")
    (Tables(spark, d).polls.drop("hide_results", "voting_end_utc")
     .write.parquet(os.path.join(old, "polls.parquet")))
    t = Tables(spark, old)
    assert t.polls.schema == SCHEMAS["polls"]
    assert t.polls.filter("hide_results is not null or voting_end_utc is not null").count() == 0
    snap = poll_jobs.normalize_polls(spark, old)
    assert snap.filter("hide_results").count() == 0
    assert snap.filter("description is null").count() == 0


def test_every_table_reads_with_its_declared_schema(spark):
    d = data_dir("sf0.001")
    t = Tables(spark, d)
    for name, schema in SCHEMAS.items():
        df = getattr(t, name)
        assert df.schema == schema
        df.limit(1).collect()
