"""Paging parameters: later pages and clamping."""

from table_checks import data_dir
from voxtally.operators.listing import clamp_page
from voxtally.plans import documents, listing
from voxtally.sources.tables import Tables


def test_later_index_batch_pages(spark):
    d = data_dir("odd")
    waiting = sorted((p.last_updated_utc, p.poll_id) for p in Tables(spark, d).polls.collect() if not p.is_indexed)
    got = [r.poll_id for r in documents.search_index_run(spark, d, size=7, index=2).collect()]
    assert sorted(got) == sorted(pid for _, pid in waiting[14:21])


def test_later_listing_pages_follow_the_first(spark):
    d = data_dir("odd")
    first = listing.publish_group_poll_pages(spark, d, size=2, index=0)
    second = listing.publish_group_poll_pages(spark, d, size=2, index=1)
    assert first.filter("position > 2").count() == 0
    assert second.filter("position <= 2 or position > 4").count() == 0
    both = {(r.group_id, r.position) for r in first.collect()} | {(r.group_id, r.position) for r in second.collect()}
    whole = {(r.group_id, r.position) for r in listing.publish_group_poll_pages(spark, d, size=4).collect()}
    assert both == whole


def test_clamp_page():
    assert clamp_page(None, None) == (20, 0)
    assert clamp_page(0, -3) == (1, 0)
    assert clamp_page(1000, 2) == (100, 2)
    assert clamp_page(None, 1, default_size=3) == (3, 1)
