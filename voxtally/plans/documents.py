"""Document jobs: search documents, the indexing batch, tags and text extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators import documents as docs
from voxtally.operators.numbering import numbered
from voxtally.session import run_folder
from voxtally.sources.sinks import latest_number, read_all_committed, read_committed, write_table, write_tables_together
from voxtally.sources.tables import Tables

INDEX_BATCH = 500

DOC_SQL = """
tl as (select poll_id, list(distinct tag order by tag) as tags, list(distinct lower(tag) order by lower(tag)) as kw
       from poll_tags group by poll_id),
doc as (
  select p.poll_id, p.name as title, coalesce(p.description, '') as body, p.created_utc, p.author_user_id, u.username,
    p.group_id, g.parent_group_id, coalesce(tl.tags, []) as tags, coalesce(tl.kw, []) as tag_keywords,
    'polls' as category, p.last_updated_utc
  from polls p left join site_users u on u.user_id = p.author_user_id
  left join community_groups g on g.group_id = p.group_id left join tl on tl.poll_id = p.poll_id
  where not p.is_indexed)
"""


def tags_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tags and lower-cased keywords of each tagged poll."""
    t = Tables(spark, tables_dir)
    return docs.tags_per_poll(t.polls, t.poll_tags)


TAGS_PER_POLL_SQL = """
select poll_id, list(distinct tag order by tag) as tags, list(distinct lower(tag) order by lower(tag)) as keywords
from poll_tags where poll_id in (select poll_id from polls) group by poll_id
"""


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of every poll waiting to be indexed, without a batch limit."""
    t = Tables(spark, tables_dir)
    return docs.search_documents(t.polls.filter(~F.col("is_indexed")), t.site_users, t.community_groups, t.poll_tags)


SEARCH_DOCUMENTS_SQL = "with " + DOC_SQL + """
select poll_id, title, body, created_utc, author_user_id, username, group_id, parent_group_id, tags, tag_keywords,
  category from doc
"""


def search_index_run(spark: SparkSession, tables_dir: str, size: int = INDEX_BATCH, index: int = 0,
                     out_dir: str | None = None) -> DataFrame:
    """One indexing batch: build and write the longest-waiting polls' documents, then mark them indexed.

    The new polls table version is written only after the documents are
    written, and it marks exactly the polls whose documents were written.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "search_index_run")
    batch = docs.reindex_batch(t.polls, size, index)
    documents = docs.search_documents(batch, t.site_users, t.community_groups, t.poll_tags)
    written = spark.read.parquet(write_table(documents, f"{out_dir}/documents"))
    write_tables_together(out_dir, {"polls": docs.mark_indexed(t.polls, written.select("poll_id"))})
    waiting = t.polls.filter(~F.col("is_indexed")).count()
    return written.withColumn("total_count", F.lit(waiting).cast("bigint"))


SEARCH_INDEX_RUN_SQL = "with " + DOC_SQL + """,
r as (select *, row_number() over (order by last_updated_utc, poll_id) as rn, count(*) over () as total_count from doc)
select poll_id, title, body, created_utc, author_user_id, username, group_id, parent_group_id, tags, tag_keywords,
  category, total_count from r where rn > 0 and rn <= 500
"""


def drain_index_queue(spark: SparkSession, tables_dir: str, size: int = INDEX_BATCH, batches_at_once: int = 1_000,
                      out_dir: str | None = None) -> DataFrame:
    """Index all waiting polls in batches of ``size``, longest-waiting first; lists them with their batch.

    The queue is numbered and stored once.  The documents of up to
    ``batches_at_once`` batches are written together and committed; started
    again with the same ``out_dir``, the job goes on after the last commit, so
    each document is written once.  Polls are marked when all are written.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "drain_index_queue")
    queue_dir = f"{out_dir}/queue"
    if latest_number(spark, queue_dir, default=0) == 0:
        waiting = t.polls.filter(~F.col("is_indexed")).select("poll_id", "last_updated_utc")
        write_tables_together(queue_dir, {"queue": numbered(waiting, [F.col("last_updated_utc").asc(), F.col("poll_id").asc()], out="place")})
    queue = read_committed(spark, queue_dir, "queue").withColumn("batch", F.floor((F.col("place") - 1) / size))
    total = queue.count()
    done = latest_number(spark, out_dir, default=0)
    for part in range(done, -(-total // (size * batches_at_once))):
        now = queue.filter(F.floor(F.col("batch") / batches_at_once) == part).select("poll_id", "batch")
        polls = t.polls.join(now.select("poll_id"), "poll_id", "left_semi")
        documents = docs.search_documents(polls, t.site_users, t.community_groups, t.poll_tags).join(now, "poll_id")
        write_tables_together(out_dir, {"documents": documents}, number=part + 1)
    written = read_all_committed(spark, out_dir, "documents")
    marked = docs.mark_indexed(t.polls, written.select("poll_id")) if written is not None else t.polls
    write_tables_together(f"{out_dir}/marked", {"polls": marked})
    return queue.select("batch", (F.col("place") - F.col("batch") * size).alias("position"), "poll_id", "last_updated_utc",
                        F.greatest(F.lit(0), total - (F.col("batch") + 1) * size).cast("bigint").alias("remaining"))


DRAIN_INDEX_QUEUE_SQL = """
with q as (select poll_id, last_updated_utc, row_number() over (order by last_updated_utc, poll_id) - 1 as place,
                  count(*) over () as total from polls where not is_indexed)
select place // 500 as batch, place % 500 + 1 as position, poll_id, last_updated_utc,
  greatest(0, total - (place // 500 + 1) * 500) as remaining from q
"""


def hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags in poll names and descriptions with their occurrences."""
    return docs.hashtag_rows(Tables(spark, tables_dir).polls)


HASHTAGS_SQL = """
select poll_id, tag, count(*) as occurrences from (
  select poll_id, unnest(regexp_extract_all(name, '#([\\p{L}\\p{Nd}_]+)', 1)) as tag from polls
  union all
  select poll_id, unnest(regexp_extract_all(description, '#([\\p{L}\\p{Nd}_]+)', 1)) as tag from polls
  where description is not null)
group by poll_id, tag
"""


def mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User mentions in poll descriptions with their occurrences."""
    return docs.mention_rows(Tables(spark, tables_dir).polls)


MENTIONS_SQL = """
select poll_id, mention, count(*) as occurrences from (
  select poll_id, unnest(regexp_extract_all(description, '(?:^|[^\\p{L}\\p{Nd}_])@([\\p{L}\\p{Nd}_]+)', 1)) as mention
  from polls where description is not null)
group by poll_id, mention
"""


def poll_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll links embedded in comment bodies and whether the linked poll exists."""
    t = Tables(spark, tables_dir)
    return docs.poll_link_rows(t.poll_comments, t.polls)


POLL_LINKS_SQL = """
with raw as (
  select comment_id, replace(unnest(regexp_extract_all(body,
    '/p/poll\\.aspx\\?PollId=([0-9a-f]{8}-?[0-9a-f]{4}-?[0-9a-f]{4}-?[0-9a-f]{4}-?[0-9a-f]{12})', 1)), '-', '') as h
  from poll_comments),
l as (
  select comment_id, concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4),
                               substr(h, 21, 12)) as linked_poll_id from raw)
select comment_id, linked_poll_id, count(*) as links, linked_poll_id in (select poll_id from polls) as poll_exists
from l group by comment_id, linked_poll_id
"""


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment bodies without scripts and markup, for display and empty-text checks."""
    return docs.clean_comments(Tables(spark, tables_dir).poll_comments)


CLEAN_TEXT_SQL = """
with a as (
  select comment_id, regexp_replace(regexp_replace(body, '(?is)<script.*?</script>', '', 'g'), '(?s)<[^>]*>', '', 'g')
    as t from poll_comments),
b as (
  select comment_id, trim(regexp_replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'),
    '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) as clean_body from a)
select comment_id, clean_body, clean_body = '' as is_empty from b
"""
