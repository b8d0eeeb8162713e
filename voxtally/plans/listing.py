"""Listing jobs: one page of enabled polls per group (written partitioned by group), and each poll's results page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.scoring import DEFAULT_SATURATION, decay_order
from voxtally.operators import scoring, tally
from voxtally.operators.listing import clamp_page, group_poll_pages, newest_page, page_contents, page_summaries, ranked_page
from voxtally.operators.polls import poll_status
from voxtally.session import checkpointed, run_folder
from voxtally.sources.sinks import write_table
from voxtally.sources.tables import Tables

DEFAULT_AS_OF = "2026-05-01T00:00:00Z"
PAGE_COLUMNS = ["group_id", "page_index", "page_size", "position", "total_count", "poll_id", "name", "description",
                "created_utc", "voting_end_utc", "total_votes", "answers"]
TOP_PAGE_COLUMNS = ["group_id", "position", "page_index", "page_size", "total_count", "poll_id", "name", "description",
                    "score", "created_utc", "voting_end_utc", "total_votes", "answers"]


def publish_group_poll_pages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, size: int = 20,
                             index: int = 0, out_dir: str | None = None) -> DataFrame:
    """Build page ``index`` of every group's listing and write it partitioned by group."""
    t = Tables(spark, tables_dir)
    size, index = clamp_page(size, index)
    pages = group_poll_pages(t.polls, t.poll_answers, t.poll_votes, as_of, size, index)
    out_dir = out_dir or run_folder(spark, "publish_group_poll_pages")
    # Each group's (small) page goes to one writer, so its partition gets one file; the explicit
    # count keeps the writers parallel instead of letting small shuffles coalesce into one task.
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = write_table(pages.repartition(writers, "group_id"), f"{out_dir}/group_poll_pages",
                       partition_by=["group_id"])
    return spark.read.schema(pages.schema).parquet(path).select(*PAGE_COLUMNS)


PUBLISH_GROUP_POLL_PAGES_SQL = """
with e as (select * from polls where is_enabled),
r as (select *, row_number() over (partition by group_id order by created_utc desc, poll_id) as position,
             count(*) over (partition by group_id) as total_count from e),
pg as (select * from r where position > 0 and position <= 20),
c as (
  select a.answer_id, a.poll_id, a.name, count(v.poll_id) as n
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  where a.poll_id in (select poll_id from pg)
  group by a.answer_id, a.poll_id, a.name),
l as (
  select c.poll_id, sum(c.n)::bigint as total_votes,
    list({'answer_id': c.answer_id, 'name': c.name,
          'shown_count': case when coalesce(pg.hide_results, false) and pg.voting_end_utc is not null
                               and pg.voting_end_utc > timestamptz '2026-05-01 00:00:00+00' then 0 else c.n end}
         order by c.answer_id) as answers
  from c join pg on pg.poll_id = c.poll_id group by c.poll_id)
select pg.group_id, 0 as page_index, 20 as page_size, pg.position, pg.total_count, pg.poll_id, pg.name,
  coalesce(pg.description, '') as description, pg.created_utc, pg.voting_end_utc,
  coalesce(l.total_votes, 0) as total_votes, coalesce(l.answers, []) as answers
from pg left join l on l.poll_id = pg.poll_id
"""


def publish_top_poll_pages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, size: int = 20,
                           index: int = 0, sort: str = "TopPollsScore", out_dir: str | None = None) -> DataFrame:
    """Build page ``index`` of every group's polls by top score, with answers, masked counts and totals, and write it.

    ``sort`` is ``TopPollsScore`` in any case; with any other value the
    enabled polls are listed, newest first.  By score, disabled polls are
    listed too, and deleted groups have no page.
    """
    t = Tables(spark, tables_dir)
    size, index = clamp_page(size, index)
    counts = checkpointed(tally.vote_counts(t.poll_answers, t.poll_votes))  # for the score and for the page
    metrics = [scoring.votes_metric(t.polls, tally.total_votes(t.polls, counts)), scoring.likes_metric(t.polls, t.poll_likes),
               scoring.tags_metric(t.polls, t.poll_tags), scoring.comments_metric(t.polls, t.poll_comments)]
    scores = scoring.poll_score(t.polls, metrics, as_of).select("poll_id", "metric_mean", "score")
    if sort.lower() == "toppollsscore":
        units = F.round(F.col("metric_mean") * (len(metrics) * DEFAULT_SATURATION)).cast("bigint")
        scored = (t.polls.join(t.community_groups.select("group_id"), "group_id", "left_semi").join(scores, "poll_id")
                  .withColumn("_order", decay_order(units, F.col("created_utc"), as_of)))
        ranked = ranked_page(scored, ["group_id"], [F.col("_order").desc(), F.col("poll_id").asc()], size, index)
    else:
        ranked = newest_page(t.polls, size, index).join(scores, "poll_id")
    pages = page_contents(ranked, t.poll_answers, counts, as_of, size, index)
    out_dir = out_dir or run_folder(spark, "publish_top_poll_pages")
    return spark.read.parquet(write_table(pages, f"{out_dir}/top_poll_pages")).select(*TOP_PAGE_COLUMNS)


PUBLISH_TOP_POLL_PAGES_SQL = """
with c as (
  select a.answer_id, a.poll_id, a.name, count(v.poll_id) as n
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id, a.name),
tv as (select poll_id, sum(n)::bigint as n from c group by poll_id),
lk as (select poll_id, count(distinct user_id) as n from poll_likes group by poll_id),
tg as (select poll_id, count(distinct k) as n from (
         select poll_id, lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) as k from poll_tags) where k <> ''
       group by poll_id),
cm as (select poll_id, count(*) as n from poll_comments group by poll_id),
u as (
  select p.*, coalesce(tv.n, 0) as total_votes,
    (least(10, coalesce(tv.n, 0)) + least(10, coalesce(lk.n, 0)) + least(10, coalesce(tg.n, 0))
     + least(10, coalesce(cm.n, 0)))::bigint as units,
    greatest(0, epoch_us(timestamptz '2026-05-01 00:00:00+00') - epoch_us(created_utc)) / 864000000000.0 as lives
  from polls p left join tv on tv.poll_id = p.poll_id left join lk on lk.poll_id = p.poll_id
  left join tg on tg.poll_id = p.poll_id left join cm on cm.poll_id = p.poll_id
  where p.group_id in (select group_id from community_groups)),
z as (select *, case when units = 0 then -1e9 else round(log2(greatest(units, 1)) - lives, 10) end as k from u),
pg as (select * from (
         select *, row_number() over (partition by group_id order by k desc, poll_id) as position,
                count(*) over (partition by group_id) as total_count from z) where position <= 20),
l as (
  select c.poll_id,
    list({'answer_id': c.answer_id, 'name': c.name,
          'shown_count': case when coalesce(pg.hide_results, false) and pg.voting_end_utc is not null
                               and pg.voting_end_utc > timestamptz '2026-05-01 00:00:00+00' then 0 else c.n end}
         order by c.answer_id) as answers
  from c join pg on pg.poll_id = c.poll_id group by c.poll_id)
select pg.group_id, pg.position, 0 as page_index, 20 as page_size, pg.total_count, pg.poll_id, pg.name,
  coalesce(pg.description, '') as description, pg.units / 40.0 * pow(0.5, pg.lives) as score, pg.created_utc,
  pg.voting_end_utc, pg.total_votes, coalesce(l.answers, []) as answers
from pg left join l on l.poll_id = pg.poll_id
"""


def listing_page_summaries(spark: SparkSession, tables_dir: str, size: int = 20) -> DataFrame:
    """Index, size and total of every page of each group's listing, with the empty page past its end."""
    t = Tables(spark, tables_dir)
    return page_summaries(t.polls, t.community_groups, clamp_page(size, 0)[0])


LISTING_PAGE_SUMMARIES_SQL = """
with g as (select group_id from community_groups union select group_id from polls),
n as (select g.group_id, count(p.poll_id) as n from g left join polls p on p.group_id = g.group_id and p.is_enabled
      group by g.group_id),
i as (select group_id, n, unnest(range(0, (n + 19) // 20 + 1)) as i from n)
select group_id, i::integer as page_index, 20 as page_size, greatest(0, least(20, n - 20 * i)) as polls_on_page,
  case when 20 * i < n then n else 0 end as total_count
from i
"""


def poll_result_pages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each poll's page shows at ``as_of``: status, unmasked total, and per answer the shown count and bar.

    Bars are computed from the shown (masked) counts, as the page draws
    them, so a poll hiding its results shows every bar at zero percent.
    """
    t = Tables(spark, tables_dir)
    counts = tally.vote_counts(t.poll_answers, t.poll_votes)
    shown = (tally.masked_counts(counts, t.polls, as_of)
             .select("answer_id", "poll_id", F.col("shown_count").alias("vote_count")))
    bars = (tally.answer_shares(shown, t.polls).join(t.poll_answers.select("answer_id", "name"), "answer_id")
            .groupBy("poll_id").agg(F.array_sort(F.collect_list(F.struct(
                "answer_id", "name", F.col("vote_count").alias("shown_count"), "percent", "bar_width"))).alias("answers")))
    totals = tally.poll_totals(counts).select("poll_id", "total_votes")
    empty = F.array().cast("array<struct<answer_id:string,name:string,shown_count:bigint,percent:bigint,"
                           "bar_width:bigint>>")
    return (poll_status(t.polls, as_of).join(totals, "poll_id", "left").join(bars, "poll_id", "left")
            .select("poll_id", "status", "can_show_results", "can_vote",
                    F.coalesce("total_votes", F.lit(0)).cast("bigint").alias("total_votes"),
                    F.coalesce("answers", empty).alias("answers")))


POLL_RESULT_PAGES_SQL = """
with c as (
  select a.answer_id, a.poll_id, a.name, count(v.poll_id) as n
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id, a.name),
p as (select poll_id, coalesce(hide_results, false) as h, voting_end_utc as e,
             timestamptz '2026-05-01 00:00:00+00' as t from polls),
s as (select c.*, case when p.h and p.e is not null and p.e > p.t then 0 else c.n end as shown
      from c join p on p.poll_id = c.poll_id),
b as (select *, sum(shown) over (partition by poll_id) as st from s),
l as (
  select poll_id, sum(n)::bigint as total_votes,
    list({'answer_id': answer_id, 'name': name, 'shown_count': shown,
          'percent': (case when st = 0 then 0 else floor((shown::double / st::double) * 100.0) end)::bigint,
          'bar_width': greatest(1, case when st = 0 then 0 else floor((shown::double / st::double) * 100.0) end)::bigint}
         order by answer_id) as answers
  from b group by poll_id)
select p.poll_id,
  case when e is null then 'no_deadline' when t > e then 'ended' when h then 'open_hidden' else 'open' end as status,
  (e is null or t > e or not h) as can_show_results, (e is null or e >= t) as can_vote,
  coalesce(l.total_votes, 0) as total_votes, coalesce(l.answers, []) as answers
from p left join l on l.poll_id = p.poll_id
"""
