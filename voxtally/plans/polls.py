"""Poll jobs: typed snapshot, filters, lookups, orphans, enrichment and local times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.visibility import hide_flag
from voxtally.operators import polls as ops
from voxtally.operators import tally
from voxtally.session import run_folder
from voxtally.sources.sinks import read_committed, write_tables_together
from voxtally.sources.tables import Tables

DEFAULT_AS_OF = "2026-05-01T00:00:00Z"


def normalize_polls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read polls with the declared schema, apply stored-value defaults and write a typed snapshot."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "normalize_polls")
    write_tables_together(out_dir, {"polls": ops.normalize_polls(t.polls)})
    return read_committed(spark, out_dir, "polls")


NORMALIZE_POLLS_SQL = """
select poll_id, name, coalesce(description, '') as description, author_user_id, group_id, is_enabled, is_indexed,
  created_utc, last_updated_utc, coalesce(hide_results, false) and voting_end_utc is not null as hide_results,
  voting_end_utc
from polls
"""


def enabled_polls(spark: SparkSession, tables_dir: str, group_ids: list[int] | None = None) -> DataFrame:
    """Enabled polls of the listed groups (all groups by default)."""
    t = Tables(spark, tables_dir)
    return ops.enabled_polls(t.polls, group_ids).select("poll_id", "group_id", "name", "created_utc")


ENABLED_POLLS_SQL = "select poll_id, group_id, name, created_utc from polls where is_enabled"


def open_polls(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Polls still accepting votes at ``as_of``."""
    t = Tables(spark, tables_dir)
    return ops.open_polls(t.polls, as_of).select("poll_id", "group_id", "voting_end_utc")


OPEN_POLLS_SQL = """
select poll_id, group_id, voting_end_utc from polls
where voting_end_utc is null or voting_end_utc >= timestamptz '2026-05-01 00:00:00+00'
"""


def poll_status(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Voting state of each poll at ``as_of`` and whether its results may be shown."""
    t = Tables(spark, tables_dir)
    return ops.poll_status(t.polls, as_of)


POLL_STATUS_SQL = """
with p as (select poll_id, coalesce(hide_results, false) as h, voting_end_utc as e,
                  timestamptz '2026-05-01 00:00:00+00' as t from polls)
select poll_id,
  case when e is null then 'no_deadline' when t > e then 'ended' when h then 'open_hidden' else 'open' end as status,
  (e is null or t > e or not h) as can_show_results,
  (e is null or e >= t) as can_vote
from p
"""


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled polls per group."""
    return ops.group_totals(Tables(spark, tables_dir).polls)


GROUP_TOTALS_SQL = "select group_id, count(*) as enabled_polls from polls where is_enabled group by group_id"


def polls_with_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poll with its answers as a list sorted by answer id."""
    t = Tables(spark, tables_dir)
    return ops.polls_with_answers(t.polls, t.poll_answers)


POLLS_WITH_ANSWERS_SQL = """
select p.poll_id, p.name,
  coalesce(list({'answer_id': a.answer_id, 'name': a.name, 'vote_count': a.vote_count} order by a.answer_id)
           filter (where a.answer_id is not null), []) as answers
from polls p left join poll_answers a on a.poll_id = p.poll_id
group by p.poll_id, p.name
"""


def polls_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that comments point to, enabled or not."""
    t = Tables(spark, tables_dir)
    return ops.polls_by_id(t.polls, t.poll_comments.select("poll_id"))


POLLS_BY_ID_SQL = """
select poll_id, name, coalesce(description, '') as description, group_id, is_enabled from polls
where poll_id in (select poll_id from poll_comments)
"""


def answers_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers named in the vote log whose poll exists."""
    t = Tables(spark, tables_dir)
    ids = t.vote_actions.filter(F.col("answer_id").isNotNull()).select("answer_id")
    return ops.answers_by_id(t.poll_answers, t.polls, ids)


ANSWERS_BY_ID_SQL = """
select answer_id, poll_id, name from poll_answers
where answer_id in (select answer_id from vote_actions where answer_id is not null)
  and poll_id in (select poll_id from polls)
"""


def votes_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current votes for every (poll, user) key of the vote log whose poll exists."""
    t = Tables(spark, tables_dir)
    return ops.votes_by_key(t.poll_votes, t.polls, t.vote_actions)


VOTES_BY_KEY_SQL = """
select v.poll_id, v.user_id, v.answer_id, v.created_utc, v.last_updated_utc from poll_votes v
where (v.poll_id, v.user_id) in (select (poll_id, user_id) from vote_actions)
  and v.poll_id in (select poll_id from polls)
"""


def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose poll no longer exists."""
    t = Tables(spark, tables_dir)
    return ops.orphans(t.poll_answers, t.polls).select("answer_id", "poll_id", "name")


ORPHAN_ANSWERS_SQL = "select answer_id, poll_id, name from poll_answers where poll_id not in (select poll_id from polls)"


def orphan_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes whose poll no longer exists."""
    t = Tables(spark, tables_dir)
    return ops.orphans(t.poll_votes, t.polls).select("poll_id", "user_id", "answer_id")


ORPHAN_VOTES_SQL = "select poll_id, user_id, answer_id from poll_votes where poll_id not in (select poll_id from polls)"


def comments_by_author_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of existing polls, flagged when the poll's author wrote them."""
    t = Tables(spark, tables_dir)
    return ops.comments_by_author_flag(t.poll_comments, t.polls)


COMMENTS_BY_AUTHOR_FLAG_SQL = """
select c.comment_id, c.poll_id, c.user_id, c.user_id = p.author_user_id as is_poll_author
from poll_comments c join polls p on p.poll_id = c.poll_id
"""


def local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll creation and voting-end times in the author's time zone."""
    t = Tables(spark, tables_dir)
    return ops.local_times(t.polls, t.site_users)


LOCAL_TIMES_SQL = """
with z as (
  select p.poll_id, p.created_utc, p.voting_end_utc,
    case when u.time_zone in (select name from pg_timezone_names()) then u.time_zone
         when u.time_zone = 'Pacific Standard Time' then 'America/Los_Angeles'
         when u.time_zone = 'W. Europe Standard Time' then 'Europe/Berlin'
         else 'UTC' end as zone
  from polls p left join site_users u on u.user_id = p.author_user_id)
select poll_id, zone, timezone(zone, created_utc) as created_local, timezone(zone, voting_end_utc) as voting_end_local
from z
"""


def polls_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poll with group, parent group, author name and unmasked vote total."""
    t = Tables(spark, tables_dir)
    totals = tally.poll_totals(tally.vote_counts(t.poll_answers, t.poll_votes)).select("poll_id", "total_votes")
    groups = t.community_groups.select("group_id", F.col("name").alias("group_name"), "parent_group_id")
    authors = t.site_users.select(F.col("user_id").alias("author_user_id"), F.col("username").alias("author_username"))
    return (t.polls.join(groups, "group_id", "left").join(authors, "author_user_id", "left")
            .join(totals, "poll_id", "left")
            .select("poll_id", "name", F.coalesce("description", F.lit("")).alias("description"), "group_id",
                    "group_name", "parent_group_id", "author_user_id", "author_username",
                    hide_flag().alias("hide_results"), "voting_end_utc",
                    F.coalesce("total_votes", F.lit(0)).cast("bigint").alias("total_votes")))


POLLS_ENRICHED_SQL = """
with c as (
  select a.poll_id, count(v.poll_id) as n
  from poll_answers a join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id group by a.poll_id)
select p.poll_id, p.name, coalesce(p.description, '') as description, p.group_id, g.name as group_name,
  g.parent_group_id, p.author_user_id, u.username as author_username, coalesce(p.hide_results, false) as hide_results,
  p.voting_end_utc, coalesce(c.n, 0)::bigint as total_votes
from polls p left join community_groups g on g.group_id = p.group_id
left join site_users u on u.user_id = p.author_user_id left join c on c.poll_id = p.poll_id
"""


def votes_enriched(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each current vote on a real answer of an existing poll, with names and the count a viewer is shown."""
    t = Tables(spark, tables_dir)
    shown = tally.masked_counts(tally.vote_counts(t.poll_answers, t.poll_votes), t.polls, as_of).select(
        "poll_id", "answer_id", "shown_count")
    answers = t.poll_answers.select("poll_id", "answer_id", F.col("name").alias("answer_name"))
    polls = t.polls.select("poll_id", F.col("name").alias("poll_name"), "group_id")
    users = t.site_users.select("user_id", "username", "display_name")
    return (t.poll_votes.join(answers, ["poll_id", "answer_id"]).join(polls, "poll_id")
            .join(users, "user_id", "left").join(shown, ["poll_id", "answer_id"], "left")
            .select("poll_id", "user_id", "answer_id", "answer_name", "poll_name", "group_id", "username",
                    "display_name", "shown_count", "created_utc", "last_updated_utc"))


VOTES_ENRICHED_SQL = """
with c as (
  select a.answer_id, a.poll_id, count(v.poll_id) as n
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id)
select v.poll_id, v.user_id, v.answer_id, a.name as answer_name, p.name as poll_name, p.group_id, u.username,
  u.display_name,
  case when coalesce(p.hide_results, false) and p.voting_end_utc is not null
            and p.voting_end_utc > timestamptz '2026-05-01 00:00:00+00' then 0 else c.n end as shown_count,
  v.created_utc, v.last_updated_utc
from poll_votes v join poll_answers a on a.poll_id = v.poll_id and a.answer_id = v.answer_id
join polls p on p.poll_id = v.poll_id left join site_users u on u.user_id = v.user_id
join c on c.answer_id = a.answer_id
"""
