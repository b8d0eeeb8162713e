"""Vote-log jobs: ingest, change feed, applying the log, and the reports built on the feed.

The accepted log is validated once per job.  Where several outputs of a job
read its change feed, it is written to the run folder first, so that they
share one computation and a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators import tally, votelog
from voxtally.operators.edits import edit_outcomes, edited_polls
from voxtally.operators.numbering import numbered
from voxtally.operators.votelog import CHANGE_COLUMNS
from voxtally.session import run_folder
from voxtally.sources.sinks import read_committed, write_table, write_tables_together
from voxtally.sources.tables import SCHEMAS, Tables

INGEST_COLUMNS = ["action_id", "action_utc", "received_utc", "poll_id", "user_id", "answer_id", "action",
                  "reject_reason"]
DEFAULT_FROM = "2026-04-01T00:00:00Z"
DEFAULT_TO = "2026-06-01T00:00:00Z"


def validated_actions(t: Tables, actions: DataFrame | None = None) -> DataFrame:
    """Distinct actions (by default the whole log) with the poll's group_id and their reject_reason (null when accepted)."""
    return votelog.validate_actions(votelog.distinct_actions(t.vote_actions if actions is None else actions), t.polls, t.poll_answers,
                                    t.community_groups, t.site_users, t.permission_grants)


def write_validated(t: Tables, out_dir: str) -> DataFrame:
    """Write the validated actions partitioned by outcome and read them back.

    ``outcome=accepted`` is the accepted-actions table, ``outcome=rejected``
    the quarantine with each action's reason.
    """
    validated = validated_actions(t).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
    path = write_table(validated, f"{out_dir}/validated_actions", partition_by=["outcome"])
    return t.spark.read.schema(validated.schema).parquet(path)  # an empty log leaves no file to infer it from


def change_feed(t: Tables, out_dir: str, keep_validated: bool = True) -> tuple[DataFrame | None, DataFrame]:
    """Write the change feed (and, when kept, the validated actions); return them read back.

    Jobs that need only the feed skip writing the validated actions; the
    feed itself is always written once, since every output of a job reads it.
    """
    spark = t.spark
    if keep_validated:
        validated = write_validated(t, out_dir)
        accepted = validated.filter(F.col("outcome") == "accepted")
    else:
        validated, accepted = None, validated_actions(t).filter(F.col("reject_reason").isNull())
    cpath = write_table(votelog.vote_changes(accepted, t.poll_votes), f"{out_dir}/vote_changes")
    return validated, spark.read.parquet(cpath)


def unwritten_feed(t: Tables, actions: DataFrame, votes: DataFrame) -> DataFrame:
    """The change feed of ``actions`` on ``votes``, for jobs that read it once."""
    return votelog.vote_changes(validated_actions(t, actions).filter(F.col("reject_reason").isNull()), votes)


def ingest_vote_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the landed actions with the declared schema, drop retried copies, validate, split the outcome."""
    t = Tables(spark, tables_dir)
    return write_validated(t, out_dir or run_folder(spark, "ingest_vote_actions")).select(*INGEST_COLUMNS)


def vote_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The effective change feed of the accepted vote log."""
    t = Tables(spark, tables_dir)
    _, changes = change_feed(t, out_dir or run_folder(spark, "vote_changes"), keep_validated=False)
    return changes.select(*CHANGE_COLUMNS)


def folded_votes(t: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The change feed (written) and the current votes after it, for reports that need no new table version."""
    _, changes = change_feed(t, out_dir, keep_validated=False)
    return changes, votelog.fold_votes(t.poll_votes, changes)


def apply_log(t: Tables, out_dir: str) -> dict[str, DataFrame]:
    """Apply the accepted log: new votes, recounted answers, bumped polls, committed together."""
    _, changes = change_feed(t, out_dir, keep_validated=False)
    new_votes = votelog.fold_votes(t.poll_votes, changes)
    answers = tally.recount_answers(t.poll_answers, new_votes).withColumn("vote_count", F.col("vote_count").cast("int"))
    polls = votelog.bump_polls(t.polls, votelog.effective_touches(changes))
    write_tables_together(out_dir, {"poll_votes": new_votes, "poll_answers": answers, "polls": polls})
    return {name: read_committed(t.spark, out_dir, name) for name in ("poll_votes", "poll_answers", "polls")} | {
        "vote_changes": changes}


def apply_vote_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the accepted vote log and return the new current votes."""
    t = Tables(spark, tables_dir)
    out = apply_log(t, out_dir or run_folder(spark, "apply_vote_log"))
    return out["poll_votes"].select(*SCHEMAS["poll_votes"].fieldNames())


def unscored_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls whose score must be recalculated after effective vote changes."""
    t = Tables(spark, tables_dir)
    changes = unwritten_feed(t, t.vote_actions, t.poll_votes)
    return votelog.unscored_polls(changes)


def story_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity-story update time and new-vote count per enabled poll."""
    t = Tables(spark, tables_dir)
    changes = unwritten_feed(t, t.vote_actions, t.poll_votes)
    return votelog.story_updates(t.polls, changes)


def activity_stories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity story of each enabled poll with its author, group and vote total after the log; written."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "activity_stories")
    changes, new_votes = folded_votes(t, out_dir)
    stories = votelog.story_updates(t.polls, changes)
    totals = tally.poll_totals(tally.vote_counts(t.poll_answers, new_votes)).select("poll_id", "total_votes")
    authors = t.site_users.select(F.col("user_id").alias("primary_user_id"),
                                  F.coalesce("display_name", "username").alias("author_name"))
    groups = t.community_groups.select("group_id", F.col("name").alias("group_name"))
    out = (stories.join(t.polls.select("poll_id", F.col("author_user_id").alias("primary_user_id"), "group_id"),
                        "poll_id")
           .join(authors, "primary_user_id", "left").join(groups, "group_id", "left")
           .join(totals, "poll_id", "left")
           .select("poll_id", "last_update_utc", "new_votes", "primary_user_id", "author_name", "group_id", "group_name",
                   F.coalesce("total_votes", F.lit(0)).cast("bigint").alias("total_votes")))
    return spark.read.parquet(write_table(out, f"{out_dir}/activity_stories"))


def group_activity_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every group's stories, latest first, with the users who made them; written.

    A story is credited to the first user who added the poll, whoever its
    author is after later edits.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "group_activity_feeds")
    outcomes = edit_outcomes(t.poll_edits, t.polls, t.community_groups, t.site_users, t.permission_grants)
    outcomes = spark.read.parquet(write_table(outcomes, f"{out_dir}/edit_outcomes"))
    added = outcomes.filter("creates and reject_reason is null").select(
        "poll_id", F.col("edit_id").alias("created_edit_id"), "author_user_id", F.col("submitted_utc").alias("created_utc"))
    updates = votelog.story_updates(t.polls, unwritten_feed(t, t.vote_actions, t.poll_votes))
    known = (t.polls.join(updates.select("poll_id", "last_update_utc"), "poll_id")
             .select("poll_id", F.lit(None).cast("bigint").alias("created_edit_id"), "author_user_id", "created_utc", "last_update_utc"))
    stories = votelog.stories_with_actors(known.unionByName(added.withColumn("last_update_utc", F.col("created_utc"))),
                                          edited_polls(t.polls, outcomes), t.site_users, t.community_groups)
    order = [F.desc("last_update_utc"), F.asc_nulls_first("created_edit_id"), F.asc("poll_id")]
    feeds = numbered(stories, order, "group_id").select(
        "group_id", "position", "poll_id", "created_edit_id", "name", "last_update_utc", "actors", "primary_user_id", "primary_user_name")
    return spark.read.parquet(write_table(feeds, f"{out_dir}/group_activity_feeds"))


def daily_vote_activity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per group and UTC day: created, changed, withdrawn, repeated and rejected vote actions."""
    t = Tables(spark, tables_dir)
    validated, changes = change_feed(t, out_dir or run_folder(spark, "daily_vote_activity"))
    return votelog.daily_activity(validated, changes)


def hourly_vote_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and hour: effective creates, changes and withdrawals, for spotting trending polls."""
    t = Tables(spark, tables_dir)
    changes = unwritten_feed(t, t.vote_actions, t.poll_votes)
    return votelog.hourly_velocity(changes)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and arrival day: actions, late ones (arrived after a later action of the same key), worst delay."""
    t = Tables(spark, tables_dir)
    return votelog.late_arrivals(votelog.distinct_actions(t.vote_actions))


def results_at_close(spark: SparkSession, tables_dir: str, from_utc: str = DEFAULT_FROM, to_utc: str = DEFAULT_TO) -> DataFrame:
    """Final count and share per answer of polls whose voting closed in [from_utc, to_utc)."""
    from voxtally.functions.visibility import ts_lit
    t = Tables(spark, tables_dir)
    closed = t.polls.filter((F.col("voting_end_utc") >= ts_lit(from_utc)) & (F.col("voting_end_utc") < ts_lit(to_utc)))
    answers = t.poll_answers.join(closed.select("poll_id"), "poll_id", "left_semi")
    actions, votes = (rows.join(closed.select("poll_id"), "poll_id", "left_semi") for rows in (t.vote_actions, t.poll_votes))
    counts = tally.vote_counts(answers, votelog.fold_votes(votes, unwritten_feed(t, actions, votes))).withColumnRenamed("vote_count", "final_count")
    shares = tally.answer_shares(counts.withColumnRenamed("final_count", "vote_count"), closed)
    return (shares.join(closed.select("poll_id", "voting_end_utc"), "poll_id")
            .select("poll_id", "answer_id", "voting_end_utc", F.col("vote_count").alias("final_count"), "poll_total",
                    "percent"))


# The vote log stated in SQL: distinct actions, validation in rule order, the change feed and the new votes.
VOTE_LOG_SQL = """
va as (select distinct on (action_id) * from vote_actions order by action_id),
ing as (
  select a.action_id, a.action_utc, a.received_utc, a.poll_id, a.user_id, a.answer_id, a.action, p.group_id,
    case
      when a.action not in ('vote', 'delete') or (a.action = 'vote' and a.answer_id is null) then 'malformed'
      when p.poll_id is null then 'poll_missing'
      when p.voting_end_utc is not null and p.voting_end_utc < a.action_utc then 'voting_ended'
      when a.action = 'vote' and not exists (
        select 1 from poll_answers x where x.poll_id = a.poll_id and x.answer_id = a.answer_id) then 'answer_not_on_poll'
      when not exists (select 1 from community_groups g where g.group_id = p.group_id) then 'group_missing'
      when coalesce((select u.is_system from site_users u where u.user_id = a.user_id), false)
        or not exists (select 1 from permission_grants r where r.permission = 'Group_ReadGroup'
                       and r.group_id = p.group_id and (r.user_id = a.user_id or r.user_id is null)) then 'no_permission'
    end as reject_reason
  from va a left join polls p on p.poll_id = a.poll_id),
seq as (
  select i.*, v.answer_id as start_answer,
    row_number() over w as rn,
    lag(case when i.action = 'vote' then i.answer_id end) over w as prev_after
  from (select * from ing where reject_reason is null) i
  left join poll_votes v on v.poll_id = i.poll_id and v.user_id = i.user_id
  window w as (partition by i.poll_id, i.user_id order by i.action_utc, i.action_id)),
ch as (
  select *, case when rn = 1 then start_answer else prev_after end as old_answer_id,
    case when action = 'vote' then answer_id end as new_answer_id from seq),
chg as (
  select action_id, poll_id, user_id, action_utc, group_id,
    case when action = 'vote' and old_answer_id is null then 'create'
         when action = 'vote' and old_answer_id = answer_id then 'noop'
         when action = 'vote' then 'update'
         when old_answer_id is not null then 'delete'
         else 'noop' end as op,
    old_answer_id, new_answer_id
  from ch),
eff as (select * from chg where op <> 'noop'),
lastk as (
  select * from (
    select *, row_number() over (partition by poll_id, user_id order by action_utc desc, action_id desc) as k from eff)
  where k = 1),
lc as (select poll_id, user_id, max(action_utc) as last_create from eff where op = 'create' group by poll_id, user_id),
newv as (
  select v.poll_id, v.user_id, v.answer_id, v.created_utc, v.last_updated_utc from poll_votes v
  where not exists (select 1 from lastk k where k.poll_id = v.poll_id and k.user_id = v.user_id)
  union all
  select k.poll_id, k.user_id, k.new_answer_id as answer_id, coalesce(lc.last_create, v.created_utc) as created_utc,
    k.action_utc as last_updated_utc
  from lastk k left join lc on lc.poll_id = k.poll_id and lc.user_id = k.user_id
  left join poll_votes v on v.poll_id = k.poll_id and v.user_id = k.user_id
  where k.op <> 'delete')
"""

INGEST_VOTE_ACTIONS_SQL = "with " + VOTE_LOG_SQL + """
select action_id, action_utc, received_utc, poll_id, user_id, answer_id, action, reject_reason from ing
"""

VOTE_CHANGES_SQL = "with " + VOTE_LOG_SQL + """
select action_id, poll_id, user_id, action_utc, op, old_answer_id, new_answer_id from chg
"""

APPLY_VOTE_LOG_SQL = "with " + VOTE_LOG_SQL + """
select poll_id, user_id, answer_id, created_utc, last_updated_utc from newv
"""

UNSCORED_POLLS_SQL = "with " + VOTE_LOG_SQL + """
select poll_id, count(*) as changes, max(action_utc) as last_change_utc from eff group by poll_id
"""

STORY_UPDATES_SQL = "with " + VOTE_LOG_SQL + """,
cr as (select poll_id, count(*) as n, max(action_utc) as last from chg where op = 'create' group by poll_id)
select p.poll_id, greatest(p.created_utc, coalesce(cr.last, p.created_utc)) as last_update_utc,
  coalesce(cr.n, 0) as new_votes
from polls p left join cr on cr.poll_id = p.poll_id where p.is_enabled
"""

ACTIVITY_STORIES_SQL = "with " + VOTE_LOG_SQL + """,
cr as (select poll_id, count(*) as n, max(action_utc) as last from chg where op = 'create' group by poll_id),
tv as (
  select a.poll_id, count(*) as n from poll_answers a join newv v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.poll_id)
select p.poll_id, greatest(p.created_utc, coalesce(cr.last, p.created_utc)) as last_update_utc,
  coalesce(cr.n, 0) as new_votes, p.author_user_id as primary_user_id,
  coalesce(u.display_name, u.username) as author_name, p.group_id, g.name as group_name,
  coalesce(tv.n, 0) as total_votes
from polls p left join cr on cr.poll_id = p.poll_id left join site_users u on u.user_id = p.author_user_id
left join community_groups g on g.group_id = p.group_id left join tv on tv.poll_id = p.poll_id
where p.is_enabled
"""

DAILY_VOTE_ACTIVITY_SQL = "with " + VOTE_LOG_SQL + """,
k as (
  select group_id, action_utc, 'rejected' as kind from ing where reject_reason is not null
  union all select group_id, action_utc, op from chg)
select group_id, cast(timezone('UTC', action_utc) as date) as day,
  count(*) filter (where kind = 'create') as creates, count(*) filter (where kind = 'update') as updates,
  count(*) filter (where kind = 'delete') as deletes, count(*) filter (where kind = 'noop') as noops,
  count(*) filter (where kind = 'rejected') as rejected
from k group by group_id, day
"""

RESULTS_AT_CLOSE_SQL = "with " + VOTE_LOG_SQL + """,
cl as (select poll_id, voting_end_utc from polls
       where voting_end_utc >= timestamptz '2026-04-01 00:00:00+00' and voting_end_utc < timestamptz '2026-06-01 00:00:00+00'),
c as (
  select a.answer_id, a.poll_id, cl.voting_end_utc, count(v.poll_id) as final_count
  from poll_answers a join cl on cl.poll_id = a.poll_id
  left join newv v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id, cl.voting_end_utc),
t as (select *, sum(final_count) over (partition by poll_id)::bigint as poll_total from c)
select poll_id, answer_id, voting_end_utc, final_count, poll_total,
  case when poll_total = 0 then 0 else floor((final_count::double / poll_total::double) * 100.0) end::bigint as percent
from t
"""

VOTE_EVENTS_SQL = "with " + VOTE_LOG_SQL + """
select action_id, case op when 'create' then 'AfterCreate' when 'update' then 'AfterUpdate' else 'AfterDelete' end as event,
  poll_id, user_id, case when op = 'delete' then old_answer_id else new_answer_id end as answer_id, action_utc as last_updated_utc
from eff
"""

LIVE_TALLIES_SQL = "with " + VOTE_LOG_SQL + """
select a.answer_id, a.poll_id, count(v.poll_id) as vote_count
from poll_answers a left join newv v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
group by a.answer_id, a.poll_id
"""

HOURLY_VOTE_VELOCITY_SQL = "with " + VOTE_LOG_SQL + """
select poll_id, date_trunc('hour', timezone('UTC', action_utc)) as hour_utc,
  count(*) filter (where op = 'create') as creates, count(*) filter (where op = 'update') as updates,
  count(*) filter (where op = 'delete') as deletes
from chg where op <> 'noop' group by 1, 2
"""

LATE_ARRIVALS_REPORT_SQL = """
with va as (select distinct * from vote_actions),
f as (
  select *, coalesce(min(received_utc) over (partition by poll_id, user_id order by action_utc, action_id
                                            rows between 1 following and unbounded following) < received_utc, false)
    as late
  from va)
select client, cast(timezone('UTC', received_utc) as date) as day, count(*) as actions,
  count(*) filter (where late) as late_actions,
  max((epoch_us(received_utc) - epoch_us(action_utc)) / 1000000.0) as max_delay_seconds
from f group by 1, 2
"""


def answer_tally_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, the votes that each answer gained and lost and its count at the end of the day."""
    t = Tables(spark, tables_dir)
    changes = unwritten_feed(t, t.vote_actions, t.poll_votes)
    return votelog.tally_history(changes, tally.vote_counts(t.poll_answers, t.poll_votes))


ANSWER_TALLY_HISTORY_SQL = "with " + VOTE_LOG_SQL + """,
d as (
  select poll_id, new_answer_id as answer_id, action_utc::date as day, 1 as g, 0 as l from chg where op in ('create', 'update')
  union all
  select poll_id, old_answer_id, action_utc::date, 0, 1 from chg where op in ('update', 'delete')),
n as (select a.answer_id, a.poll_id, count(v.poll_id) as n
      from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
      group by a.answer_id, a.poll_id)
select d.answer_id, day, d.poll_id, sum(g)::bigint as gained, sum(l)::bigint as lost,
  (n.n + sum(sum(g) - sum(l)) over (partition by d.poll_id, d.answer_id order by day))::bigint as closing_count
from d join n on n.poll_id = d.poll_id and n.answer_id = d.answer_id group by d.answer_id, day, d.poll_id, n.n
"""
