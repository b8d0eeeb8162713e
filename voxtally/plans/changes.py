"""Change-set jobs: cascading deletes, answer diffs, moderation verdicts and user merges.

Each job computes the new tables as DataFrames, writes them as one
committed change set in its run folder (all tables or none), and returns
its report read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.visibility import ts_lit
from voxtally.operators import changes
from voxtally.operators.merges import apply_merges, check_merges
from voxtally.operators.tally import recount_answers
from voxtally.session import run_folder
from voxtally.sources.sinks import read_committed, write_table, write_tables_together
from voxtally.sources.tables import Tables

DEFAULT_TS = "2026-06-01T00:00:00Z"


def _int_tally(answers: DataFrame) -> DataFrame:
    """Answers as stored: the tally column keeps its declared int type."""
    return answers.withColumn("vote_count", F.col("vote_count").cast("int"))


def _commit(out_dir: str, polls: DataFrame, answers: DataFrame, votes: DataFrame, report: DataFrame,
            report_name: str) -> DataFrame:
    spark = report.sparkSession
    report_path = write_table(report, f"{out_dir}/{report_name}")
    write_tables_together(out_dir, {"polls": polls, "poll_answers": _int_tally(answers), "poll_votes": votes})
    return spark.read.parquet(report_path)


def delete_polls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purge all disabled polls with their answers and votes."""
    t = Tables(spark, tables_dir)
    ids = t.polls.filter(~F.col("is_enabled")).select("poll_id")
    p, a, v, report = changes.delete_polls(t.polls, t.poll_answers, t.poll_votes, ids)
    return _commit(out_dir or run_folder(spark, "delete_polls"), p, a, v, report, "deleted_polls")


DELETE_POLLS_SQL = """
select p.poll_id,
  (select count(*) from poll_answers a where a.poll_id = p.poll_id) as answers_removed,
  (select count(*) from poll_votes v where v.poll_id = p.poll_id) as votes_removed
from polls p where not p.is_enabled
"""


def delete_groups_cascade(spark: SparkSession, tables_dir: str, group_ids: list[int] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Delete the polls of removed groups (by default: groups no longer in the groups table) and every orphan."""
    t = Tables(spark, tables_dir)
    if group_ids is None:
        gids = changes.missing_groups(t.polls, t.community_groups)
    else:
        gids = spark.createDataFrame([(int(g),) for g in group_ids], "group_id bigint")
    p, a, v, report = changes.delete_groups(t.polls, t.poll_answers, t.poll_votes, gids)
    return _commit(out_dir or run_folder(spark, "delete_groups_cascade"), p, a, v, report, "removed_items")


DELETE_GROUPS_CASCADE_SQL = """
with gids as (select distinct group_id from polls where group_id not in (select group_id from community_groups)),
rem as (select poll_id from polls where group_id in (select group_id from gids)),
alive as (select poll_id from polls where poll_id not in (select poll_id from rem))
select 'poll' as kind, poll_id, null::varchar as answer_id, null::bigint as user_id from rem
union all
select 'answer', poll_id, answer_id, null from poll_answers where poll_id not in (select poll_id from alive)
union all
select 'vote', poll_id, answer_id, user_id from poll_votes where poll_id not in (select poll_id from alive)
"""


def answer_changeset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff every submitted answer set against its poll's stored answers."""
    t = Tables(spark, tables_dir)
    return changes.answer_changeset(t.poll_edits, t.poll_answers)


CHANGESET_SQL = """
e as (select edit_id, poll_id, actor_user_id, answers from poll_edits where poll_id is not null and answers is not null),
el as (
  select e.edit_id, e.poll_id, e.actor_user_id, i::integer as position, e.answers[i].answer_id as answer_id,
    e.answers[i].name as name
  from e, unnest(range(1, len(e.answers) + 1)) as r(i)),
cs as (
  select edit_id, poll_id, position, case when answer_id = 'NEW' then null else answer_id end as answer_id, name,
    case when answer_id = 'NEW' then 'create'
         when exists (select 1 from poll_answers a where a.poll_id = el.poll_id and a.answer_id = el.answer_id)
           then 'update'
         else 'unknown' end as op
  from el
  union all
  select e.edit_id, e.poll_id, null::integer, a.answer_id, a.name, 'delete'
  from e join poll_answers a on a.poll_id = e.poll_id
  where not exists (select 1 from el where el.edit_id = e.edit_id and el.answer_id = a.answer_id))
"""

ANSWER_CHANGESET_SQL = "with " + CHANGESET_SQL + "select edit_id, poll_id, position, answer_id, name, op from cs"


def delete_answers(spark: SparkSession, tables_dir: str, ts: str = DEFAULT_TS, out_dir: str | None = None) -> DataFrame:
    """Remove the answers editors dropped, with their votes; recount the rest and bump the touched polls."""
    t = Tables(spark, tables_dir)
    ids = (changes.answer_changeset(t.poll_edits, t.poll_answers).filter(F.col("op") == "delete")
           .select("answer_id"))
    p, a, v, report = changes.delete_answers(t.polls, t.poll_answers, t.poll_votes, ids, ts_lit(ts))
    return _commit(out_dir or run_folder(spark, "delete_answers"), p, a, v, report, "deleted_answers")


DELETE_ANSWERS_SQL = "with " + CHANGESET_SQL + """
select a.answer_id, a.poll_id,
  (select count(*) from poll_votes v where v.poll_id = a.poll_id and v.answer_id = a.answer_id) as votes_removed
from poll_answers a where a.answer_id in (select answer_id from cs where op = 'delete')
"""


def delete_votes(spark: SparkSession, tables_dir: str, ts: str = DEFAULT_TS, out_dir: str | None = None) -> DataFrame:
    """Remove votes pointing at no answer of their poll, recount, and bump the polls that lost votes."""
    t = Tables(spark, tables_dir)
    p, a, v, report = changes.delete_stray_votes(t.polls, t.poll_answers, t.poll_votes, ts_lit(ts))
    return _commit(out_dir or run_folder(spark, "delete_votes"), p, a, v, report, "deleted_votes")


DELETE_VOTES_SQL = """
select poll_id, user_id, answer_id from poll_votes v
where not exists (select 1 from poll_answers a where a.poll_id = v.poll_id and a.answer_id = v.answer_id)
"""


def validate_answer_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each submitted answer: name, poll, group, and that the editor is the author or a moderator."""
    t = Tables(spark, tables_dir)
    return changes.validate_answer_edits(t.poll_edits, t.polls, t.community_groups, t.permission_grants)


VALIDATE_ANSWER_EDITS_SQL = "with " + CHANGESET_SQL + """
select el.edit_id, el.position, el.poll_id, el.answer_id,
  case when el.name is null or el.name = '' then 'name_missing'
       when p.poll_id is null then 'poll_missing'
       when not exists (select 1 from community_groups g where g.group_id = p.group_id) then 'group_missing'
       when el.actor_user_id <> p.author_user_id and not exists (
         select 1 from permission_grants m where m.permission = 'Group_ModifyGroup' and m.group_id = p.group_id
         and m.user_id = el.actor_user_id) then 'not_author'
  end as reject_reason
from el left join polls p on p.poll_id = el.poll_id
"""


def single_spaces(name: Column) -> Column:
    """``name`` with each run of white space as one blank, and none at its ends."""
    return F.trim(F.regexp_replace(name, r"[ \t\n\r]+", " "))


def apply_answer_hooks(spark: SparkSession, tables_dir: str, hooks: changes.AnswerHooks | None = None) -> DataFrame:
    """The valid submitted answers with the names they are stored with after ``hooks`` (by default: tidy white space)."""
    t = Tables(spark, tables_dir)
    if hooks is None:
        hooks = changes.AnswerHooks()
        for event in hooks.EVENTS.values():
            hooks.register(event, single_spaces)
    return changes.hooked_answers(t.poll_edits, t.polls, t.poll_answers, t.community_groups, t.permission_grants, hooks)


APPLY_ANSWER_HOOKS_SQL = "with " + CHANGESET_SQL + """
select el.edit_id, el.position, el.poll_id, case when el.answer_id <> 'NEW' then el.answer_id end as answer_id,
  case when el.answer_id = 'NEW' then 'BeforeCreate' else 'BeforeUpdate' end as event, el.name as submitted_name,
  trim(regexp_replace(el.name, '[ \\t\\n\\r]+', ' ', 'g')) as stored_name
from el join polls p on p.poll_id = el.poll_id join community_groups g on g.group_id = p.group_id
where el.name <> '' and (el.answer_id = 'NEW' or exists (
    select 1 from poll_answers a where a.poll_id = el.poll_id and a.answer_id = el.answer_id))
  and (el.actor_user_id = p.author_user_id or exists (
    select 1 from permission_grants m where m.permission = 'Group_ModifyGroup' and m.group_id = p.group_id
    and m.user_id = el.actor_user_id))
"""


def apply_abuse_verdicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply moderation verdicts: suspected disables, cleared re-enables, confirmed deletes with cascade."""
    t = Tables(spark, tables_dir)
    p, a, v, report = changes.apply_verdicts(t.polls, t.poll_answers, t.poll_votes, t.abuse_verdicts)
    return _commit(out_dir or run_folder(spark, "apply_abuse_verdicts"), p, a, v, report, "verdict_outcomes")


APPLY_ABUSE_VERDICTS_SQL = """
with k as (select * from abuse_verdicts where poll_id in (select poll_id from polls)),
c as (select poll_id, bool_or(verdict = 'confirmed') as conf from k group by poll_id),
l as (select * from (
  select *, row_number() over (partition by poll_id order by decided_utc desc, verdict_id desc) as rn from k) where rn = 1)
select p.poll_id, c.conf as is_deleted,
  case when c.conf then null when l.verdict = 'suspected' then false when l.verdict = 'cleared' then true
       else p.is_enabled end as is_enabled,
  case when c.conf then null else greatest(p.last_updated_utc, l.decided_utc) end as last_updated_utc
from polls p join c on c.poll_id = p.poll_id join l on l.poll_id = p.poll_id
"""


def merge_users(spark: SparkSession, tables_dir: str, user_map: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Merge old accounts into new ones given a map (old_user_id, new_user_id); returns the new votes."""
    t = Tables(spark, tables_dir)
    changes.check_user_map(user_map)
    p, a, v = changes.merge_users(t.polls, t.poll_answers, t.poll_votes, user_map)
    out_dir = out_dir or run_folder(spark, "merge_users")
    write_tables_together(out_dir, {"polls": p, "poll_answers": _int_tally(a), "poll_votes": v})
    return read_committed(spark, out_dir, "poll_votes")


def merge_vote_conflicts(spark: SparkSession, tables_dir: str, user_map: DataFrame) -> DataFrame:
    """Polls where both an old account and the account it merges into have voted."""
    t = Tables(spark, tables_dir)
    return changes.merge_conflicts(t.poll_votes, user_map)


def apply_answer_edits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each poll's last fully valid answer edit: creates, renames and deletes with their votes."""
    t = Tables(spark, tables_dir)
    p, a, v, report = changes.apply_answer_edits(t.polls, t.poll_answers, t.poll_votes, t.poll_edits,
                                                 t.community_groups, t.permission_grants)
    return _commit(out_dir or run_folder(spark, "apply_answer_edits"), p, a, v, report, "answer_changes")


def apply_user_merges(spark: SparkSession, tables_dir: str, merges: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Apply a series of merges (old_user_id, new_user_id, merged_utc) in order; returns the new votes.

    The new votes, polls and recounted answers are committed together.
    """
    t = Tables(spark, tables_dir)
    check_merges(merges)
    p, v = apply_merges(t.polls, t.poll_votes, merges)
    out_dir = out_dir or run_folder(spark, "apply_user_merges")
    v = spark.read.parquet(write_table(v, f"{out_dir}/merged_votes"))
    write_tables_together(out_dir, {"polls": p, "poll_answers": _int_tally(recount_answers(t.poll_answers, v)), "poll_votes": v})
    return read_committed(spark, out_dir, "poll_votes")
