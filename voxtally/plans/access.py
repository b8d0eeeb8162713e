"""Permission jobs: who may read, vote on, moderate and review which polls.

The requested (user, poll) pairs are the ones the site actually sees: every
pair of the vote log and of the comments whose poll exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators import access
from voxtally.sources.tables import Tables

DEFAULT_AS_OF = "2026-05-01T00:00:00Z"


def _pairs(t: Tables) -> DataFrame:
    return access.requested_pairs(t.polls, t.vote_actions, t.poll_comments)


def readable_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested pairs whose user may read the poll's group."""
    t = Tables(spark, tables_dir)
    return access.readable(_pairs(t), t.permission_grants)


PAIRS_SQL = """
pairs as (
  select distinct r.user_id, r.poll_id, p.group_id, p.voting_end_utc
  from (select user_id, poll_id from vote_actions union select user_id, poll_id from poll_comments) r
  join polls p on p.poll_id = r.poll_id),
readers as (select group_id, user_id from permission_grants where permission = 'Group_ReadGroup'),
mods as (select group_id, user_id from permission_grants where permission = 'Group_ModifyGroup' and user_id is not null)
"""

READABLE_POLLS_SQL = "with " + PAIRS_SQL + """
select user_id, poll_id from pairs x
where exists (select 1 from readers r where r.group_id = x.group_id and (r.user_id = x.user_id or r.user_id is null))
"""


def votable_polls(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Requested pairs whose user may vote now: reads the group, no system account, voting open."""
    t = Tables(spark, tables_dir)
    return access.votable(_pairs(t), t.permission_grants, t.site_users, as_of)


VOTABLE_POLLS_SQL = "with " + PAIRS_SQL + """
select user_id, poll_id from pairs x
where exists (select 1 from readers r where r.group_id = x.group_id and (r.user_id = x.user_id or r.user_id is null))
  and not coalesce((select is_system from site_users u where u.user_id = x.user_id), false)
  and (x.voting_end_utc is null or x.voting_end_utc >= timestamptz '2026-05-01 00:00:00+00')
"""


def editable_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested pairs whose user moderates the poll's group."""
    t = Tables(spark, tables_dir)
    return access.editable(_pairs(t), t.permission_grants)


EDITABLE_POLLS_SQL = "with " + PAIRS_SQL + """
select user_id, poll_id from pairs x
where exists (select 1 from mods m where m.group_id = x.group_id and m.user_id = x.user_id)
"""


def comment_permissions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each poll's author may do with the comments on it."""
    t = Tables(spark, tables_dir)
    return access.comment_permissions(t.poll_comments, t.polls, t.permission_grants, t.site_users, as_of)


COMMENT_PERMISSIONS_SQL = """
with readers as (select group_id, user_id from permission_grants where permission = 'Group_ReadGroup'),
mods as (select group_id, user_id from permission_grants where permission = 'Group_ModifyGroup' and user_id is not null),
x as (
  select c.comment_id, c.poll_id, p.author_user_id as viewer_user_id, c.user_id as commenter, p.voting_end_utc,
    exists (select 1 from readers r where r.group_id = p.group_id
            and (r.user_id = p.author_user_id or r.user_id is null)) as can_read,
    exists (select 1 from mods m where m.group_id = p.group_id and m.user_id = p.author_user_id) as can_mod,
    coalesce((select is_system from site_users u where u.user_id = p.author_user_id), false) as sys
  from poll_comments c join polls p on p.poll_id = c.poll_id)
select comment_id, poll_id, viewer_user_id, can_read,
  can_read and not sys and (voting_end_utc is null or voting_end_utc >= timestamptz '2026-05-01 00:00:00+00')
    as can_create,
  viewer_user_id = commenter or can_mod as can_edit,
  viewer_user_id = commenter or can_mod as can_delete
from x
"""


def review_board_users(spark: SparkSession, tables_dir: str, per_role: int = 100) -> DataFrame:
    """Per poll, the users reviewing abuse appeals in its group (at most ``per_role`` per role)."""
    t = Tables(spark, tables_dir)
    return access.review_board(t.polls, t.permission_grants, per_role)


REVIEW_BOARD_USERS_SQL = """
with roles as (select distinct group_id, role_id from permission_grants where permission = 'Group_ReviewAbuseAppeals'),
members as (select distinct role_id, user_id from permission_grants where user_id is not null),
ranked as (select role_id, user_id, row_number() over (partition by role_id order by user_id) as rn from members),
board as (select distinct r.group_id, k.user_id from roles r join ranked k on k.role_id = r.role_id where k.rn <= 100)
select distinct p.poll_id, b.user_id from polls p join board b on b.group_id = p.group_id
"""


def poll_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who may vote in each poll's group, how many did."""
    t = Tables(spark, tables_dir)
    return access.turnout(t.polls, t.poll_votes, t.site_users, t.permission_grants)


POLL_TURNOUT_SQL = """
with people as (select user_id from site_users where not is_system),
readers as (
  select distinct g.group_id, p.user_id from permission_grants g join people p on g.user_id = p.user_id or g.user_id is null
  where g.permission = 'Group_ReadGroup'),
sizes as (select group_id, count(*) as n from readers group by group_id),
voters as (
  select v.poll_id, count(r.user_id) as n, count(*) - count(r.user_id) as others
  from (select distinct poll_id, user_id from poll_votes) v join polls p on p.poll_id = v.poll_id
  left join readers r on r.group_id = p.group_id and r.user_id = v.user_id group by v.poll_id)
select p.poll_id, p.group_id, coalesce(s.n, 0) as eligible_users, coalesce(v.n, 0) as voters, coalesce(v.others, 0) as other_voters,
  coalesce(v.n, 0) / s.n::double as turnout
from polls p left join sizes s on s.group_id = p.group_id left join voters v on v.poll_id = p.poll_id
"""
