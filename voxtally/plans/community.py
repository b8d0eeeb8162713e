"""Community dashboard jobs: group roll-ups, activity summaries and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators import community
from voxtally.operators.votelog import distinct_actions
from voxtally.sources.tables import Tables


def group_subtree_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled polls and votes of each group together with all its descendant groups."""
    t = Tables(spark, tables_dir)
    return community.subtree_totals(t.community_groups, t.polls, t.poll_answers, t.poll_votes)


GROUP_SUBTREE_TOTALS_SQL = """
with recursive walk(group_id, node, distance, seen) as (
  select group_id, group_id, 0, [group_id] from community_groups
  union all
  select w.group_id, g.parent_group_id, w.distance + 1, list_append(w.seen, g.parent_group_id)
  from walk w join community_groups g on g.group_id = w.node
  where g.parent_group_id is not null and g.parent_group_id in (select group_id from community_groups)
    and not list_contains(w.seen, g.parent_group_id)),
anc as (select group_id, node as ancestor_id, distance from walk where distance > 0),
shape as (select group_id, max(distance) as depth, arg_max(ancestor_id, distance) as root from anc group by group_id),
ep as (select poll_id, group_id from polls where is_enabled and group_id in (select group_id from community_groups)),
pv as (select v.poll_id, count(*) as n from poll_votes v
       join poll_answers a on a.poll_id = v.poll_id and a.answer_id = v.answer_id group by v.poll_id),
own as (select ep.group_id, count(*) as p, coalesce(sum(pv.n), 0) as v from ep left join pv on pv.poll_id = ep.poll_id
        group by ep.group_id),
tg as (select group_id, ancestor_id as target from anc union all select group_id, group_id from community_groups),
rolled as (select tg.target, sum(own.p) as sp, sum(own.v) as sv from own join tg on tg.group_id = own.group_id
           group by tg.target)
select g.group_id, coalesce(s.depth, 0)::integer as depth, coalesce(s.root, g.group_id) as root_group_id,
  coalesce(r.sp, 0)::bigint as subtree_polls, coalesce(r.sv, 0)::bigint as subtree_votes
from community_groups g left join shape s on s.group_id = g.group_id left join rolled r on r.target = g.group_id
"""


def group_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: polls, enabled polls, answers, votes, voters, comments and likes."""
    t = Tables(spark, tables_dir)
    return community.group_activity(t.polls, t.poll_answers, t.poll_votes, t.poll_comments, t.poll_likes)


GROUP_ACTIVITY_SUMMARY_SQL = """
with pg as (select poll_id, group_id from polls),
mv as (select v.* from poll_votes v join poll_answers a on a.poll_id = v.poll_id and a.answer_id = v.answer_id),
b as (select group_id, count(*) as polls, count(*) filter (where is_enabled) as enabled_polls from polls group by 1),
a as (select pg.group_id, count(*) as n from poll_answers x join pg on pg.poll_id = x.poll_id group by 1),
v as (select pg.group_id, count(*) as n, count(distinct mv.user_id) as u from mv join pg on pg.poll_id = mv.poll_id
      group by 1),
c as (select pg.group_id, count(*) as n from poll_comments x join pg on pg.poll_id = x.poll_id group by 1),
l as (select pg.group_id, count(*) as n from (select distinct poll_id, user_id from poll_likes) x
      join pg on pg.poll_id = x.poll_id group by 1)
select b.group_id, b.polls, b.enabled_polls, coalesce(a.n, 0) as answers, coalesce(v.n, 0) as votes,
  coalesce(v.u, 0) as voters, coalesce(c.n, 0) as comments, coalesce(l.n, 0) as likes
from b left join a on a.group_id = b.group_id left join v on v.group_id = b.group_id
left join c on c.group_id = b.group_id left join l on l.group_id = b.group_id
"""


def user_vote_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: polls voted, groups reached, first vote and latest change."""
    t = Tables(spark, tables_dir)
    return community.user_summary(t.poll_votes, t.polls)


USER_VOTE_SUMMARY_SQL = """
select v.user_id, count(*) as polls_voted, count(distinct p.group_id) as groups, min(v.created_utc) as first_vote_utc,
  max(v.last_updated_utc) as last_change_utc
from poll_votes v join polls p on p.poll_id = v.poll_id group by v.user_id
"""


def approx_distinct_voters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users acting on each group's polls over the whole vote log."""
    t = Tables(spark, tables_dir)
    return community.approx_voters(t.vote_actions, t.polls, rsd)


EXACT_DISTINCT_VOTERS_SQL = """
select p.group_id, count(distinct a.user_id) as voters from vote_actions a join polls p on p.poll_id = a.poll_id
group by p.group_id
"""


def action_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate arrival-delay quantiles of distinct vote actions per client."""
    t = Tables(spark, tables_dir)
    return community.delay_quantiles(distinct_actions(t.vote_actions), accuracy)


ACTION_DELAYS_SQL = """
select client, (epoch_us(received_utc) - epoch_us(action_utc)) / 1000000.0 as delay
from (select distinct on (action_id) * from vote_actions order by action_id)
"""


def related_polls(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """For each enabled poll, up to ``size`` public polls that share most of its voters."""
    t = Tables(spark, tables_dir)
    return community.related_polls(t.polls, t.poll_votes, t.permission_grants, size)


RELATED_POLLS_SQL = """
with e as (select poll_id, group_id from polls where is_enabled),
v as (select distinct v.poll_id, v.user_id, e.group_id from poll_votes v join e on e.poll_id = v.poll_id),
n as (select poll_id, count(*) as n from v group by poll_id),
c as (select a.poll_id, b.poll_id as related_poll_id, count(*) as common_voters
      from v a join v b on b.user_id = a.user_id and b.poll_id <> a.poll_id
      where b.group_id in (select group_id from permission_grants where permission = 'Group_ReadGroup' and user_id is null)
      group by a.poll_id, b.poll_id),
s as (select c.*, common_voters::double / (a.n + b.n - common_voters) as similarity
      from c join n a on a.poll_id = c.poll_id join n b on b.poll_id = c.related_poll_id)
select * from (
  select poll_id, row_number() over (partition by poll_id order by similarity desc, common_voters desc, related_poll_id)
    as position, related_poll_id, common_voters, similarity from s) where position <= 10
"""
