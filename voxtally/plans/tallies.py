"""Tally jobs: counts, totals, shares, masked counts, recounts and drift.

Each job takes ``(spark, tables_dir, ...)`` and returns a DataFrame.  The SQL
constants state the same results in plain SQL over the tables (registered
as views under their names); the test suite checks each job against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators import tally
from voxtally.session import run_folder
from voxtally.sources.sinks import read_committed, write_tables_together
from voxtally.sources.tables import Tables

DEFAULT_AS_OF = "2026-05-01T00:00:00Z"


def vote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current votes per answer; answers without votes count 0."""
    t = Tables(spark, tables_dir)
    return tally.vote_counts(t.poll_answers, t.poll_votes)


VOTE_COUNTS_SQL = """
select a.answer_id, a.poll_id, count(v.poll_id) as vote_count
from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
group by a.answer_id, a.poll_id
"""


def total_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: number of answers and the unmasked sum of their counts."""
    t = Tables(spark, tables_dir)
    return tally.total_votes(t.polls, tally.vote_counts(t.poll_answers, t.poll_votes))


TOTAL_VOTES_SQL = """
with c as (
  select a.answer_id, a.poll_id, count(v.poll_id) as n
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id)
select p.poll_id, count(c.answer_id) as answer_count, coalesce(sum(c.n), 0)::bigint as total_votes
from polls p left join c on c.poll_id = p.poll_id group by p.poll_id
"""


def answer_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of the poll's votes per answer, as result bars show it."""
    t = Tables(spark, tables_dir)
    return tally.answer_shares(tally.vote_counts(t.poll_answers, t.poll_votes), t.polls)


ANSWER_SHARES_SQL = """
with c as (
  select a.answer_id, a.poll_id, count(v.poll_id) as vote_count
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  where a.poll_id in (select poll_id from polls)
  group by a.answer_id, a.poll_id),
t as (select *, sum(vote_count) over (partition by poll_id)::bigint as poll_total from c)
select answer_id, poll_id, vote_count, poll_total,
  case when poll_total = 0 then 0 else floor((vote_count::double / poll_total::double) * 100.0) end::bigint as percent,
  greatest(1, case when poll_total = 0 then 0 else floor((vote_count::double / poll_total::double) * 100.0) end)::bigint
    as bar_width
from t
"""


def masked_results(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Counts a web viewer is shown at ``as_of``: zero while results are hidden before the end."""
    t = Tables(spark, tables_dir)
    return tally.masked_counts(tally.vote_counts(t.poll_answers, t.poll_votes), t.polls, as_of, mode="web")


MASKED_RESULTS_SQL = """
with c as (
  select a.answer_id, a.poll_id, count(v.poll_id) as vote_count
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id)
select c.answer_id, c.poll_id, c.vote_count,
  case when h then 0 else c.vote_count end as shown_count, h as is_hidden
from c join (select poll_id, coalesce(hide_results, false) and voting_end_utc is not null
             and voting_end_utc > timestamptz '2026-05-01 00:00:00+00' as h from polls) p on p.poll_id = c.poll_id
"""


def masked_results_as_coded(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Counts the public programming interface shows: hidden once the end has passed (reversed rule)."""
    t = Tables(spark, tables_dir)
    return (tally.masked_counts(tally.vote_counts(t.poll_answers, t.poll_votes), t.polls, as_of, mode="as_coded")
            .drop("is_hidden"))


MASKED_RESULTS_AS_CODED_SQL = """
with c as (
  select a.answer_id, a.poll_id, count(v.poll_id) as vote_count
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id)
select c.answer_id, c.poll_id, c.vote_count, case when h then 0 else c.vote_count end as shown_count
from c join (select poll_id, coalesce(hide_results, false) and voting_end_utc is not null
             and timestamptz '2026-05-01 00:00:00+00' > voting_end_utc as h from polls) p on p.poll_id = c.poll_id
"""


def recount_answer_tallies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recount every answer's stored vote_count and write the answers table as a new version."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "recount_answer_tallies")
    recounted = tally.recount_answers(t.poll_answers, t.poll_votes).withColumn("vote_count", F.col("vote_count").cast("int"))
    write_tables_together(out_dir, {"poll_answers": recounted})
    return read_committed(spark, out_dir, "poll_answers")


RECOUNT_ANSWER_TALLIES_SQL = """
select a.answer_id, a.poll_id, a.name, count(v.poll_id)::integer as vote_count
from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
group by a.answer_id, a.poll_id, a.name
"""


def tally_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose stored vote_count disagrees with a recount."""
    t = Tables(spark, tables_dir)
    return tally.tally_drift(t.poll_answers, t.poll_votes)


TALLY_DRIFT_AUDIT_SQL = """
with c as (
  select a.answer_id, a.poll_id, a.vote_count::bigint as stored, count(v.poll_id) as recounted
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id, a.vote_count)
select answer_id, poll_id, stored, recounted, stored - recounted as drift from c where stored <> recounted
"""


def masked_answer_shares(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Result-bar percentages over the counts a viewer is shown: all zero while a poll hides its results."""
    t = Tables(spark, tables_dir)
    shown = (tally.masked_counts(tally.vote_counts(t.poll_answers, t.poll_votes), t.polls, as_of)
             .select("answer_id", "poll_id", F.col("shown_count").alias("vote_count")))
    return (tally.answer_shares(shown, t.polls)
            .select("answer_id", "poll_id", F.col("vote_count").alias("shown_count"),
                    F.col("poll_total").alias("shown_total"), "percent", "bar_width"))


MASKED_ANSWER_SHARES_SQL = """
with c as (
  select a.answer_id, a.poll_id, count(v.poll_id) as n
  from poll_answers a left join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id
  group by a.answer_id, a.poll_id),
s as (
  select c.answer_id, c.poll_id,
    case when coalesce(p.hide_results, false) and p.voting_end_utc is not null
              and p.voting_end_utc > timestamptz '2026-05-01 00:00:00+00' then 0 else c.n end as shown_count
  from c join polls p on p.poll_id = c.poll_id),
t as (select *, sum(shown_count) over (partition by poll_id)::bigint as shown_total from s)
select answer_id, poll_id, shown_count, shown_total,
  case when shown_total = 0 then 0 else floor((shown_count::double / shown_total::double) * 100.0) end::bigint as percent,
  greatest(1, case when shown_total = 0 then 0
                   else floor((shown_count::double / shown_total::double) * 100.0) end)::bigint as bar_width
from t
"""
