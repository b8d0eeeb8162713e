"""Scoring jobs: the four poll metrics, the decayed score and the top-polls page."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.scoring import DEFAULT_HALF_LIFE_DAYS, DEFAULT_SATURATION, decay_order
from voxtally.operators import scoring
from voxtally.operators.scoring import ScoreSpec
from voxtally.operators.listing import clamp_page, top_polls_page
from voxtally.operators.numbering import numbered
from voxtally.operators.votelog import fold_votes, unscored_polls
from voxtally.plans.votelog import change_feed
from voxtally.session import run_folder
from voxtally.sources.sinks import read_committed, write_table, write_tables_together
from voxtally.sources.tables import Tables

DEFAULT_SCORE_AS_OF = "2026-06-01T00:00:00Z"


def _metrics(t: Tables, saturation: float = DEFAULT_SATURATION) -> dict[str, DataFrame]:
    frames = ScoreSpec(saturation=saturation).metric_frames(t)
    return {f"{name}_metric": df for name, df in frames.items()}


def votes_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total votes per poll saturating at ten (raw counts, even while hidden)."""
    return _metrics(Tables(spark, tables_dir))["votes_metric"].select("poll_id", "value")


def likes_metric(spark: SparkSession, tables_dir: str, saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """Distinct likers per poll saturating at ``saturation``."""
    t = Tables(spark, tables_dir)
    return scoring.likes_metric(t.polls, t.poll_likes, saturation)


def tags_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised tags per poll saturating at ten."""
    return _metrics(Tables(spark, tables_dir))["tags_metric"]


def comments_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments per poll saturating at ten."""
    return _metrics(Tables(spark, tables_dir))["comments_metric"]


def poll_score(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_SCORE_AS_OF,
               half_life_days: float = DEFAULT_HALF_LIFE_DAYS, decay: bool = True,
               spec: ScoreSpec | None = None) -> DataFrame:
    """Mean of the metrics (the four standard ones by default), decayed by poll age with a half-life in days."""
    spec = spec or ScoreSpec(half_life_days=half_life_days, decay=decay)
    return spec.score(Tables(spark, tables_dir), as_of)


def refresh_top_polls(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_SCORE_AS_OF, size: int = 3,
                      index: int = 0, out_dir: str | None = None) -> DataFrame:
    """Write the four metric tables and the score table, then publish the top page per group."""
    t = Tables(spark, tables_dir)
    size, index = clamp_page(size, index, default_size=3)
    out_dir = out_dir or run_folder(spark, "refresh_top_polls")
    metrics = {}
    for name, df in _metrics(t).items():
        metrics[name] = spark.read.parquet(write_table(df, f"{out_dir}/{name}"))
    scores = spark.read.parquet(write_table(scoring.poll_score(t.polls, list(metrics.values()), as_of),
                                            f"{out_dir}/poll_score"))
    page = top_polls_page(scores, t.polls, size, index)
    return spark.read.parquet(write_table(page, f"{out_dir}/top_polls")).select(
        "group_id", "position", "poll_id", "name", "score", "total_count")


def refresh_queued_scores(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_SCORE_AS_OF, size: int = 3,
                          out_dir: str | None = None) -> DataFrame:
    """Recompute the scores of polls whose votes changed, and show how each moved in its group's ranking.

    Votes, likes, tags and comments are read for queued polls only; all other
    scores are kept.  The score table and the top pages that changed are
    committed together, and only then the queue is emptied.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "refresh_queued_scores")
    stored = lambda df, name: spark.read.schema(df.schema).parquet(write_table(df, f"{out_dir}/{name}"))
    _, changes = change_feed(t, out_dir, keep_validated=False)
    write_tables_together(f"{out_dir}/score_queue", {"score_queue": unscored_polls(changes)})
    queue = read_committed(spark, f"{out_dir}/score_queue", "score_queue").select("poll_id")

    spec = ScoreSpec()
    queued = {name: getattr(t, name).join(queue, "poll_id", "left_semi")
              for name in ("polls", "poll_answers", "poll_votes", "poll_likes", "poll_tags", "poll_comments")}
    queued["poll_votes"] = fold_votes(queued["poll_votes"], changes)
    before = stored(spec.score(t, as_of), "scores_before")
    recomputed = stored(spec.score(SimpleNamespace(**queued), as_of), "scores_recomputed")
    after = before.join(queue, "poll_id", "left_anti").unionByName(recomputed)

    touched = recomputed.select("group_id").distinct()

    def ranked(scores: DataFrame) -> DataFrame:
        units = F.round(F.col("metric_mean") * len(spec.metrics) * spec.saturation).cast("bigint")
        rows = scores.join(touched, "group_id", "left_semi").join(t.polls.select("poll_id", "created_utc"), "poll_id")
        order = decay_order(units, F.col("created_utc"), as_of, spec.half_life_days)
        return numbered(rows.select("poll_id", "group_id", "score", order.alias("order")), [F.desc("order"), F.asc("poll_id")], "group_id")

    old, new = ranked(before), ranked(after)
    page = ["group_id", "position", "poll_id", "score"]
    top = new.filter(F.col("position") <= size).select(*page)
    changed = top.join(old.select(*page), page, "left_anti").select("group_id").distinct()
    write_tables_together(out_dir, {"poll_scores": after, "top_polls": top.join(changed, "group_id", "left_semi")})
    write_tables_together(f"{out_dir}/score_queue", {"score_queue": unscored_polls(changes).limit(0)})
    return (recomputed.select("poll_id")
            .join(old.select("poll_id", F.col("score").alias("score_before"), F.col("position").alias("position_before")), "poll_id")
            .join(new.select("poll_id", "group_id", F.col("score").alias("score_after"), F.col("position").alias("position_after")), "poll_id")
            .select("poll_id", "group_id", "score_before", "score_after", "position_before", "position_after"))


METRICS_SQL = """
counts as (
  select a.poll_id, count(v.poll_id) as n
  from poll_answers a join poll_votes v on v.poll_id = a.poll_id and v.answer_id = a.answer_id group by a.poll_id),
likers as (select poll_id, count(distinct user_id) as n from poll_likes group by poll_id),
tags as (
  select poll_id, count(distinct k) as n from (
    select poll_id, lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) as k from poll_tags) where k <> ''
  group by poll_id),
comments as (select poll_id, count(*) as n from poll_comments group by poll_id),
m as (
  select p.poll_id, p.group_id, p.created_utc, p.name,
    least(1.0, coalesce(c.n, 0) / 10.0) as mv, coalesce(l.n, 0) as likers, least(1.0, coalesce(l.n, 0) / 10.0) as ml,
    coalesce(t.n, 0) as tags, least(1.0, coalesce(t.n, 0) / 10.0) as mt,
    coalesce(k.n, 0) as comments, least(1.0, coalesce(k.n, 0) / 10.0) as mc
  from polls p left join counts c on c.poll_id = p.poll_id left join likers l on l.poll_id = p.poll_id
  left join tags t on t.poll_id = p.poll_id left join comments k on k.poll_id = p.poll_id),
s as (
  select poll_id, group_id, name, (mv + ml + mt + mc) / 4.0 as metric_mean,
    (mv + ml + mt + mc) / 4.0 * pow(0.5, greatest(0.0,
      (epoch_us(timestamptz '2026-06-01 00:00:00+00') - epoch_us(created_utc)) / 86400000000.0) / 10.0) as score
  from m)
"""

VOTES_METRIC_SQL = "with " + METRICS_SQL + "select poll_id, mv as value from m"
LIKES_METRIC_SQL = "with " + METRICS_SQL + "select poll_id, likers, ml as value from m"
TAGS_METRIC_SQL = "with " + METRICS_SQL + "select poll_id, tags, mt as value from m"
COMMENTS_METRIC_SQL = "with " + METRICS_SQL + "select poll_id, comments, mc as value from m"
POLL_SCORE_SQL = "with " + METRICS_SQL + "select poll_id, group_id, metric_mean, score from s"
REFRESH_TOP_POLLS_SQL = "with " + METRICS_SQL + """,
r as (select *, row_number() over (partition by group_id order by score desc, poll_id) as position,
             count(*) over (partition by group_id) as total_count from s)
select group_id, position, poll_id, name, score, total_count from r where position > 0 and position <= 3
"""
