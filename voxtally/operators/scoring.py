"""Poll metrics and the decayed top-poll score.

Each metric is a per-poll value in [0, 1] that saturates at a count (ten by
default).  The score is the mean of the four metrics, decayed by the poll's
age with a half-life.  Metrics are pluggable: :func:`poll_score` takes any
number of ``(poll_id, value)`` frames, and :class:`ScoreSpec` picks them by
name from the registry that :func:`register_metric` extends.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.scoring import DEFAULT_HALF_LIFE_DAYS, DEFAULT_SATURATION, decayed, saturating
from voxtally.operators.tally import total_votes, vote_counts


def _per_poll(polls: DataFrame, counts: DataFrame, count_col: str, saturation: float) -> DataFrame:
    return (polls.select("poll_id").join(counts, "poll_id", "left")
            .select("poll_id", F.coalesce(count_col, F.lit(0)).cast("bigint").alias(count_col))
            .withColumn("value", saturating(F.col(count_col), saturation)))


def votes_metric(polls: DataFrame, totals: DataFrame, saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """(poll_id, total_votes, value) from unmasked per-poll totals."""
    return _per_poll(polls, totals.select("poll_id", "total_votes"), "total_votes", saturation)


def likes_metric(polls: DataFrame, likes: DataFrame, saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """(poll_id, likers, value): distinct likers; repeated clicks count once."""
    likers = (likes.select("poll_id", "user_id").distinct()
              .groupBy("poll_id").agg(F.count(F.lit(1)).alias("likers")))
    return _per_poll(polls, likers, "likers", saturation)


def tag_key(tag: str = "tag") -> F.Column:
    """Tag identity for counting: surrounding white space trimmed, lower-cased (accents kept)."""
    return F.lower(F.regexp_replace(F.col(tag), r"^\s+|\s+$", ""))


def tags_metric(polls: DataFrame, tags: DataFrame, saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """(poll_id, tags, value): distinct trimmed, lower-cased, non-empty tags."""
    distinct_tags = (tags.select("poll_id", tag_key().alias("_t")).filter(F.col("_t") != "").distinct()
                     .groupBy("poll_id").agg(F.count(F.lit(1)).alias("tags")))
    return _per_poll(polls, distinct_tags, "tags", saturation)


def comments_metric(polls: DataFrame, comments: DataFrame, saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """(poll_id, comments, value): every comment row counts, empty bodies included."""
    n = comments.groupBy("poll_id").agg(F.count(F.lit(1)).alias("comments"))
    return _per_poll(polls, n, "comments", saturation)


def poll_score(polls: DataFrame, metrics: list[DataFrame], as_of, half_life_days: float = DEFAULT_HALF_LIFE_DAYS,
               decay: bool = True) -> DataFrame:
    """(poll_id, group_id, metric_mean, score): mean of the metric values, decayed by age."""
    values = [m.select("poll_id", F.col("value").alias(f"_m{i}")) for i, m in enumerate(metrics)]
    joined = reduce(lambda acc, m: acc.join(m, "poll_id", "left"), values,
                    polls.select("poll_id", "group_id", "created_utc"))
    mean = sum((F.coalesce(F.col(f"_m{i}"), F.lit(0.0)) for i in range(len(metrics))), F.lit(0.0)) / F.lit(
        float(len(metrics)))
    return (joined.withColumn("metric_mean", mean)
            .withColumn("score", decayed(F.col("metric_mean"), F.col("created_utc"), as_of, half_life_days, decay))
            .select("poll_id", "group_id", "metric_mean", "score"))


# Metric plug-ins: name -> function(tables, saturation) -> DataFrame(poll_id, value in [0, 1]).
MetricFn = Callable[["Tables", float], DataFrame]
METRICS: dict[str, MetricFn] = {}


def register_metric(name: str, fn: MetricFn) -> None:
    """Make a metric available to :class:`ScoreSpec` under ``name``."""
    METRICS[name] = fn


def _votes(t, saturation):
    return votes_metric(t.polls, total_votes(t.polls, vote_counts(t.poll_answers, t.poll_votes)), saturation)


register_metric("votes", _votes)
register_metric("likes", lambda t, s: likes_metric(t.polls, t.poll_likes, s))
register_metric("tags", lambda t, s: tags_metric(t.polls, t.poll_tags, s))
register_metric("comments", lambda t, s: comments_metric(t.polls, t.poll_comments, s))


@dataclass(frozen=True)
class ScoreSpec:
    """Which metrics a score averages, and how it decays with poll age."""

    metrics: tuple[str, ...] = ("votes", "likes", "tags", "comments")
    half_life_days: float = DEFAULT_HALF_LIFE_DAYS
    decay: bool = True
    saturation: float = DEFAULT_SATURATION

    def metric_frames(self, tables) -> dict[str, DataFrame]:
        return {name: METRICS[name](tables, self.saturation) for name in self.metrics}

    def score(self, tables, as_of) -> DataFrame:
        """(poll_id, group_id, metric_mean, score) for every poll of ``tables``."""
        return poll_score(tables.polls, list(self.metric_frames(tables).values()), as_of, self.half_life_days,
                          self.decay)
