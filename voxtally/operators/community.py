"""Community dashboards: group hierarchy roll-ups, per-group and per-user activity, sketches.

Distinct counts that can be huge (voters of a busy group) are computed as a
distinct on (group, user) followed by a count per group, so the hash
aggregate splits a hot group across all tasks; where an approximation is
enough, HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna
quantile sketch (``percentile_approx``) merge partial sketches instead of
moving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.operators.access import public_groups
from voxtally.operators.numbering import numbered
from voxtally.operators.tally import count_votes
from voxtally.session import checkpointed


def matching_votes(votes: DataFrame, answers: DataFrame) -> DataFrame:
    """Votes whose (poll_id, answer_id) is an answer of that poll."""
    return votes.join(answers.select("poll_id", "answer_id"), ["poll_id", "answer_id"], "left_semi")


def ancestors(groups: DataFrame) -> DataFrame:
    """(group_id, ancestor_id, distance) for every ancestor reached by following parent_group_id.

    The walk stops at a null parent, at a parent missing from the table, or
    at a group already reached (the start group counts as reached).  Each
    level is one join of the frontier with the parent edges, checkpointed so
    lineage stays short; the number of rounds is the hierarchy's depth.
    """
    ids = groups.select(F.col("group_id").alias("parent_id"))
    edges = (groups.filter(F.col("parent_group_id").isNotNull())
             .select(F.col("group_id").alias("node"), F.col("parent_group_id").alias("parent_id"))
             .join(ids, "parent_id", "left_semi"))
    frontier = groups.select("group_id", F.col("group_id").alias("node"), F.lit(0).alias("distance"),
                             F.array(F.col("group_id")).alias("seen"))
    levels = []
    while True:
        step = (frontier.join(edges, "node")
                .filter(~F.array_contains(F.col("seen"), F.col("parent_id")))
                .select("group_id", F.col("parent_id").alias("node"), (F.col("distance") + 1).alias("distance"),
                        F.array_append(F.col("seen"), F.col("parent_id")).alias("seen")))
        step = checkpointed(step)
        if step.isEmpty():
            break
        levels.append(step.select("group_id", F.col("node").alias("ancestor_id"), "distance"))
        frontier = step
    out = groups.sparkSession.createDataFrame([], "group_id bigint, ancestor_id bigint, distance int")
    for level in levels:
        out = out.unionByName(level)
    return out


def subtree_totals(groups: DataFrame, polls: DataFrame, answers: DataFrame, votes: DataFrame) -> DataFrame:
    """Per group: depth, root group, and enabled polls and matching votes of its whole subtree."""
    anc = ancestors(groups)
    shape = anc.groupBy("group_id").agg(F.max("distance").alias("depth"),
                                        F.max_by("ancestor_id", "distance").alias("_root"))
    enabled = polls.filter(F.col("is_enabled")).select("poll_id", "group_id")
    per_poll_votes = (matching_votes(count_votes(votes), answers)
                      .groupBy("poll_id").agg(F.sum("vote_count").alias("_v")))
    own = (enabled.join(per_poll_votes, "poll_id", "left").groupBy("group_id")
           .agg(F.count(F.lit(1)).alias("_p"), F.coalesce(F.sum("_v"), F.lit(0)).alias("_v")))
    # Each group's own counts go to itself and to every ancestor.
    targets = anc.select("group_id", F.col("ancestor_id").alias("_target")).unionByName(
        groups.select("group_id", F.col("group_id").alias("_target")))
    rolled = (own.join(groups.select("group_id"), "group_id", "left_semi").join(targets, "group_id")
              .groupBy("_target").agg(F.sum("_p").alias("_sp"), F.sum("_v").alias("_sv")))
    return (groups.select("group_id").join(shape, "group_id", "left")
            .join(rolled, F.col("group_id") == F.col("_target"), "left")
            .select("group_id", F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
                    F.coalesce("_root", "group_id").alias("root_group_id"),
                    F.coalesce("_sp", F.lit(0)).cast("bigint").alias("subtree_polls"),
                    F.coalesce("_sv", F.lit(0)).cast("bigint").alias("subtree_votes")))


def group_activity(polls: DataFrame, answers: DataFrame, votes: DataFrame, comments: DataFrame,
                   likes: DataFrame) -> DataFrame:
    """Per group of polls: polls, enabled polls, answers, votes, distinct voters, comments and distinct likes."""
    pg = polls.select("poll_id", "group_id")
    base = polls.groupBy("group_id").agg(F.count(F.lit(1)).alias("polls"),
                                         F.count(F.when(F.col("is_enabled"), 1)).alias("enabled_polls"))
    n_answers = answers.join(pg, "poll_id").groupBy("group_id").agg(F.count(F.lit(1)).alias("answers"))
    n_votes = (matching_votes(count_votes(votes), answers).join(pg, "poll_id")
               .groupBy("group_id").agg(F.sum("vote_count").alias("votes")))
    n_voters = matching_votes(votes, answers).join(pg, "poll_id").select("group_id", "user_id").distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("voters"))
    n_comments = comments.join(pg, "poll_id").groupBy("group_id").agg(F.count(F.lit(1)).alias("comments"))
    n_likes = (likes.select("poll_id", "user_id").distinct().join(pg, "poll_id").groupBy("group_id")
               .agg(F.count(F.lit(1)).alias("likes")))
    out = base
    for part in (n_answers, n_votes, n_voters, n_comments, n_likes):
        out = out.join(part, "group_id", "left")
    cols = ["polls", "enabled_polls", "answers", "votes", "voters", "comments", "likes"]
    return out.select("group_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def user_summary(votes: DataFrame, polls: DataFrame) -> DataFrame:
    """Per voting user: polls voted, distinct groups reached, first vote and latest change."""
    return (votes.join(polls.select("poll_id", "group_id"), "poll_id")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("polls_voted"),
                                    F.countDistinct("group_id").alias("groups"),
                                    F.min("created_utc").alias("first_vote_utc"),
                                    F.max("last_updated_utc").alias("last_change_utc")))


def approx_voters(actions: DataFrame, polls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per group, an HLL++ estimate of distinct users acting on its polls (relative standard error ``rsd``)."""
    return (actions.select("poll_id", "user_id").join(polls.select("poll_id", "group_id"), "poll_id")
            .groupBy("group_id").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("voters_estimate")))


def delay_quantiles(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per client: exact action count and max delay; approximate p50, p99, p999 of arrival delay in seconds."""
    delay = (F.unix_micros("received_utc") - F.unix_micros("action_utc")).cast("double") / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.99, 0.999], accuracy)
    return (actions.groupBy("client")
            .agg(F.count(F.lit(1)).alias("actions"), q.alias("_q"), F.max(delay).alias("max_delay"))
            .select("client", "actions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
                    F.col("_q")[2].alias("p999"), "max_delay"))


def related_polls(polls: DataFrame, votes: DataFrame, grants: DataFrame, size: int) -> DataFrame:
    """For each enabled poll, the ``size`` others that share most of its voters.

    Similarity is the number of common voters over that of all voters of the
    two.  Only polls of groups that everybody may read are suggested.  Votes
    meet by user.  There are many more pairs than votes, so polls are numbered
    in order of their ids, and each pair is counted once for both directions.
    """
    public = public_groups(grants).withColumn("_public", F.lit(True))
    enabled = numbered(polls.filter("is_enabled").select("poll_id", "group_id"), [F.col("poll_id")], out="poll")
    votable = enabled.join(public, "group_id", "left").select("poll_id", "poll", F.coalesce("_public", F.lit(False)).alias("public"))
    voters = votes.select("poll_id", "user_id").join(votable, "poll_id").select("poll", "public", "user_id").distinct()
    known = voters.join(voters.groupBy("poll").agg(F.count("*").alias("voters")), "poll")
    others = known.select("user_id", *[F.col(c).alias(f"other_{c}") for c in ("poll", "public", "voters")])
    pairs = (known.join(others, "user_id").filter("poll < other_poll and (public or other_public)")
             .groupBy("poll", "public", "voters", "other_poll", "other_public", "other_voters").agg(F.count("*").alias("common_voters")))
    sides = F.array(*[F.struct(F.col(a).alias("poll"), F.col(b).alias("related"), F.col(shown).alias("shown"))
                      for a, b, shown in (("poll", "other_poll", "other_public"), ("other_poll", "poll", "public"))])
    similarity = F.col("common_voters") / (F.col("voters") + F.col("other_voters") - F.col("common_voters"))
    best = Window.partitionBy("poll").orderBy(F.desc("similarity"), F.desc("common_voters"), "related")
    found = (pairs.select("common_voters", similarity.alias("similarity"), F.inline(sides)).filter("shown").drop("shown")
             .withColumn("position", F.row_number().over(best)).filter(F.col("position") <= size))
    names = enabled.select("poll_id", "poll")
    return (found.join(names, "poll").join(names.select(F.col("poll_id").alias("related_poll_id"), F.col("poll").alias("related")), "related")
            .select("poll_id", "position", "related_poll_id", "common_voters", "similarity"))
