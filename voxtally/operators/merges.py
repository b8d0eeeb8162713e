"""A series of account merges, where an account may take over others and later be merged itself.

What an account holds when it is merged moves on with it; what reaches it
later stays.  So each merged account has a state before and one after its
merge, and the merges form trees: a merge hangs below the state of the account
that it leads into.  The root says where votes end up.  Of several votes on a
poll that end in one account, the account's own wins, then those of the
account merged into it first, and so on down the tree: the first one on a walk
around the tree that takes merges in order.

Chains can be as long as there are accounts, so the places on that walk are
found by pointer jumping: each step is linked to the next one, and every round
doubles the distance that a link spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.session import checkpointed


def check_merges(merges: DataFrame) -> None:
    """Refuse a list that merges one account twice."""
    if not merges.groupBy("old_user_id").count().filter("count > 1").isEmpty():
        raise ValueError("an account can be merged only once")


def final_users(merges: DataFrame) -> DataFrame:
    """(user_id, final_user_id, ahead) of every merged account of ``merges`` (old_user_id, new_user_id, merged_utc).

    Merges take effect by ``merged_utc``, then ``old_user_id``.  Of the votes
    that end in one account, that of the user with the largest ``ahead`` stays.
    """
    order = F.struct("merged_utc", "old_user_id")
    m = merges.filter("old_user_id != new_user_id").select("old_user_id", "new_user_id", order.alias("at"))
    later = m.select(F.col("old_user_id").alias("new_user_id"), F.col("at").alias("leaves"))
    tree = m.join(later, "new_user_id", "left").withColumn("moves_on", F.coalesce(F.col("leaves") > F.col("at"), F.lit(False)))
    siblings = Window.partitionBy("new_user_id", "moves_on").orderBy("at")
    tree = tree.withColumn("sibling", F.lead("old_user_id").over(siblings)).withColumn("first", F.row_number().over(siblings) == 1)
    child = tree.filter("first and moves_on").select(F.col("new_user_id").alias("old_user_id"), F.col("old_user_id").alias("child"))
    tree = tree.join(child, "old_user_id", "left")

    step = lambda user, back: F.struct(F.col(user).alias("user"), F.lit(back).alias("back"))
    there = tree.select(step("old_user_id", False).alias("step"),
                        F.when(F.col("child").isNotNull(), step("child", False)).otherwise(step("old_user_id", True)).alias("next"),
                        F.lit(None).cast("bigint").alias("root"))
    back = tree.select(step("old_user_id", True).alias("step"),
                       F.when(F.col("sibling").isNotNull(), step("sibling", False)).when(F.col("moves_on"), step("new_user_id", True)).alias("next"),
                       F.when(F.col("sibling").isNull() & ~F.col("moves_on"), F.col("new_user_id")).alias("root"))
    links = checkpointed(there.unionByName(back).withColumn("ahead", F.col("next").isNotNull().cast("bigint")))
    while not links.filter("next is not null").isEmpty():
        onward = links.select(F.col("step").alias("next"), F.col("next").alias("_next"), F.col("root").alias("_root"), F.col("ahead").alias("_ahead"))
        links = checkpointed(links.join(onward, "next", "left").select(
            "step", F.col("_next").alias("next"), F.coalesce("root", "_root").alias("root"),
            (F.col("ahead") + F.coalesce("_ahead", F.lit(0))).alias("ahead")))
    return links.filter("not step.back").select("step.user", "root", "ahead").toDF("user_id", "final_user_id", "ahead")


def apply_merges(polls: DataFrame, votes: DataFrame, merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(polls, votes) after all merges, one after the other.

    A merged account's vote is dropped where its new account has one on the
    poll, and moves otherwise; its polls get the new author and are to be
    indexed again.  No update times change.
    """
    final = checkpointed(final_users(merges))
    taking = final.select(F.col("final_user_id").alias("user_id")).distinct().join(final.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.col("user_id").alias("final_user_id"), F.lit(2 ** 62).alias("ahead"))  # their own votes win
    moving = votes.join(final.unionByName(taking), "user_id")
    kept = moving.groupBy("poll_id", "final_user_id").agg(
        F.max_by(F.struct("answer_id", "created_utc", "last_updated_utc"), "ahead").alias("v"))
    other = votes.join(final.select("user_id").union(taking.select("user_id")), "user_id", "left_anti")
    new_votes = other.select(*votes.columns).unionByName(
        kept.select("poll_id", F.col("final_user_id").alias("user_id"), "v.*").select(*votes.columns))

    authors = final.select(F.col("user_id").alias("author_user_id"), F.col("final_user_id").alias("_final"))
    moved = F.col("_final").isNotNull()
    new = {"author_user_id": F.coalesce("_final", "author_user_id"), "is_indexed": F.col("is_indexed") & ~moved}
    new_polls = polls.join(authors, "author_user_id", "left").select(*[new.get(c, F.col(c)).alias(c) for c in polls.columns])
    return new_polls, new_votes
