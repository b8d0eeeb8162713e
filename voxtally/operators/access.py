"""Permission checks as joins against the grants table.

A grant row means allowed; no row means denied.  A user may *read* a group
when a read grant of the group names the user or names nobody (a null user
stands for every registered user); a user *moderates* a group when a modify
grant names the user.  Grants repeated through several roles must not repeat
result rows, so every grant side is made distinct before it is joined, and
joins only ever add boolean columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.visibility import voting_open

READ = "Group_ReadGroup"
MODERATE = "Group_ModifyGroup"
REVIEW_APPEALS = "Group_ReviewAbuseAppeals"


def public_groups(grants: DataFrame) -> DataFrame:
    """Groups every registered user may read (a read grant with a null user)."""
    return (grants.filter((F.col("permission") == READ) & F.col("user_id").isNull())
            .select("group_id").distinct())


def user_grants(grants: DataFrame, permission: str) -> DataFrame:
    """Distinct (group_id, user_id) holding ``permission`` by name."""
    return (grants.filter((F.col("permission") == permission) & F.col("user_id").isNotNull())
            .select("group_id", "user_id").distinct())


def with_access(df: DataFrame, grants: DataFrame, user_col: str = "user_id", group_col: str = "group_id") -> DataFrame:
    """Add ``can_read`` and ``can_moderate`` for the (user, group) of each row; rows are never repeated."""
    pub = public_groups(grants).select(F.col("group_id").alias("_pg"), F.lit(True).alias("_public"))
    readers = user_grants(grants, READ).select(F.col("group_id").alias("_rg"), F.col("user_id").alias("_ru"),
                                               F.lit(True).alias("_reader"))
    mods = user_grants(grants, MODERATE).select(F.col("group_id").alias("_mg"), F.col("user_id").alias("_mu"),
                                                F.lit(True).alias("_mod"))
    out = (df.join(pub, F.col(group_col) == F.col("_pg"), "left")
           .join(readers, (F.col(group_col) == F.col("_rg")) & (F.col(user_col) == F.col("_ru")), "left")
           .join(mods, (F.col(group_col) == F.col("_mg")) & (F.col(user_col) == F.col("_mu")), "left"))
    return (out.withColumn("can_read", F.coalesce("_public", F.lit(False)) | F.coalesce("_reader", F.lit(False)))
            .withColumn("can_moderate", F.coalesce("_mod", F.lit(False)))
            .drop("_pg", "_public", "_rg", "_ru", "_reader", "_mg", "_mu", "_mod"))


def with_system_flag(df: DataFrame, users: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Add ``is_system``; users missing from the users table are not system accounts."""
    flags = users.select(F.col("user_id").alias("_su"), F.col("is_system").alias("_sys"))
    return (df.join(flags, F.col(user_col) == F.col("_su"), "left")
            .withColumn("is_system", F.coalesce("_sys", F.lit(False))).drop("_su", "_sys"))


def turnout(polls: DataFrame, votes: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Per poll: the users who may vote in its group, how many of them did, and how many others have a vote.

    Where everybody may read a group, its readers are counted and not listed.
    """
    people = users.filter(~F.col("is_system")).select("user_id")
    everyone = people.agg(F.count("*").alias("_everyone"))  # one row
    public = public_groups(grants).withColumn("_public", F.lit(True))
    members = user_grants(grants, READ).join(people, "user_id")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("_members"))
    places = (polls.select("poll_id", "group_id").join(public, "group_id", "left").join(sizes, "group_id", "left").join(F.broadcast(everyone)))
    voters = (votes.select("poll_id", "user_id").distinct().join(polls.select("poll_id", "group_id"), "poll_id")
              .join(people.withColumn("_person", F.lit(True)), "user_id", "left").join(public, "group_id", "left")
              .join(members.withColumn("_member", F.lit(True)), ["group_id", "user_id"], "left"))
    eligible = F.col("_person").isNotNull() & (F.col("_public").isNotNull() | F.col("_member").isNotNull())
    counts = voters.groupBy("poll_id").agg(F.count(F.when(eligible, 1)).alias("voters"), F.count(F.when(~eligible, 1)).alias("other_voters"))
    n = F.when(F.col("_public"), F.col("_everyone")).otherwise(F.coalesce("_members", F.lit(0)))
    return (places.withColumn("eligible_users", n).join(counts, "poll_id", "left").na.fill(0, ["voters", "other_voters"])
            .select("poll_id", "group_id", "eligible_users", "voters", "other_voters",
                    F.when(F.col("eligible_users") > 0, F.col("voters") / F.col("eligible_users")).alias("turnout")))


def requested_pairs(polls: DataFrame, *sources: DataFrame) -> DataFrame:
    """Distinct (user_id, poll_id) of the sources whose poll exists, with the poll's group and end date."""
    pairs = None
    for s in sources:
        p = s.select("user_id", "poll_id")
        pairs = p if pairs is None else pairs.unionByName(p)
    return (pairs.distinct()
            .join(polls.select("poll_id", "group_id", "voting_end_utc"), "poll_id"))


def readable(pairs: DataFrame, grants: DataFrame) -> DataFrame:
    """Pairs whose user may read the poll's group."""
    return with_access(pairs, grants).filter("can_read").select("user_id", "poll_id")


def editable(pairs: DataFrame, grants: DataFrame) -> DataFrame:
    """Pairs whose user moderates the poll's group; authorship alone does not count."""
    return with_access(pairs, grants).filter("can_moderate").select("user_id", "poll_id")


def votable(pairs: DataFrame, grants: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Pairs whose user may vote at ``as_of``: reads the group, is no system account, voting open."""
    return (with_system_flag(with_access(pairs, grants), users)
            .filter(F.col("can_read") & ~F.col("is_system") & voting_open(as_of))
            .select("user_id", "poll_id"))


def comment_permissions(comments: DataFrame, polls: DataFrame, grants: DataFrame, users: DataFrame,
                        as_of) -> DataFrame:
    """What the poll's author may do with each comment of an existing poll."""
    rows = (comments.select("comment_id", "poll_id", F.col("user_id").alias("comment_user_id"))
            .join(polls.select("poll_id", "group_id", "voting_end_utc",
                               F.col("author_user_id").alias("viewer_user_id")), "poll_id"))
    rows = with_system_flag(with_access(rows, grants, user_col="viewer_user_id"), users, user_col="viewer_user_id")
    own_or_mod = (F.col("viewer_user_id") == F.col("comment_user_id")) | F.col("can_moderate")
    return rows.select(
        "comment_id", "poll_id", "viewer_user_id", "can_read",
        (F.col("can_read") & ~F.col("is_system") & voting_open(as_of)).alias("can_create"),
        own_or_mod.alias("can_edit"), own_or_mod.alias("can_delete"))


def review_board(polls: DataFrame, grants: DataFrame, per_role: int = 100) -> DataFrame:
    """Per poll, the members (at most ``per_role`` smallest user ids per role) of roles reviewing appeals in its group.

    The per-role cut is a top-k window on ``row_number() <= per_role``, which
    Spark evaluates as a group limit before the shuffle, so a huge role moves
    at most ``per_role`` rows per map task.
    """
    roles = (grants.filter(F.col("permission") == REVIEW_APPEALS)
             .select("group_id", "role_id").distinct())
    members = grants.filter(F.col("user_id").isNotNull()).select("role_id", "user_id").distinct()
    rank = Window.partitionBy("role_id").orderBy("user_id")
    board = (members.withColumn("_rn", F.row_number().over(rank))
             .filter(F.col("_rn") <= per_role).drop("_rn"))
    group_users = roles.join(board, "role_id").select("group_id", "user_id").distinct()
    return polls.select("poll_id", "group_id").join(group_users, "group_id").select("poll_id", "user_id").distinct()
