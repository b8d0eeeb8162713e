"""Search documents, tags and text extraction over polls and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions import text



def _no_strings() -> F.Column:
    return F.array().cast("array<string>")


def tag_lists(tags: DataFrame) -> DataFrame:
    """Per poll: distinct tags as stored and distinct lower-cased keywords, both sorted."""
    return tags.groupBy("poll_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"),
                                       F.array_sort(F.collect_set(F.lower("tag"))).alias("keywords"))


def tags_per_poll(polls: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag lists of existing polls that have at least one tag."""
    return tag_lists(tags.join(polls.select("poll_id"), "poll_id", "left_semi")).select("poll_id", "tags", "keywords")


def search_documents(polls: DataFrame, users: DataFrame, groups: DataFrame, tags: DataFrame) -> DataFrame:
    """One search document per given poll: title, body, author name, group, parent group and tags."""
    names = users.select(F.col("user_id").alias("author_user_id"), "username")
    parents = groups.select("group_id", "parent_group_id")
    lists = tag_lists(tags.join(polls.select("poll_id"), "poll_id", "left_semi"))
    return (polls.join(names, "author_user_id", "left").join(parents, "group_id", "left")
            .join(lists, "poll_id", "left")
            .select("poll_id", F.col("name").alias("title"), F.coalesce("description", F.lit("")).alias("body"),
                    "created_utc", "author_user_id", "username", "group_id", "parent_group_id",
                    F.coalesce("tags", _no_strings()).alias("tags"),
                    F.coalesce("keywords", _no_strings()).alias("tag_keywords"),
                    F.lit("polls").alias("category")))


def reindex_batch(polls: DataFrame, size: int, index: int) -> DataFrame:
    """Unindexed polls numbered ``(size*index, size*(index+1)]`` by last update, oldest first, ties by id.

    ``orderBy().offset().limit()`` plans as one distributed top-k
    (TakeOrderedAndProject): each partition keeps only its best
    ``size*(index+1)`` rows, so nothing is ranked globally on one task.
    """
    return (polls.filter(~F.col("is_indexed")).orderBy("last_updated_utc", "poll_id")
            .offset(size * index).limit(size))


def mark_indexed(polls: DataFrame, ids: DataFrame) -> DataFrame:
    """Polls with ``is_indexed`` set for the given ids; nothing else changes."""
    hit = ids.select("poll_id").distinct().withColumn("_hit", F.lit(True))
    cols = [F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_indexed")).alias("is_indexed")
            if c == "is_indexed" else F.col(c) for c in polls.columns]
    return polls.join(hit, "poll_id", "left").select(*cols)


def hashtag_rows(polls: DataFrame) -> DataFrame:
    """(poll_id, tag, occurrences) from names and descriptions."""
    found = F.concat(text.hashtags("name"), text.hashtags("description"))
    return (polls.select("poll_id", F.explode(found).alias("tag"))
            .groupBy("poll_id", "tag").agg(F.count(F.lit(1)).alias("occurrences")))


def mention_rows(polls: DataFrame) -> DataFrame:
    """(poll_id, mention, occurrences) from descriptions."""
    return (polls.select("poll_id", F.explode(text.mentions("description")).alias("mention"))
            .groupBy("poll_id", "mention").agg(F.count(F.lit(1)).alias("occurrences")))


def poll_link_rows(comments: DataFrame, polls: DataFrame) -> DataFrame:
    """(comment_id, linked_poll_id, links, poll_exists) for poll links embedded in comment bodies."""
    links = (comments.select("comment_id", F.explode(text.poll_links("body")).alias("linked_poll_id"))
             .groupBy("comment_id", "linked_poll_id").agg(F.count(F.lit(1)).alias("links")))
    known = polls.select(F.col("poll_id").alias("linked_poll_id"), F.lit(True).alias("_known"))
    return (links.join(known, "linked_poll_id", "left")
            .select("comment_id", "linked_poll_id", "links", F.coalesce("_known", F.lit(False)).alias("poll_exists")))


def clean_comments(comments: DataFrame) -> DataFrame:
    """(comment_id, clean_body, is_empty) with scripts and markup removed."""
    return (comments.select("comment_id", text.clean_text("body").alias("clean_body"))
            .withColumn("is_empty", F.col("clean_body") == ""))


def shred_id_list(xml: DataFrame, col: str = "xml") -> DataFrame:
    """Poll ids from the Id attributes of ``<Poll>`` elements of an XML id list, one row per distinct id."""
    others = [c for c in xml.columns if c != col]
    ids = F.explode(F.xpath(F.col(col), F.lit("//Poll/@Id"))).alias("poll_id")
    return xml.select(*others, ids).distinct()
