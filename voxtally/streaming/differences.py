"""What a micro-batch of vote actions changes: in the change feed, in the tables that follow from it, and as events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators.votelog import effect
from voxtally.session import bounded_broadcast
from voxtally.sources.sinks import read_all_committed, write_tables_together

EVENTS = {"create": "AfterCreate", "update": "AfterUpdate", "delete": "AfterDelete"}
WITHDRAWN = "Withdrawn"
EVENT_SCHEMA = ("action_id long, event string, poll_id string, user_id long, answer_id string, last_updated_utc timestamp, "
                "corrects boolean")


def feed_differences(keys: DataFrame) -> DataFrame:
    """The rows of the change feed that are new or other than before the micro-batch.

    ``keys`` has one row per (poll, user) that the batch touched: its starting
    answer, its accepted actions so far, each with the time of the batch that
    brought it, and the time of this batch.  ``was`` is what the feed said
before, null for new actions.

    Each row holds all that its key needs, so nothing is shuffled: the feed is
    taken from the sorted history, once with all actions and once with those
    known before.  Sorted together, both results of an action are neighbours.
    """
    parts = ["action_utc", "action_id", "action", "answer_id"]
    action = lambda a: F.struct(*[a[p].alias(p) for p in parts])

    def feed(actions: str, known: bool) -> Column:
        def result(a: Column, i: Column) -> Column:
            last = F.get(actions, i - 1)
            old = F.when(i == 0, F.col("start_answer_id")).when(last["action"] == "vote", last["answer_id"])
            new = F.when(a["action"] == "vote", a["answer_id"])
            return F.struct(action(a).alias("a"), F.lit(not known).alias("now"), F.struct(
                effect(a["action"], a["answer_id"], old).alias("op"), old.alias("old_answer_id"), new.alias("new_answer_id")).alias("result"))
        return F.transform(actions, result)

    # Of the copies of an action the one that came first counts.
    copies = F.sort_array(F.transform("history", lambda a: F.struct(*[a[p].alias(p) for p in parts], a["batch_time"].alias("batch_time"))))
    first = F.filter("_copies", lambda a, i: (i == 0) | ~action(a).eqNullSafe(action(F.get("_copies", i - 1))))
    both = (keys.withColumn("_copies", copies).withColumn("_all", first)
            .withColumn("_known", F.filter("_all", lambda a: a["batch_time"] != F.col("batch_time")))
            .withColumn("_both", F.sort_array(F.concat(feed("_all", known=False), feed("_known", known=True)))))
    before = lambda i: F.get("_both", i - 1)
    compared = F.transform("_both", lambda r, i: F.struct(
        r["a"].alias("a"), r["now"].alias("now"), r["result"].alias("result"),
        F.when((i > 0) & ~before(i)["now"] & (before(i)["a"].eqNullSafe(r["a"])), before(i)["result"]).alias("was")))
    return (both.select("poll_id", "user_id", F.explode(compared).alias("r")).filter("r.now and not (r.was <=> r.result)")
            .select("r.a.action_id", "poll_id", "user_id", "r.a.action_utc", "r.result.*", "r.was"))


def added_counts(counts: DataFrame, differences: DataFrame) -> DataFrame:
    """``counts`` (answer_id, poll_id, vote_count) after the differences; answers that it lacks stay out."""
    parts = [("new_answer_id", 1), ("old_answer_id", -1), ("was.new_answer_id", -1), ("was.old_answer_id", 1)]
    signed = F.array(*[F.struct(F.col(c).alias("answer_id"), F.lit(n).alias("n")) for c, n in parts])
    added = (differences.select("poll_id", F.explode(signed).alias("d")).filter("d.answer_id is not null")
             .groupBy("poll_id", "d.answer_id").agg(F.sum("d.n").alias("_n")))
    return (counts.join(added, ["poll_id", "answer_id"], "left")
            .select("answer_id", "poll_id", (F.col("vote_count") + F.coalesce("_n", F.lit(0))).alias("vote_count")))


def poll_activity(changes: DataFrame) -> DataFrame:
    """Per poll: effective changes and new votes of the feed, each with the time of the last."""
    effective, create = F.col("op") != "noop", F.col("op") == "create"
    return changes.groupBy("poll_id").agg(
        F.count_if(effective).alias("changes"), F.max(F.when(effective, F.col("action_utc"))).alias("last_change_utc"),
        F.count_if(create).alias("creates"), F.max(F.when(create, F.col("action_utc"))).alias("last_create_utc"))


def added_activity(activity: DataFrame, differences: DataFrame, feed: Callable[[], DataFrame]) -> DataFrame:
    """``activity`` as :func:`poll_activity` gives it, after the differences.

    Counts are added and times only rise, but for polls whose last change or
    last new vote a late action has undone: these are taken from the whole
    feed again, which is read only if there are any.
    """
    def parts(name: str, time: str, holds: Callable[[Column], Column]) -> list[Column]:
        now, then = holds(F.col("op")), F.coalesce(holds(F.col("was.op")), F.lit(False))
        return [F.sum(now.cast("long") - then.cast("long")).alias(f"_{name}"),
                F.max(F.when(now, F.col("action_utc"))).alias(f"_{time}"),
                F.max(F.when(then & ~now, F.col("action_utc"))).alias(f"_undone_{name}")]

    added = differences.groupBy("poll_id").agg(*parts("changes", "last_change_utc", lambda op: op != "noop"),
                                               *parts("creates", "last_create_utc", lambda op: op == "create"))
    merged = activity.join(added, "poll_id", "full").select(
        "poll_id",
        *[(F.coalesce(n, F.lit(0)) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in ("changes", "creates")],
        *[F.greatest(t, f"_{t}").alias(t) for t in ("last_change_utc", "last_create_utc")],
        (F.coalesce(F.col("_undone_changes") >= F.greatest("last_change_utc", "_last_change_utc"), F.lit(False))
         | F.coalesce(F.col("_undone_creates") >= F.greatest("last_create_utc", "_last_create_utc"), F.lit(False))).alias("_undone"))
    columns = ["poll_id", "changes", "last_change_utc", "creates", "last_create_utc"]
    undone = merged.filter("_undone").select("poll_id")
    if undone.isEmpty():
        return merged.select(*columns)
    return (merged.filter("not _undone").select(*columns)
            .unionByName(poll_activity(feed().join(undone, "poll_id", "left_semi"))))


def vote_events(differences: DataFrame) -> DataFrame:
    """Events for consumers: action_id, event, poll_id, user_id, answer_id, last_updated_utc.

    ``event`` is AfterCreate, AfterUpdate or AfterDelete, and replaces an
    earlier event of the same action.  Withdrawn means that the earlier event
    no longer holds.  Actions without effect raise no event.  ``corrects`` tells
    whether there was an earlier event.
    """
    def event(op: str, old: str, new: str) -> Column:
        name = F.coalesce(*[F.when(F.col(op) == k, F.lit(v)) for k, v in EVENTS.items()])
        return F.when(F.col(op) != "noop", F.struct(name.alias("event"), F.when(F.col(op) == "delete", F.col(old)).otherwise(F.col(new)).alias("answer_id")))

    return (differences.withColumn("_now", event("op", "old_answer_id", "new_answer_id"))
            .withColumn("_then", event("was.op", "was.old_answer_id", "was.new_answer_id"))
            .filter("not (_now <=> _then)")
            .select("action_id", F.coalesce("_now.event", F.lit(WITHDRAWN)).alias("event"), "poll_id", "user_id",
                    F.coalesce("_now.answer_id", "_then.answer_id").alias("answer_id"), F.col("action_utc").alias("last_updated_utc"),
                    F.col("_then").isNotNull().alias("corrects")))


class BatchRows:
    """Rows that micro-batches store in a folder, each batch as one committed change set.

    A repeated batch takes the place of its earlier attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def add(self, rows: DataFrame, batch_id: int) -> None:
        write_tables_together(self.path, {"rows": rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))}, number=batch_id)

    def read(self) -> DataFrame:
        """All rows, with their ``batch_id``."""
        stored = read_all_committed(self.spark, self.path, "rows")
        return self.spark.createDataFrame([], f"{self.schema}, batch_id long") if stored is None else stored

    def latest(self, key: str) -> DataFrame:
        """The row of the last micro-batch for each ``key``.

        Rows that take the place of an earlier one are marked ``corrects``.
        They are few, so the others are only compared with them.
        """
        rows = self.read()
        last = rows.filter("corrects").groupBy(key).agg(F.max("batch_id").alias("_last"))
        return (rows.join(bounded_broadcast(last, 1_000_000), key, "left")
                .filter("_last is null or batch_id = _last").drop("_last", "corrects"))


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """The row of the last micro-batch for each ``key``."""
    others = F.struct(*[c for c in rows.columns if c != key])
    return rows.groupBy(key).agg(F.max_by(others, "batch_id").alias("_last")).select(key, "_last.*")


class EventTable:
    """A consumer that keeps the events in a folder, and gives those that hold.

    A repeated batch stores the same events again in place of the first ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = BatchRows(spark, path, EVENT_SCHEMA)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        self.stored.add(events, batch_id)

    def read(self) -> DataFrame:
        return self.stored.latest("action_id").filter(F.col("event") != WITHDRAWN).drop("batch_id")
