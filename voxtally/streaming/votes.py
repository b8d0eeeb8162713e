"""The vote log as a two-stage Structured Streaming job.

Stage 1 reads landed vote-action files as a file stream with the declared
schema and validates each action once against the static tables
(stream-static joins), writing every action with its reject_reason to a
file sink partitioned by outcome: ``outcome=rejected`` is the quarantine,
``outcome=accepted`` the accepted log.  Rejected actions therefore never
enter a user's sequence.

Stage 2 reads the accepted log as a stream (the file sink's commit log makes
this exactly-once) into a streaming aggregation keyed by (poll_id, user_id)
whose state is the key's accepted history (``collect_set`` in update mode,
kept by Spark's state store, JVM side), each action with the time of the
batch that brought it.  ``foreachBatch`` therefore knows, for each key it
touched, the change feed with and without the batch's own actions, and works
on the difference.  A late action that arrives after later actions of its key
changes their rows too.  Ops follow action order, never arrival order, and
retried copies make no difference.

Each micro-batch then does three things, in this order:

* it appends the new and changed rows of the feed, under its batch id;
* it writes the next version of the tables that follow from the feed: votes
  per answer, and per poll the changes to score and the votes for its story;
* it hands the events to the registered consumers.

A micro-batch repeated after a crash sees the same state and the same batch
time.  It starts from the version before its own, and gives the same rows
under the same batch id, so nothing counts twice.  Nothing is ever deleted;
versions older than the last one may be removed by a retention job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voxtally.operators import tally
from voxtally.operators.votelog import validate_actions
from voxtally.sources.sinks import latest_number, read_committed, write_tables_together
from voxtally.sources.tables import SCHEMAS, Tables
from voxtally.streaming.differences import BatchRows, added_activity, added_counts, feed_differences, vote_events

# Stage 1's output: each landed action with its reject_reason, partitioned by outcome.
VALIDATED_SCHEMA = T.StructType(
    [f for f in SCHEMAS["vote_actions"].fields if f.name != "client"]
    + [T.StructField("reject_reason", T.StringType()), T.StructField("outcome", T.StringType())])

FEED_SCHEMA = ("action_id long, poll_id string, user_id long, action_utc timestamp, op string, old_answer_id string, "
               "new_answer_id string, corrects boolean")
NO_ACTIVITY = "poll_id string, changes long, last_change_utc timestamp, creates long, last_create_utc timestamp"


def action_stream(spark: SparkSession, source_dir: str, pattern: str = "vote_actions*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed vote-action files as a stream, read with the declared schema, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS["vote_actions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")  # files, or folders of part files


class VoteStream:
    """The streaming vote pipeline over a landing folder, with its outputs under ``out_dir``.

    ``out_dir`` must be a shared folder: it holds the checkpoints, the
    validated actions (accepted and quarantined), the feed and the table versions.

    Each of ``consumers`` is called with the events of a micro-batch (see
    :func:`~voxtally.streaming.differences.vote_events`) and its batch id,
    after the batch's changes are stored.  If one fails, the query stops, and
    the next start repeats the batch: the same events under the same id.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, source_dir: str, out_dir: str,
                 pattern: str = "vote_actions*.parquet", max_files_per_trigger: int | None = None,
                 partitions: int | None = None, consumers: Sequence[Callable[[DataFrame, int], None]] = ()):
        self.spark = spark
        self.consumers = consumers
        # Shuffle and state-store partitions of both stages (streaming plans do not coalesce them at run
        # time); by default one per core of the cluster.  Fixed in the checkpoint at the first run.
        self.partitions = partitions or spark.sparkContext.defaultParallelism
        self.tables = Tables(spark, tables_dir)
        self.source_dir, self.pattern, self.max_files = source_dir, pattern, max_files_per_trigger
        self.out_dir = out_dir.rstrip("/")
        self.feed = BatchRows(spark, f"{self.out_dir}/feed", FEED_SCHEMA)

    def _validated(self) -> DataFrame:
        t = self.tables
        # No watermark: it would drop actions that land late.  Retried copies are harmless, since the key
        # history is a set and the quarantine is read distinct.
        stream = action_stream(self.spark, self.source_dir, self.pattern, self.max_files)
        return validate_actions(stream, t.polls, t.poll_answers, t.community_groups, t.site_users,
                                t.permission_grants)

    def _fold_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store what this micro-batch changes in the feed and in the tables that follow from it; tell the consumers."""
        differences = feed_differences(batch.persist()).persist()
        self.feed.add(differences.withColumn("corrects", F.col("was").isNotNull()).drop("was"), batch_id)
        counts, activity = self._version(batch_id - 1)
        write_tables_together(f"{self.out_dir}/current/{batch_id}", {
            "answer_counts": added_counts(counts, differences),
            "poll_activity": added_activity(activity, differences, self.changes)}, number=batch_id)
        if self.consumers:
            events = vote_events(differences)
            for consumer in self.consumers:
                consumer(events, batch_id)
        differences.unpersist()
        batch.unpersist()

    def _version(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Votes per answer and activity per poll after a micro-batch; -1 stands for the time before the first."""
        if batch_id < 0:
            return (tally.vote_counts(self.tables.poll_answers, self.tables.poll_votes).select("answer_id", "poll_id", "vote_count"),
                    self.spark.createDataFrame([], NO_ACTIVITY))
        run = f"{self.out_dir}/current/{batch_id}"
        return read_committed(self.spark, run, "answer_counts"), read_committed(self.spark, run, "poll_activity")

    def _start(self, writer) -> StreamingQuery:
        """Start a query with this stream's partition count (the query keeps its own copy of the settings)."""
        key = "spark.sql.shuffle.partitions"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, str(self.partitions))
        try:
            return writer.start()
        finally:
            self.spark.conf.set(key, before)

    def _validate_query(self, trigger: dict) -> StreamingQuery:
        """Stage 1: validate each landed action once; write it with its outcome (the quarantine is 'rejected')."""
        validated = self._validated().select(
            "action_id", "action_utc", "received_utc", "poll_id", "user_id", "answer_id", "action", "reject_reason",
            F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"))
        return self._start(validated.writeStream.format("parquet").partitionBy("outcome")
                           .option("path", f"{self.out_dir}/validated")
                           .option("checkpointLocation", f"{self.out_dir}/checkpoints/validate").trigger(**trigger))

    def _fold_query(self, trigger: dict) -> StreamingQuery:
        """Stage 2: keep each key's accepted history in aggregation state and fold the touched keys per batch."""
        accepted = (self.spark.readStream.schema(VALIDATED_SCHEMA).parquet(f"{self.out_dir}/validated")
                    .filter(F.col("outcome") == "accepted"))
        start = self.tables.poll_votes.select("poll_id", "user_id", F.col("answer_id").alias("start_answer_id"))
        # In a stream the current time is that of the micro-batch, also when the batch is repeated.
        history = (accepted.withColumn("batch_time", F.current_timestamp()).join(start, ["poll_id", "user_id"], "left")
                   .groupBy("poll_id", "user_id")
                   .agg(F.collect_set(F.struct("action_id", "action_utc", "answer_id", "action", "batch_time")).alias("history"),
                        F.max("start_answer_id").alias("start_answer_id"))
                   .withColumn("batch_time", F.current_timestamp()))
        return self._start(history.writeStream.outputMode("update").foreachBatch(self._fold_batch)
                           .option("checkpointLocation", f"{self.out_dir}/checkpoints/fold").trigger(**trigger))

    def start(self, interval: str = "30 seconds") -> list[StreamingQuery]:
        """Run both stages continuously, one micro-batch per ``interval`` (stage 2 follows stage 1's commits)."""
        trigger = {"processingTime": interval}
        first = self._validate_query(trigger)
        # Stage 2 needs stage 1's output folder to exist before it can be read as a stream.
        while not first.recentProgress:
            first.awaitTermination(1)
        return [first, self._fold_query(trigger)]

    def run_available(self) -> None:
        """Process every landed file through both stages, then stop (a restartable batch-style run)."""
        self._validate_query({"availableNow": True}).awaitTermination()
        self._fold_query({"availableNow": True}).awaitTermination()

    def changes(self) -> DataFrame:
        """The change feed: the latest row of every accepted action."""
        return self.feed.latest("action_id").select("action_id", "poll_id", "user_id", "action_utc", "op",
                                                    "old_answer_id", "new_answer_id")

    def quarantine(self) -> DataFrame:
        """Rejected actions with their reason, one row per action_id (retried copies collapse)."""
        return (self.spark.read.schema(VALIDATED_SCHEMA).parquet(f"{self.out_dir}/validated")
                .filter(F.col("outcome") == "rejected").drop("outcome").dropDuplicates(["action_id"]))

    def _current(self) -> tuple[DataFrame, DataFrame]:
        return self._version(latest_number(self.spark, f"{self.out_dir}/current/*", default=-1))

    def score_queue(self) -> DataFrame:
        """Polls to rescore: (poll_id, changes, last_change_utc) of those with effective changes."""
        return self._current()[1].filter("changes > 0").select("poll_id", "changes", "last_change_utc")

    def story_table(self) -> DataFrame:
        """Per enabled poll: last update from creation and vote creates, and the number of creates."""
        return (self.tables.polls.filter(F.col("is_enabled")).select("poll_id", "created_utc")
                .join(self._current()[1], "poll_id", "left")
                .select("poll_id", F.greatest("created_utc", "last_create_utc").alias("last_update_utc"),
                        F.coalesce("creates", F.lit(0)).cast("bigint").alias("new_votes")))

    def tallies(self) -> DataFrame:
        """Current votes per answer."""
        return self._current()[0]

    def poll_activity(self) -> DataFrame:
        """Per poll with accepted actions: effective changes and new votes, each with the time of the last."""
        return self._current()[1]
