"""Multi-party chat formatting: every participant's view of a dialogue, as training text with masks.

For each participant the dialogue is rendered once with that speaker as the
assistant and all others as named users.  Only the assistant's words and the
end mark after them are to be learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def perspectives(messages: DataFrame, instructor: str = "system", part_turns: int = 512,
                 start: str = "<|start|>", middle: str = "<|message|>", end: str = "<|end|>") -> DataFrame:
    """One text per conversation, participant and part.

    ``messages`` holds ``conv_id``, ``turn``, ``role`` (the speaker) and
    ``text``.  Returns ``conv_id``, ``speaker``, ``part``, ``n_messages``,
    ``text`` and ``learn``: the spans (``start``, ``end``, in characters, end
    exclusive) of ``text`` that the speaker said.

    A message becomes ``<|start|>header<|message|>words<|end|>``; the header is
    ``assistant``, ``user NAME`` or, for the ``instructor``, who stands in every
    view and gets none of their own, ``system``.  Marks that occur inside a
    name or a text are broken up with a blank after the first character, so
    that nobody can forge a message.

    Conversations of over ``part_turns`` turns are cut into parts by turn
    number, so no text grows with the length of the dialogue.  Each later part
    starts with what the instructor said in earlier ones.  Within a turn, messages stand in
    order of speaker and text; messages without a turn come first, in part 0.
    A null speaker is the participant ``unknown``; a null text is empty;
    repeated rows are repeated messages.  A conversation of the instructor
    alone has no view.  Other columns are ignored.
    """
    def plain(column):
        for mark in (start, middle, end):
            column = F.replace(column, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return column

    said = messages.select(
        "conv_id", "turn", plain(F.coalesce("role", F.lit("unknown"))).alias("name"),
        plain(F.coalesce("text", F.lit(""))).alias("words"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "name", "words"))).alias("said"))
    instructs = F.col("name") == instructor
    speakers = (said.groupBy("conv_id").agg(
        F.collect_set(F.when(~instructs, F.col("name"))).alias("names"),
        F.sort_array(F.collect_list(F.when(instructs, F.struct("part", "turn", "name", "words")))).alias("rules"))
        .withColumnRenamed("conv_id", "_conv"))
    earlier = F.transform(F.filter("rules", lambda m: m["part"] < F.col("part")),
                          lambda m: F.struct(m["turn"].alias("turn"), m["name"].alias("name"), m["words"].alias("words")))
    views = (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
             .select("conv_id", "part", F.concat(earlier, "said").alias("said"), F.explode("names").alias("speaker")))

    def header(m):
        return (F.when(m["name"] == F.lit(instructor), F.lit("system"))
                .when(m["name"] == F.col("speaker"), F.lit("assistant")).otherwise(F.concat(F.lit("user "), m["name"])))

    messages_of = F.transform("said", lambda m: F.struct(
        F.concat(F.lit(start), header(m), F.lit(middle)).alias("head"), F.concat(m["words"], F.lit(end)).alias("body"),
        (m["name"] == F.col("speaker")).alias("own")))
    place = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(so_far, m):
        begin = so_far["at"] + F.length(m["head"])
        until = begin + F.length(m["body"])
        span = F.array(F.struct(begin.alias("start"), until.alias("end")))
        return F.struct(until.alias("at"), F.when(m["own"], F.concat(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    return (views.withColumn("m", messages_of)
            .select("conv_id", "speaker", "part", F.size("m").alias("n_messages"),
                    F.array_join(F.transform("m", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
                    F.aggregate("m", place, step)["spans"].alias("learn")))
