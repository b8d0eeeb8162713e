"""Streaming jobs over the landed vote actions of a tables folder.

Each job runs the vote pipeline over every landed file (``availableNow``)
in a fresh run folder and returns the table it keeps current.  Run again
with the same ``out_dir`` and it resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtally.session import run_folder
from voxtally.streaming.differences import EventTable
from voxtally.streaming.verdicts import VerdictStream
from voxtally.streaming.votes import VoteStream


def _run(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None,
         max_files_per_trigger: int | None) -> VoteStream:
    stream = VoteStream(spark, tables_dir, tables_dir, out_dir or run_folder(spark, job),
                        max_files_per_trigger=max_files_per_trigger)
    stream.run_available()
    return stream


def stream_vote_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed kept current from the streamed vote actions."""
    return _run(spark, tables_dir, "stream_vote_changes", out_dir, max_files_per_trigger).changes()


def stream_score_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Polls queued for rescoring as effective vote changes stream in."""
    return _run(spark, tables_dir, "stream_score_queue", out_dir, max_files_per_trigger).score_queue()


def stream_story_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity-story update times kept current as vote creates stream in."""
    return _run(spark, tables_dir, "stream_story_updates", out_dir, max_files_per_trigger).story_table()


def live_tallies_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-answer tallies kept current from the current-votes counts and the streamed changes."""
    return _run(spark, tables_dir, "live_tallies_stream", out_dir, max_files_per_trigger).tallies()


def stream_vote_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The events of effective vote changes, as a consumer that keeps a table of them holds them."""
    out_dir = out_dir or run_folder(spark, "stream_vote_events")
    table = EventTable(spark, f"{out_dir}/events")
    VoteStream(spark, tables_dir, tables_dir, out_dir, max_files_per_trigger=max_files_per_trigger,
               consumers=[table]).run_available()
    return table.read()


def stream_vote_verdicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Every streamed vote action accepted or rejected by its poll as it stood then, with the polls' edits streaming in too."""
    stream = VerdictStream(spark, tables_dir, tables_dir, out_dir or run_folder(spark, "stream_vote_verdicts"), max_files_per_trigger)
    stream.run_available()
    return stream.verdicts()
