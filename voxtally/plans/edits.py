"""Poll-edit job: validate and apply create/update submissions in order, write the new polls table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators.edits import edit_outcomes, edit_results, edited_polls, hooked
from voxtally.session import run_folder
from voxtally.sources.sinks import write_table, write_tables_together
from voxtally.sources.tables import Tables


def apply_poll_edits(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     before_hooks: Sequence[Callable[[DataFrame], DataFrame]] = ()) -> DataFrame:
    """Apply every poll edit in submission order; returns one outcome row per edit.

    Writes, as one committed change set, the new polls table and the
    quarantine of rejected edits (the submitted edit with its reason), and
    next to it the outcome of every edit.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "apply_poll_edits")
    outcomes = edit_outcomes(hooked(t.poll_edits, before_hooks), t.polls, t.community_groups, t.site_users, t.permission_grants)
    outcomes = spark.read.parquet(write_table(outcomes, f"{out_dir}/edit_outcomes"))
    results = edit_results(outcomes)
    rejected = t.poll_edits.join(results.filter(F.col("reject_reason").isNotNull())
                                 .select("edit_id", "reject_reason"), "edit_id")
    write_tables_together(out_dir, {"polls": edited_polls(t.polls, outcomes), "poll_edit_rejections": rejected})
    return results
