"""Sinks: table versions written as folders, committed together by a marker.

A job never rewrites its input.  A change set (several tables that must
appear together) is written by one *attempt* into its own folder,
``<run>/attempt-<id>/tables/<name>.parquet`` -- the layout
:mod:`voxtally.sources.tables` reads -- and only then is the marker
``<run>/_commit-<id>`` written, naming the attempt and its tables.  Readers
go through a marker, so a crash between tables leaves no half-applied
version visible, and a rerun into the same run folder simply writes a new
attempt: nothing is deleted or overwritten.  Attempts are numbered, and
readers get the last committed one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from voxtally.sources.tables import table_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet to a new folder and return its path.

    That is ``path``, or ``path-2``, ``path-3``, ... where earlier runs have
    left something there.
    """
    number = 1
    while True:
        target = path if number == 1 else f"{path}-{number}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        try:
            w.parquet(target)
            return target
        except AnalysisException as e:
            if e.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            number += 1


def write_tables_together(run_dir: str, tables: dict[str, DataFrame], number: int | None = None) -> dict[str, str]:
    """Write the tables of one change set as a new attempt, then the marker that commits them.

    ``number`` is by default one more than the last attempt's.
    """
    spark = next(iter(tables.values())).sparkSession
    if number is None:
        number = latest_number(spark, run_dir, default=0) + 1
    attempt = f"{number:06d}-{uuid.uuid4().hex[:12]}"
    base = f"{run_dir}/attempt-{attempt}/tables"
    paths = {name: write_table(df, table_path(base, name)) for name, df in tables.items()}
    marker = json.dumps({"number": number, "attempt": attempt, "tables": sorted(tables)})
    spark.createDataFrame([(marker,)], "commit string").coalesce(1).write.mode("errorifexists").text(
        f"{run_dir}/_commit-{attempt}")
    return paths


def _commits(spark: SparkSession, run_dir: str) -> list[dict]:
    try:
        return [json.loads(r[0]) for r in spark.read.text(f"{run_dir}/_commit-*").collect()]
    except AnalysisException:
        return []


def latest_number(spark: SparkSession, run_dir: str, default: int) -> int:
    """The highest number committed in ``run_dir``, which may be a pattern of folders."""
    return max((c["number"] for c in _commits(spark, run_dir)), default=default)


def _latest_commit(spark: SparkSession, run_dir: str) -> dict:
    rows = _commits(spark, run_dir)
    if not rows:
        raise FileNotFoundError(f"no committed change set in {run_dir}")
    return max(rows, key=lambda r: (r["number"], r["attempt"]))


def committed_tables_dir(spark: SparkSession, run_dir: str) -> str:
    """The tables folder of a committed attempt of ``run_dir``: the input folder for the next job."""
    return f"{run_dir}/attempt-{_latest_commit(spark, run_dir)['attempt']}/tables"


def read_all_committed(spark: SparkSession, run_dir: str, name: str) -> DataFrame | None:
    """Table ``name`` of all change sets in ``run_dir`` together, for runs that commit one part after the other."""
    last = {c["number"]: c["attempt"] for c in sorted(_commits(spark, run_dir), key=lambda c: c["attempt"]) if name in c["tables"]}
    paths = [table_path(f"{run_dir}/attempt-{attempt}/tables", name) for attempt in last.values()]
    return spark.read.parquet(*paths) if paths else None


def read_committed(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the committed change set in ``run_dir``."""
    latest = _latest_commit(spark, run_dir)
    if name not in latest["tables"]:
        raise KeyError(f"{name} is not part of the change set at {run_dir}")
    return spark.read.parquet(table_path(f"{run_dir}/attempt-{latest['attempt']}/tables", name))
