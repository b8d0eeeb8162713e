"""Run one job from the command line.

    python -m voxtally JOB TABLES_DIR [--out FOLDER | --explain] [--show N] [--set name=value ...] [--master URL]

JOB is any job of :mod:`voxtally.plans` or :mod:`voxtally.streaming.jobs`
(``python -m voxtally --list`` prints them).  Parameters are passed with
``--set``, for example ``--set as_of=2026-05-01T00:00:00Z --set size=6``;
DataFrame parameters (a merge's ``user_map``) take a parquet path.
The result is written as parquet to ``--out`` (a new folder) or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from voxtally.plans import access, changes, community, documents, edits, listing, polls, scoring, tallies, votelog
from voxtally.streaming import jobs as streaming_jobs

MODULES = [tallies, polls, access, scoring, listing, documents, votelog, changes, community, edits, streaming_jobs]


def available_jobs() -> dict:
    """Every public job taking (spark, tables_dir, ...), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m voxtally", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the result's formatted physical plan instead of computing it "
                             "(jobs that write tables still write them)")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not args.tables_dir:
        parser.error("TABLES_DIR is required")
    params = dict(item.split("=", 1) for item in args.set)

    from pyspark.sql import SparkSession

    from voxtally.session import build_session

    existing = SparkSession.getActiveSession()
    spark = build_session(f"voxtally {args.job}", master=args.master)
    fn = jobs[args.job]
    annotations = {n: str(p.annotation) for n, p in inspect.signature(fn).parameters.items()}
    # DataFrame parameters (such as a merge's user map) are given as parquet paths.
    kwargs = {k: spark.read.parquet(v) if annotations.get(k) == "DataFrame" else _value(v) for k, v in params.items()}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
