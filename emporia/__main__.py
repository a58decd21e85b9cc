"""Command line: run the refresh or one job.

    python -m emporia refresh --landing <folder> --lake <folder> [--as-of <date>] [--incremental-events]
    python -m emporia job <name> --raw <folder> [--out <folder>]
    python -m emporia jobs

Under spark-submit the cluster's session settings apply; locally a session is created.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from emporia.plans import jobs
from emporia.session import apply_session_settings, build_session


def available_jobs() -> dict[str, object]:
    """Public ``job(spark, raw_dir)`` functions of :mod:`emporia.plans.jobs`."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"]:
            out[name] = fn
    return out


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        apply_session_settings(active)
        return active
    return build_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="emporia")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="landing files to bronze, silver, gold and the quality report")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--as-of", help="date of the refresh; today unless given")
    refresh.add_argument("--incremental-events", action="store_true",
                         help="merge new events into the silver event table instead of rebuilding it")
    job = sub.add_parser("job", help="run one job over a folder of raw Parquet tables")
    job.add_argument("name")
    job.add_argument("--raw", required=True)
    job.add_argument("--out", help="write the result here as Parquet instead of printing a sample")
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(available_jobs().items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    spark = _session()
    if args.command == "refresh":
        from emporia.plans.refresh import end_to_end_refresh
        from emporia.sources.tables import Lakehouse
        end_to_end_refresh(Lakehouse(spark, args.lake), args.landing, as_of=args.as_of,
                           incremental_events=args.incremental_events).show(30, truncate=False)
        return 0
    fns = available_jobs()
    if args.name not in fns:
        print(f"unknown job {args.name}; see `python -m emporia jobs`", file=sys.stderr)
        return 2
    result = fns[args.name](spark, args.raw)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
