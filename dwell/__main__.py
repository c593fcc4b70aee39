"""Run one job from the command line and write its result.

    python -m dwell device_report /data/tables --out /data/reports/week --format parquet
    python -m dwell --list

Jobs are the ``<name>_job`` functions of the ``dwell.plans`` modules.
Keyword parameters of a job (periods, moments) can be passed as
``--param start="2026-12-01 00:00:00"``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from dwell.session import build_session

PLAN_MODULES = ["report", "ingest", "signal", "fleet", "serving", "streams"]


def discover_jobs() -> dict:
    jobs = {}
    for mod_name in PLAN_MODULES:
        module = importlib.import_module(f"dwell.plans.{mod_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dwell", description="Run a dwell job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. device_report")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here (else print the first rows)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], help="job keyword parameter as key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = jobs[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
