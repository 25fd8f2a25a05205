"""Run one job from the command line and store or show its result.

    spark-submit --py-files tessera.zip -m tessera.cli JOB TABLES_DIR [--output PATH] [--show N]
    python -m tessera.cli --list

A job is a function of ``(spark, tables_dir)`` in :mod:`tessera.plans` marked
with :func:`tessera.plans.registry.job`; ``--list`` prints their names.  The result is written as Parquet to
``--output`` (replacing it) or, with ``--show``, printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

import tessera.plans


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plan modules, by name."""
    jobs: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and getattr(fn, "is_job", False):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description="Run one tessera job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet, replacing what is there")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(name)
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job name and a tables folder")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
