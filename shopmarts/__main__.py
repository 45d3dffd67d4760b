"""Run one job from the command line.

    python -m shopmarts <job> <source_dir> [--output PATH] [--show N]

The job's result is written to PATH as Parquet (replacing it) or shown.
Jobs are the functions of :mod:`shopmarts.plans.jobs`; ``--list`` names them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shopmarts.plans import jobs


def job_names() -> list[str]:
    """Names of the jobs that take (spark, source_dir)."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="shopmarts", description="Run a retail-mart job on Spark.")
    parser.add_argument("job", nargs="?", help="job name, e.g. run_all_marts")
    parser.add_argument("source_dir", nargs="?", help="folder holding the eight raw sources as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.source_dir:
        parser.error("source_dir is required")
    spark = SparkSession.builder.appName(f"shopmarts {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
