"""Run one job from the command line.

    python -m clickspark funnel_report /data/shop
    python -m clickspark daily_kpis /data/shop --out /data/reports/daily_kpis
    python -m clickspark --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickspark import jobs


def available() -> dict:
    """Every job: public functions of ``clickspark.jobs`` taking ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickspark", description="Run a clickstream job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. funnel_report")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs_by_name = available()
    if args.list:
        for name, fn in sorted(jobs_by_name.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job name and a data folder, or --list")
    if args.job not in jobs_by_name:
        parser.error(f"unknown job {args.job!r}; see --list")

    from clickspark.session import build_session
    spark = build_session(args.master)
    result = jobs_by_name[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
