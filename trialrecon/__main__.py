"""Run one job from the command line and save its result.

    python -m trialrecon JOB TABLES_DIR OUT_DIR [--master URL] [--format parquet|csv]

``JOB`` is the name of a job in ``trialrecon.plans`` (for example
``program_progress``, ``conflict_list`` or ``merge_bundle``);
``python -m trialrecon --list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect

from trialrecon.plans import exports, jobs, workbooks
from trialrecon.session import build_session


def available_jobs() -> dict:
    found = {}
    for module in (jobs, workbooks, exports):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(func).parameters)
            if func.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = func
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trialrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, func in sorted(found.items()):
            print(f"{name:28s} {(func.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in found or not args.tables_dir or not args.out_dir:
        parser.error("give a known JOB, TABLES_DIR and OUT_DIR (see --list)")
    spark = build_session(args.master, app_name=f"trialrecon-{args.job}")
    result = found[args.job](spark, args.tables_dir)
    writer = result.write
    if args.format == "csv":
        writer.option("header", True).csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)


if __name__ == "__main__":
    main()
