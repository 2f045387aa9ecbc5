"""Run one job over a folder of tables and write its result as parquet.

    python -m boxtally <job> <tables_dir> <output_dir> [--master local[8]]
    python -m boxtally --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from boxtally.plans import equation_jobs, evaluation_jobs, mapping_jobs, registry_jobs

JOB_MODULES = (equation_jobs, evaluation_jobs, mapping_jobs, registry_jobs)


def jobs() -> dict:
    """Every public job function of (spark, base_dir) in the plans modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="boxtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(f"{name:40s} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in available:
        parser.print_usage(sys.stderr)
        return 2
    from boxtally.session import build_session

    spark = build_session(f"boxtally-{args.job}", master=args.master)
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    spark.stop()
    return 0
