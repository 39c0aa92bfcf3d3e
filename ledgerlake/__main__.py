"""Run a job by name: ``python -m ledgerlake JOB TABLES_DIR [--output PATH] [--show N]``.

Jobs are the public functions of ``ledgerlake.plans`` modules that take
``(spark, tables_dir)``.  With ``--output`` the result is written as Parquet
(overwriting PATH); otherwise the first rows are shown.  ``--list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ("decoding", "marts", "reports", "checks", "messages", "fetching", "indexer",
                "streams", "jobs", "corrections")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerlake.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[attr] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; jobs: {', '.join(sorted(registry))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
