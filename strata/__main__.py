"""Run one job from the command line.

    python -m strata <job> <source_dir> [--output PATH] [--show N]

The job's result is written as Parquet to PATH when given, else its first N
rows are shown.  ``python -m strata --list`` lists the jobs.  ``publish_landing_files``
also takes ``--prefix`` and ``--root``, the catalog prefix and the folder of its tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strata import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--prefix")
    parser.add_argument("--root")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    options = {k: v for k, v in (("prefix", args.prefix), ("root", args.root)) if v}
    if options.keys() - inspect.signature(table[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --prefix or --root")
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = table[args.job](spark, args.source_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
