"""Command line: run one report over a data directory and write it as Parquet.

    python -m queuecast list
    python -m queuecast <report> <data_dir> <out_dir> [--master local[8]]

``<report>`` is a name from ``list`` (for example ``staffing_plan`` or
``kpi_scorecard_by_scope``); the result is written to ``<out_dir>/<report>``,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from queuecast import jobs

SUFFIX = "_report"


def reports() -> dict:
    return {name[: -len(SUFFIX)]: getattr(jobs, name) for name in sorted(dir(jobs)) if name.endswith(SUFFIX)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="queuecast", description=__doc__.split("\n")[0])
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="folder to write the report into")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    known = reports()
    if args.report == "list":
        for name, fn in known.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {summary}")
        return 0
    if args.report not in known or not args.data_dir or not args.out_dir:
        parser.error("give a report name from 'list', a data directory and an output directory")
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"queuecast-{args.report}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = known[args.report](spark, args.data_dir)
    result.write.mode("errorifexists").parquet(f"{args.out_dir.rstrip('/')}/{args.report}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
