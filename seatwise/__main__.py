"""Command line: list the jobs, or run one and write its result.

    python -m seatwise list
    python -m seatwise run overlap_report --input /data/tenure --output /out/overlap --csv
"""

from __future__ import annotations

import argparse
import sys

from seatwise.plans.registry import jobs
from seatwise.session import local_session
from seatwise.sources.sinks import write_report_csv, write_table


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="seatwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder with the input Parquet tables")
    run.add_argument("--output", required=True, help="folder to write the result to")
    run.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    run.add_argument("--master", default=None, help="local master such as local[8]; default: the "
                     "session the launcher (spark-submit) provides, else local[*]")
    whole = sub.add_parser("write-all", help="write every table the batch jobs produce")
    whole.add_argument("--input", required=True)
    whole.add_argument("--output", required=True)
    whole.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.command == "run" and args.job not in registry:
        parser.error(f"unknown job {args.job}")
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        active = SparkSession.getActiveSession()
        spark = active or local_session()
    if args.command == "write-all":
        from seatwise.plans.write_all import write_all_tables

        for name, path in write_all_tables(spark, args.input, args.output).items():
            print(f"{name}: {path}")
        return 0
    result = registry[args.job](spark, args.input)
    (write_report_csv if args.csv else write_table)(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
