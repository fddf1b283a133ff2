"""Run one job from the command line.

    python -m feedlens JOB FOLDER [--out PATH] [--show N]

FOLDER holds the Parquet tables. With ``--out`` the result is written there as Parquet (the
command refuses an existing folder); otherwise the first ``--show`` rows are printed. ``--list``
prints the job names. The Spark session comes from the environment (``spark-submit`` settings or
a local default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedlens.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedlens", description="Run a feedlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.job or not args.folder:
        parser.error("JOB and FOLDER are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; try --list")
    spark = SparkSession.builder.appName(f"feedlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
