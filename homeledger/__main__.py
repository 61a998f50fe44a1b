"""Command-line runner: ``python -m homeledger <job> <data_dir> [--report-only] [--show N]``.

Runs one job on a data folder with a local or cluster session (``--master``).  A job that returns
a quality report exits with status 1 when any check failed, after the report has been stored,
which is how a scheduler learns that a refresh must stop.  ``--report-only`` exits with 0.
"""

from __future__ import annotations

import argparse
import sys

from homeledger.operators import quality
from homeledger.plans import jobs, stream_jobs
from homeledger.session import build_session

REPORT_JOBS = {"model_tests", "overview_expectations", "quality_gate", "refresh_marts",
               "incremental_refresh", "daily_refresh"}


def job_table() -> dict:
    table = {name: getattr(jobs, name) for name in dir(jobs)
             if not name.startswith("_") and callable(getattr(jobs, name))
             and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__}
    table.update({name: getattr(stream_jobs, name) for name in dir(stream_jobs)
                  if not name.startswith("_") and callable(getattr(stream_jobs, name))
                  and getattr(getattr(stream_jobs, name), "__module__", "") == stream_jobs.__name__})
    return table


def main(argv=None) -> int:
    table = job_table()
    parser = argparse.ArgumentParser(prog="homeledger")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None, help="default: the launcher's master")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--report-only", action="store_true")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = table[args.job](spark, args.data_dir)
    result.show(args.show, truncate=False)
    if not args.report_only and args.job in REPORT_JOBS:
        try:
            quality.enforce(result)
        except quality.QualityGateFailed as exc:
            print(str(exc), file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
