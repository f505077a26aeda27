"""Run one job from the command line.

    python -m docweave JOB ROOT [--out PATH] [--master URL] [--show N]

``ROOT`` holds the input tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet; otherwise the first ``--show`` rows are
printed.  ``python -m docweave --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from docweave.jobs import JOBS
from docweave.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docweave", description="Run a docweave job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT")
    spark = build_session(app=f"docweave-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
