"""Run one job from the command line and write its result as Parquet.

    python -m fleetpulse JOB TABLES_DIR OUT_DIR [--master local[8]] [--as-of 2024-04-02T00:00:00Z]
"""

from __future__ import annotations

import argparse
import inspect

from fleetpulse import jobs
from fleetpulse.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse", description="Run one monitoring job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder with one Parquet table per name")
    parser.add_argument("out_dir", help="folder to write the job's result to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--as-of", default=None, help="logical run time (ISO 8601)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.as_of:
        spark.conf.set("fleetpulse.as_of", args.as_of)
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
