"""Run one job from the command line.

    python -m jobtide <job> --tables <folder> [--work <folder>] [--out <folder>] [--show N]

On a cluster, ship the package (``--py-files jobtide.zip``) and run the same
module through ``spark-submit``.

``--tables`` holds one Parquet dataset per stored table; ``--work`` is the
shared folder written tables go to (else the session's setting); ``--out``
writes the job's result as Parquet (replacing the folder); otherwise the row
count and the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from jobtide.jobs import JOB_NAMES, job
from jobtide.session import WORK_DIR_CONF, build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobtide", description="Run one jobtide job.")
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("--tables", required=True, help="folder with <table>.parquet datasets")
    parser.add_argument("--work", help="shared folder for written tables and checkpoints")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"jobtide-{args.job}", master=args.master)
    if args.work:
        spark.conf.set(WORK_DIR_CONF, args.work)
    result = job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
