"""Run one audit job from the command line.

    python -m tableaudit JOB DATA_DIR [--out PATH] [--show N]

JOB is a job name (see ``python -m tableaudit --list``); DATA_DIR holds the
tables as ``<name>.parquet``. The result is shown, and written as Parquet
to PATH when given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import baseline, loan_audit, loan_cleaning, model_scores, report, request_queue, upload_jobs
from .streaming import monitors, uploads

MODULES = (loan_audit, loan_cleaning, model_scores, baseline, report, upload_jobs, request_queue, monitors, uploads)


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, f in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(f) or f.__module__ != module.__name__:
                continue
            sig = inspect.signature(f)
            required = [p for p, v in sig.parameters.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = f
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tableaudit", description="Run one audit job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("give a known job and the folder holding the tables")
    spark = SparkSession.builder.appName(f"tableaudit {args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
