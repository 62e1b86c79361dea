"""Run one job from the command line.

    python -m radarwatch kpi_trend_monthly /data/sources --out /data/reports/trend
    spark-submit --master yarn -m radarwatch ... (or a launcher script calling main())

Without --out the first rows are printed; with --out the result is written to that new
folder (it must not exist) as Parquet, JSON or CSV.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from radarwatch.plans import jobs


def job_names() -> list[str]:
    """Public functions of the jobs module that take (spark, root) and return a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="radarwatch", description="Run one radarwatch job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--out", help="new folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master when no session is running")
    args = parser.parse_args(argv)

    if spark is None:
        from radarwatch.session import build_session
        spark = build_session(f"radarwatch-{args.job}", args.master)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
