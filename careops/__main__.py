"""Run one careops job and write its result.

    python -m careops <job> <feeds_path> <output_path> [--format parquet|csv|json]
    spark-submit --py-files careops.zip careops/__main__.py <job> <feeds_path> <output_path>
    python -m careops import_csv <csv_folder> <feeds_path>
    python -m careops schedule_view <feeds_path> <output_path> --set facility_id=3 specialty=Oncology
    python -m careops --list

The output path must not exist yet. ``job`` is a function name of :mod:`careops.jobs` (for example
``monthly_facility_revenue`` or ``warehouse_build``); ``feeds_path`` is the
folder with the raw feeds and catalogs, which ``import_csv`` makes from CSV
extracts. The session's ``spark.checkpoint.dir``
must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from careops import jobs
from careops.sources.export import export_csv, export_json
from careops.sources.feeds import import_csv


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="careops", description="Run a careops job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("feeds_path", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    parser.add_argument("--set", nargs="+", default=[], metavar="NAME=VALUE", help="further arguments of the job")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.feeds_path and args.output_path) or args.job not in ["import_csv", *job_names()]:
        parser.print_usage(sys.stderr)
        return 2
    chosen = dict(pair.partition("=")[::2] for pair in args.set)
    known = list(inspect.signature(getattr(jobs, args.job)).parameters)[2:] if args.job != "import_csv" else []
    if unknown := sorted(set(chosen) - set(known)):
        print(f"{args.job} has no argument {', '.join(unknown)}; it takes {', '.join(known) or 'none'}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"careops-{args.job}").getOrCreate()
    if args.job == "import_csv":
        import_csv(spark, args.feeds_path, args.output_path)
        return 0
    result = getattr(jobs, args.job)(spark, args.feeds_path, **chosen)
    if args.format == "csv":
        export_csv(result, args.output_path)
    elif args.format == "json":
        export_json(result, args.output_path)
    else:
        result.write.mode("errorifexists").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
