"""Run any report over a folder of tables and write the result, for
``spark-submit``:

    spark-submit --py-files linkledger.zip linkledger/report_cli.py \\
        sales.daily_revenue s3://bucket/tables s3://bucket/reports/daily_revenue

The report is named ``<module>.<name>``, for the function
``linkledger.plans.<module>.<name>_report(spark, root)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from linkledger.sources.files import write_json_lines

MODULES = ("analytics", "graph", "jobs", "loads", "mentions", "publications",
           "quality", "sales")


def resolve(report: str):
    """The ``*_report`` function named by ``<module>.<name>``."""
    module, _, name = report.partition(".")
    if module not in MODULES or not name.isidentifier():
        raise SystemExit(f"unknown report {report!r}; use <module>.<name> with module "
                         f"one of {', '.join(MODULES)}")
    fn = getattr(importlib.import_module(f"linkledger.plans.{module}"), f"{name}_report",
                 None)
    if fn is None:
        raise SystemExit(f"unknown report {report!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkledger-report")
    parser.add_argument("report", help="<module>.<name>, e.g. sales.daily_revenue")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="folder to write (replaced)")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"linkledger-{args.report}").getOrCreate()
    result = resolve(args.report)(spark, args.root)
    if args.format == "json":
        write_json_lines(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
