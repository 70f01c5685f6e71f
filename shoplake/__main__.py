"""Command line: run the daily pipeline, one job, or a SQL load, with spark-submit or python.

    python -m shoplake daily --tables /data/shop --root /data/warehouse [--as-of "2025-01-01 00:00:00"]
    python -m shoplake job product_popularity --tables /data/shop --out /data/out/popularity
    python -m shoplake sql "SELECT ... FROM shop_orders" --root /data/warehouse --target /data/warehouse/my_table

``daily`` lands the folder's ``landed_csv_lines``, stages the five entities,
loads the fact table and runs its quality gate, exiting non-zero if staging
or the gate fails. ``job`` runs one ``<name>_job`` from the plans and
streaming modules and writes its result as Parquet. ``sql`` appends the result
of a query over the staged tables and the fact table to an existing table.
"""

from __future__ import annotations

import argparse
import importlib
import sys

JOB_MODULES = ["shoplake.plans.facts", "shoplake.plans.ingest", "shoplake.plans.runs",
               "shoplake.plans.reports", "shoplake.plans.models", "shoplake.plans.recommendations", "shoplake.streaming.jobs"]


def find_job(name: str):
    """The job function of that name."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; return the exit code."""
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="land, stage, load the fact and check it")
    daily.add_argument("--tables", required=True, help="folder holding landed_csv_lines.parquet")
    daily.add_argument("--root", required=True, help="landing and warehouse folder")
    daily.add_argument("--as-of", default=None, help="clock for the future-time check (default: now)")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    sql = sub.add_parser("sql", help="append a query's result to an existing table")
    sql.add_argument("query")
    sql.add_argument("--root", required=True, help="landing and warehouse folder of the daily run")
    sql.add_argument("--target", required=True, help="folder of the table to append to")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from shoplake.session import prepare

    spark = prepare(SparkSession.builder.appName(f"shoplake-{args.command}").getOrCreate())
    if args.command == "daily":
        from shoplake.operators.quality import QualityGateError
        from shoplake.plans.pipeline import StagingFailedError, run_pipeline
        from shoplake.sources.tables import landed_lines
        try:
            report = run_pipeline(spark, landed_lines(spark, args.tables), args.root, args.as_of)
        except (StagingFailedError, QualityGateError) as err:
            print(f"daily run failed: {err}", file=sys.stderr)
            return 1
        for row in report:
            print(row)
        return 0
    if args.command == "sql":
        from shoplake.plans.fact_load import append_query
        from shoplake.plans.pipeline import register_views
        register_views(spark, args.root)
        append_query(spark, args.target, args.query)
        return 0
    find_job(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
