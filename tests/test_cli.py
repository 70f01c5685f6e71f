"""The command line runs a named job and the daily pipeline."""

import os

from compare import data_dir
from shoplake.__main__ import main
from shoplake.schemas import PRODUCTS
from shoplake.session import work_dir


def test_job_writes_its_result(spark, data_root):
    out = f"{work_dir(spark, 'test-cli')}/ratings"
    assert main(["job", "product_ratings", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "product_reviews.parquet")).select("product_id").distinct().where(
        "product_id IS NOT NULL").count()


def test_daily_run_reports_failure_with_exit_code(spark, data_root):
    root = work_dir(spark, "test-cli-daily")
    # Customers never stage cleanly on the landed test data, so the run stops before the fact load.
    assert main(["daily", "--tables", data_dir("sf0.001"), "--root", root, "--as-of", "2025-01-01 00:00:00"]) == 1
