"""Replacing a month of the fact table, and landed batches that the source corrects."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from landed import landed
from compare import assert_same_rows, data_dir, normalise
from shoplake.plans import fact_load, facts
from shoplake.schemas import FACT
from shoplake.session import work_dir
from shoplake.sources import storage
from shoplake.sources.tables import shop_tables

DAY = dt.datetime(2024, 3, 1)


def fact_rows(*times):
    return [(i, None, None, None, "click", "no", None, None, t) for i, t in enumerate(times)]


def test_a_range_is_replaced_as_a_whole(spark):
    path = f"{work_dir(spark, 'test-range')}/t"
    storage.create_table(spark, path, FACT)
    second = dt.timedelta(microseconds=1)
    times = [None, DAY - second, DAY, DAY + dt.timedelta(days=31) - second, DAY + dt.timedelta(days=31)]
    load = lambda *t: spark.createDataFrame(fact_rows(*t), FACT)
    storage.append_table(spark, load(*times), path)
    storage.append_table(spark, load(DAY), path)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}
    april = DAY + dt.timedelta(days=31)
    read = lambda: sorted((r.timestamp for r in storage.read_appended(spark, path).collect()), key=lambda t: t or dt.datetime.min)
    # A replacement that stopped before it was committed changes nothing.
    stopped = f"{path}/load_id=9-x-replaces-timestamp-20240301T000000000000-20240401T000000000000"
    load(DAY).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert len(read()) == 6
    for _ in range(2):
        storage.replace_range(spark, load(DAY + second), path, "timestamp", DAY, april)
        assert read() == [None, DAY - second, DAY + second, april]
    storage.append_table(spark, load(DAY + 2 * second), path)
    assert read() == [None, DAY - second, DAY + second, DAY + 2 * second, april]
    assert {f: os.stat(f).st_mtime_ns for f in files} == files
    storage.replace_range(spark, load(), path, "timestamp", DAY, april)
    assert read() == [None, DAY - second, april]


def test_reloaded_month_equals_result_sql_and_stays_so(spark):
    root = data_dir("sf0.001")
    assert_same_rows(facts.reload_fact_month_job(spark, root), facts.RELOAD_FACT_MONTH_SQL, root)
    t = shop_tables(spark, root)
    path = facts._fact_seen_before(spark, t, facts.EARLIER_RUNS_CUTOFF)
    tables = t.events, t.reviews, t.products, t.orders, t.customers
    before = fact_load.read_fact(spark, path).where(F.col("timestamp") >= "2025-01-01").count()
    states = []
    for _ in range(2):
        fact_load.reload_month(spark, path, dt.date(2023, 12, 1), *tables)
        states.append(normalise(map(tuple, fact_load.read_fact(spark, path).collect())))
    assert states[0] == states[1] and before == fact_load.read_fact(spark, path).where(F.col("timestamp") >= "2025-01-01").count()
