"""Streaming jobs: any split into micro-batches, and resuming after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from shoplake.schemas import BEHAVIOUR
from shoplake.session import work_dir
from shoplake.streaming import events as ev
from shoplake.streaming import jobs


@pytest.fixture(scope="module")
def split_root(spark, data_root):
    """The behaviour and landed-line tables re-written as several files each, shuffled."""
    root = work_dir(spark, "test-stream-input")
    for name, parts in [("customer_behaviour", 5), ("landed_csv_lines", 1)]:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        df.repartition(parts).write.parquet(f"{root}/{name}.parquet")
    for name in ["shop_customers", "shop_products", "shop_orders", "product_reviews"]:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["streaming_event_dedup", "streaming_event_counts_hourly",
                                  "streaming_quality_monitor", "streaming_popularity_append",
                                  "streaming_landing_ingest"])
def test_one_file_per_batch_matches_result_sql(spark, data_root, split_root, name):
    df = getattr(jobs, f"{name}_job")(spark, split_root, max_files_per_trigger=1)
    assert_same_rows(df, getattr(jobs, f"{name.upper()}_SQL"), data_dir("sf0.001"))


def test_dedup_resumes_with_new_files_that_repeat_old_rows(spark, split_root):
    base = work_dir(spark, "test-stream-resume")
    ev.prepare_streaming(spark)
    source = spark.read.parquet(f"{split_root}/customer_behaviour.parquet")
    early = source.where("behavior_id % 2 = 0")

    def run(delivered):
        delivered.write.mode("append").parquet(f"{base}/in/customer_behaviour.parquet")
        stream = ev.table_stream(spark, f"{base}/in", "customer_behaviour", BEHAVIOUR, 1)
        ev.run_to_end(ev.distinct_events(stream).writeStream.format("parquet")
                      .option("checkpointLocation", f"{base}/checkpoint")
                      .trigger(availableNow=True).start(f"{base}/out"))
        return spark.read.parquet(f"{base}/out").count()

    assert 0 < run(early) == early.distinct().count() < source.distinct().count()
    assert run(source) == source.distinct().count()


def test_fact_sink_rerun_of_a_batch_adds_nothing(spark, split_root):
    from shoplake.sources import storage
    from shoplake.sources.tables import shop_tables
    t = shop_tables(spark, split_root)
    path = f"{work_dir(spark, 'test-stream-sink')}/fact"
    sink = ev.append_new_fact_rows(spark, path, t.reviews, t.products, t.orders, t.customers)
    batch = spark.read.parquet(f"{split_root}/customer_behaviour.parquet")
    sink(batch, 0)
    first = storage.read_appended(spark, path).count()
    sink(batch, 0)
    assert first > 0 and storage.read_appended(spark, path).count() == first


def test_landing_sink_rerun_of_a_batch_adds_nothing(spark, split_root):
    from shoplake.streaming.landing import ingest_batches
    base = work_dir(spark, "test-stream-landing")
    sink = ingest_batches(spark, f"{base}/landing", f"{base}/orders", f"{base}/quarantine")
    batch = spark.read.parquet(f"{split_root}/landed_csv_lines.parquet")
    sink(batch, 0)
    first = spark.read.parquet(f"{base}/orders").count()
    sink(batch, 0)
    again = spark.read.parquet(f"{base}/orders")
    assert first > 0 and again.count() == first == again.select("line_id").distinct().count()


def test_deliveries_split_over_files_land_whole(spark, data_root):
    """Lines of one delivery arrive in several files, one per trigger, in no order."""
    root = work_dir(spark, "test-split-landing")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landed_csv_lines.parquet").where("entity = 'orders'")
    lines.repartition(6, F.xxhash64("line_id")).write.parquet(f"{root}/landed_csv_lines.parquet")
    got = jobs.streaming_landing_ingest_job(spark, root, max_files_per_trigger=1)
    assert assert_same_rows(got, jobs.STREAMING_LANDING_INGEST_SQL, data_dir("sf0.001")) > 0
