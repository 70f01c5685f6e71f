"""Structured Streaming jobs over behaviour events and landed order batches.

Sources are file streams: new Parquet files in a table's folder become new
micro-batches, split by ``max_files_per_trigger``. No watermark is set,
because late events of any age must still count; state therefore keeps
every key it has seen (one row per hour and type for the hourly counts, one
row per distinct event for deduplication), held in the RocksDB state store
so it can exceed executor memory. Every query has a checkpoint folder, so a
stopped query resumes where it left off, and every sink is idempotent per
micro-batch: a file sink, a complete-result replacement, or an append that
first removes rows already present.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.facts import product_popularity
from shoplake.operators.quality import run_clock
from shoplake.schemas import FACT
from shoplake.sources import storage

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streaming queries."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root``.

    A table stored as a folder is streamed as such; a table stored as one
    file is streamed from its parent folder, filtered to that file name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = storage._path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- operators on streaming DataFrames -----------------------------------------------

def distinct_events(events: DataFrame) -> DataFrame:
    """Each distinct event once, however far apart its copies arrive (NULLs equal)."""
    return events.dropDuplicates(events.columns)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Rows per UTC hour and stored event type; events without a time are left out."""
    return (events.where(F.col("event_timestamp").isNotNull())
            .groupBy(F.date_trunc("hour", F.col("event_timestamp")).alias("window_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("rows")))


def quality_counts(events: DataFrame, as_of=None) -> DataFrame:
    """Running counts of rows, missing values, views and future times."""
    t = F.col("event_type")
    return events.groupBy().agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"),
        F.count_if(t.isNull()).alias("null_type"),
        F.count_if(F.col("event_timestamp").isNull()).alias("null_time"),
        F.count_if(t == "view").alias("views"),
        F.count_if(F.col("event_timestamp") > run_clock(as_of)).alias("future_rows"))


def distinct_count(events: DataFrame) -> DataFrame:
    """Running count of distinct events."""
    return distinct_events(events).groupBy().agg(F.count(F.lit(1)).alias("distinct_rows"))


# --- sinks -------------------------------------------------------------------------

def replace_each_batch(spark: SparkSession, path: str, schema: T.StructType):
    """foreachBatch sink that replaces a table with each complete result."""
    storage.create_table(spark, path, schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        storage.replace_table(batch.sparkSession, batch, path)

    return sink


def append_new_fact_rows(spark: SparkSession, path: str, reviews: DataFrame, products: DataFrame,
                         orders: DataFrame, customers: DataFrame):
    """foreachBatch sink: turn a batch of events into fact rows and append
    those not already in the table (all nine columns, NULLs equal).

    Re-running a batch after a stop appends nothing twice, because rows
    already written are found by the same test.
    """
    storage.create_table(spark, path, FACT)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = product_popularity(batch, reviews, products, orders, customers)
        present = storage.read_appended(session, path)
        cond = [rows[c].eqNullSafe(present[c]) for c in rows.columns]
        storage.append_table(session, rows.join(present, cond, "left_anti"), path)

    return sink

