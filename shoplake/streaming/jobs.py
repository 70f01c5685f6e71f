"""Streaming jobs run to the end of the available input, over a folder of tables.

Each job streams its source with an available-now trigger into a fresh work
folder under the checkpoint root and returns the sink's final content.
Running the same query again on the same checkpoint resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.plans.facts import HISTORY_CLOSE
from shoplake.schemas import BEHAVIOUR, LANDED_LINES, ORDERS
from shoplake.session import prepare, work_dir
from shoplake.sources import storage
from shoplake.sources.tables import shop_tables
from shoplake.streaming import events as ev
from shoplake.streaming.landing import ingest_batches

HOURLY = T.StructType([T.StructField("window_start", T.TimestampType()),
                       T.StructField("event_type", T.StringType()),
                       T.StructField("rows", T.LongType())])


def _start(spark: SparkSession, purpose: str) -> str:
    prepare(spark)
    ev.prepare_streaming(spark)
    return work_dir(spark, purpose)


def streaming_event_dedup_job(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream behaviour events and pass each distinct event on once."""
    base = _start(spark, "stream-dedup")
    stream = ev.table_stream(spark, root, "customer_behaviour", BEHAVIOUR, max_files_per_trigger)
    query = (ev.distinct_events(stream).writeStream.format("parquet")
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start(f"{base}/events"))
    ev.run_to_end(query)
    return spark.read.schema(BEHAVIOUR).parquet(f"{base}/events")


def streaming_event_counts_hourly_job(spark: SparkSession, root: str,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream behaviour events into rows per UTC hour and event type."""
    base = _start(spark, "stream-hourly")
    stream = ev.table_stream(spark, root, "customer_behaviour", BEHAVIOUR, max_files_per_trigger)
    path = f"{base}/hourly_counts"
    query = (ev.hourly_counts(stream).writeStream.outputMode("complete")
             .foreachBatch(ev.replace_each_batch(spark, path, HOURLY))
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    ev.run_to_end(query)
    return storage.read_replaced(spark, path)


def streaming_quality_monitor_job(spark: SparkSession, root: str, as_of: str = HISTORY_CLOSE,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream behaviour events into running data-quality counts."""
    base = _start(spark, "stream-quality")
    stream = ev.table_stream(spark, root, "customer_behaviour", BEHAVIOUR, max_files_per_trigger)
    counts = ev.quality_counts(stream, as_of)
    distinct = ev.distinct_count(stream)
    for name, df in [("counts", counts), ("distinct", distinct)]:
        path = f"{base}/{name}"
        ev.run_to_end(df.writeStream.outputMode("complete")
                      .foreachBatch(ev.replace_each_batch(spark, path, df.schema))
                      .option("checkpointLocation", f"{base}/checkpoint-{name}")
                      .trigger(availableNow=True).start())
    totals = storage.read_replaced(spark, f"{base}/counts")
    uniques = storage.read_replaced(spark, f"{base}/distinct")
    both = (totals.unionByName(uniques, allowMissingColumns=True)
            .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
                   for c in totals.columns + ["distinct_rows"]]))
    return both.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")).drop("distinct_rows")


def streaming_popularity_append_job(spark: SparkSession, root: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream behaviour events into fact rows appended once each."""
    base = _start(spark, "stream-popularity")
    t = shop_tables(spark, root)
    stream = ev.table_stream(spark, root, "customer_behaviour", BEHAVIOUR, max_files_per_trigger)
    path = f"{base}/fact_product_popularity"
    query = (stream.writeStream
             .foreachBatch(ev.append_new_fact_rows(spark, path, t.reviews, t.products, t.orders, t.customers))
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    ev.run_to_end(query)
    return storage.read_appended(spark, path)


def streaming_landing_ingest_job(spark: SparkSession, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed order lines into typed rows and a quarantine."""
    base = _start(spark, "stream-landing")
    stream = ev.table_stream(spark, root, "landed_csv_lines", LANDED_LINES, max_files_per_trigger)
    typed = f"{base}/orders"
    query = (stream.where(F.col("entity") == "orders").writeStream
             .foreachBatch(ingest_batches(spark, f"{base}/landing", typed, f"{base}/quarantine", "orders"))
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    ev.run_to_end(query)
    schema = T.StructType([T.StructField("line_id", T.LongType()), *ORDERS.fields,
                           T.StructField("batch_id", T.LongType())])
    if not storage.exists(spark, typed):
        return spark.createDataFrame([], schema).drop("batch_id")
    return spark.read.schema(schema).parquet(typed).drop("batch_id")


# --- result SQL: the same results stated in plain SQL ------------------------

STREAMING_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM customer_behaviour"

STREAMING_EVENT_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', event_timestamp) AS window_start, event_type, count(*) AS "rows"
FROM customer_behaviour WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

STREAMING_QUALITY_MONITOR_SQL = f"""
SELECT count(*) AS "rows", count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product,
       count(*) FILTER (WHERE event_type IS NULL) AS null_type,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS null_time,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_timestamp > TIMESTAMP '{HISTORY_CLOSE}') AS future_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_behaviour)) AS repeated_rows
FROM customer_behaviour
"""


def _popularity_sql() -> str:
    from shoplake.plans.facts import popularity_sql
    return popularity_sql()


def _landing_ingest_sql() -> str:
    from shoplake.plans.ingest import CONFORM_TYPES_SQL
    cols = ", ".join(["line_id", *[f.name for f in ORDERS.fields]])
    return f"SELECT {cols} FROM ({CONFORM_TYPES_SQL}) WHERE failed_fields = 0"


STREAMING_POPULARITY_APPEND_SQL = _popularity_sql()
STREAMING_LANDING_INGEST_SQL = _landing_ingest_sql()
