"""Streaming ingest of landed order batches: keep, parse, type, quarantine.

The lines of one delivery may arrive in several micro-batches, in any order, so
each micro-batch first stores its lines and then decides anew on every batch id
that it touched, from all lines that have arrived for it. A batch whose header is
still missing has no rows yet. Rows that convert cleanly go to the typed table,
the rest to the quarantine with their reason and raw text. Everything is written
per micro-batch or per batch id with dynamic partition overwrite, so a
micro-batch that runs again after a stop changes nothing. Keys are kept as landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import cleaning, landing
from shoplake.plans.ingest import quarantine_reasons
from shoplake.schemas import LANDED_LINES, entity


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def ingest_batches(spark: SparkSession, landing_root: str, typed_path: str, quarantine_path: str,
                   entity_name: str = "orders"):
    """foreachBatch sink that keeps and types one entity's deliveries."""
    e = entity(entity_name)
    arrived_path = f"{landing_root}/arrived"
    schema = T.StructType([*LANDED_LINES.fields, T.StructField("trigger", T.LongType())])

    def sink(batch: DataFrame, trigger: int) -> None:
        lines = batch.where(F.col("entity") == e.name)
        # One id per batch that has lines in this micro-batch.
        touched = [r[0] for r in lines.select("batch_id").distinct().collect()]
        if not touched:
            return
        _overwrite(lines.withColumn("trigger", F.lit(trigger)), arrived_path, "trigger", "batch_id")
        arrived = (batch.sparkSession.read.schema(schema).parquet(arrived_path)
                   .where(F.col("batch_id").isin(touched)).drop("trigger"))
        deliveries = landing.deliveries(arrived).withColumn("landed", F.lit(False))
        accepted = landing.landing_status(deliveries, {e.name: e.header}).where(F.col("status") == "accepted")
        parsed = landing.parsed_lines(arrived.join(accepted.select(*landing.DELIVERY), landing.DELIVERY, "left_semi")).cache()
        typed = (cleaning.conform(parsed.where(F.col("field_count") <= e.width), e, keep=["line_id", "batch_id"])
                 .where(F.col("failed_fields") == 0).select("line_id", *e.columns, "batch_id"))
        _overwrite(typed, typed_path, "batch_id")
        _overwrite(quarantine_reasons(parsed, F.lit(False)), quarantine_path, "batch_id")
        parsed.unpersist()

    return sink
