"""Staged orders, reviews and events whose references follow key repair.

Key repair renumbers customers and products without touching the tables that
refer to them, so a stored ``customer_id`` may name another person. This job
stages the three referring tables anew from the landed lines, with every
reference pointing at the row that it named on arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.csv import field
from shoplake.operators import cleaning
from shoplake.operators.references import relink
from shoplake.plans.ingest import KEPT_LINES_SQL, QUARANTINE_BAD_ROWS_SQL, REPAIR_KEYS_SQL, positioned_kept_lines
from shoplake.plans.staging import open_warehouse, table_path
from shoplake.schemas import ENTITIES, Entity
from shoplake.session import work_dir
from shoplake.sources import storage
from shoplake.sources.tables import landed_lines

REFERRING = ("orders", "product_reviews", "customer_behaviour")
REFERENCES = {"customer_id": "customers", "product_id": "products"}
RELINK_REPORT = "entity string, reference string, references long, relinked long"


def report_path(warehouse: str) -> str:
    return f"{warehouse}/relink_reports"


def _loadable_rows(kept: DataFrame, e: Entity) -> DataFrame:
    """The typed rows of an entity that staging loads, with ``line_id`` and ``landed_at``."""
    key_failed = field(F.col("fields"), 0).isNotNull() & F.col("key_after").isNull()
    typed = cleaning.conform(kept.where((F.col("entity") == e.name) & ~key_failed), e, F.col("key_after"),
                             keep=["line_id", "landed_at"])
    return typed.where("failed_fields = 0").drop("failed_fields", "failed_column")


def relink_staged(spark: SparkSession, lines: DataFrame, warehouse: str, work: str) -> DataFrame:
    """Replace the three referring tables in ``warehouse`` by their relinked rows.

    Returns one row per loaded line with its references as landed and as relinked. How
    many of them now name another row, or none, is appended to the report table at
    :func:`report_path`. The landed lines stay as they are. ``work`` is a new folder
    on shared storage.
    """
    open_warehouse(spark, warehouse)
    keyed = positioned_kept_lines(lines).withColumn("key_before", cleaning.first_field_key())
    repaired = cleaning.repair_keys(keyed, ["entity"], "key_before", "position", "key_after")
    # Read five times below: once as referring and twice as referred rows.
    repaired.select("entity", "line_id", "landed_at", "line_no", "fields", "key_before", "key_after") \
        .write.partitionBy("entity").parquet(f"{work}/kept")
    kept = spark.read.parquet(f"{work}/kept")

    results = []
    for name in REFERRING:
        e = ENTITIES[name]
        rows = _loadable_rows(kept, e)
        for reference, parent in REFERENCES.items():
            rows = relink(rows, kept.where(F.col("entity") == parent), reference, f"relinked_{reference}")
        rows.write.parquet(f"{work}/{name}")
        stored = spark.read.parquet(f"{work}/{name}")
        storage.replace_table(spark, stored.withColumns({r: F.col(f"relinked_{r}") for r in REFERENCES}).select(*e.columns),
                              table_path(warehouse, e))
        results.append(stored.select("line_id", F.lit(name).alias("entity"),
                                     *[F.col(r).alias(f"landed_{r}") for r in REFERENCES],
                                     *[F.col(f"relinked_{r}").alias(r) for r in REFERENCES]))
    relinked = reduce(DataFrame.union, results)
    _report(spark, relinked, warehouse)
    return relinked


def _report(spark: SparkSession, relinked: DataFrame, warehouse: str) -> None:
    pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("reference"), F.col(f"landed_{r}").alias("landed"), F.col(r).alias("now"))
                                for r in REFERENCES])).alias("r")
    counts = relinked.select("entity", pairs).groupBy("entity", "r.reference").agg(
        F.count("r.landed").alias("references"),
        F.count_if(~F.col("r.landed").eqNullSafe(F.col("r.now"))).alias("relinked"))
    storage.create_table(spark, report_path(warehouse), spark.createDataFrame([], RELINK_REPORT).schema)
    storage.append_table(spark, counts, report_path(warehouse))


def relink_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded order, review and event line with its references as landed and as relinked."""
    work = work_dir(spark, "relink")
    return relink_staged(spark, landed_lines(spark, root), f"{work}/warehouse", work)


RELINK_REFERENCES_SQL = f"""
WITH kept AS MATERIALIZED ({KEPT_LINES_SQL}),
named AS (SELECT r.entity, key_before AS key, landed_at, last(key_after ORDER BY line_no, line_id) AS key_after
          FROM ({REPAIR_KEYS_SQL}) r JOIN (SELECT line_id, landed_at, line_no FROM kept) USING (line_id)
          WHERE key_before IS NOT NULL GROUP BY ALL),
rows AS (SELECT line_id, entity, landed_at, TRY_CAST(NULLIF(fields[2], '') AS BIGINT) AS landed_customer_id,
                TRY_CAST(NULLIF(fields[3], '') AS BIGINT) AS landed_product_id
         FROM kept WHERE entity IN ('orders', 'product_reviews', 'customer_behaviour')
                     AND line_id NOT IN (SELECT line_id FROM ({QUARANTINE_BAD_ROWS_SQL})))
SELECT line_id, rows.entity, landed_customer_id, landed_product_id, c.key_after AS customer_id, p.key_after AS product_id
FROM rows
ASOF LEFT JOIN (SELECT * FROM named WHERE entity = 'customers') c
  ON rows.landed_customer_id = c.key AND rows.landed_at >= c.landed_at
ASOF LEFT JOIN (SELECT * FROM named WHERE entity = 'products') p
  ON rows.landed_product_id = p.key AND rows.landed_at >= p.landed_at
"""
