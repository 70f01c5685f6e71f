"""Profiles and checks of the five staged source tables.

Each function takes the tables by name (``{"shop_customers": df, ...}``) and
returns one report DataFrame, built as a union of small per-table
aggregates. Whole-row comparisons treat NULLs as equal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.operators.quality import is_missing, run_clock

# Time column of each staged table that has one.
TIME_COLUMNS = {
    "shop_customers": "created_at",
    "shop_orders": "order_date",
    "customer_behaviour": "event_timestamp",
    "product_reviews": "review_timestamp",
}

# Tables that refer to customers and products.
CHILD_TABLES = ["shop_orders", "customer_behaviour", "product_reviews"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _key(df: DataFrame) -> str:
    return df.columns[0]


def _whole_row_counts(df: DataFrame) -> DataFrame:
    """(row_count, distinct_rows) in one row, via a grouping on every column."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows")))


def has_duplicate_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: whether some first-column value is on two or more rows (nulls too)."""
    frames = []
    for name, df in tables.items():
        key = _key(df)
        repeats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        frames.append(repeats.agg((F.count(F.lit(1)) > 0).alias("has_duplicate"))
                      .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                              "has_duplicate"))
    return _union(frames)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, distinct and null first-column keys, and repeated rows per table."""
    frames = []
    for name, df in tables.items():
        key = F.col(_key(df))
        keys = df.agg(F.count_distinct(key).alias("distinct_keys"),
                      F.count_if(key.isNull()).alias("null_keys"))
        rows = _whole_row_counts(df)
        both = (keys.unionByName(rows, allowMissingColumns=True)
                .agg(*[F.max(c).alias(c) for c in ["row_count", "distinct_keys", "null_keys",
                                                   "distinct_rows"]]))
        frames.append(both.select(
            F.lit(name).alias("table_name"), "row_count", "distinct_keys", "null_keys",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(frames)


def key_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """First-column values on two or more rows, with rows and distinct whole rows.

    The keys alone show which of them repeat; only rows of those are compared
    whole. They are first grouped on every column, so a hot key arrives at its
    final aggregation as one row per distinct row, not one per copy.
    """
    frames = []
    for name, df in tables.items():
        key = _key(df)
        repeated = (df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1").select("_repeated"))
        rows = df.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")
        per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(per_row.groupBy(F.col(key).cast("long").alias("key_value"))
                      .agg(F.sum("_copies").cast("long").alias("rows"),
                           F.count(F.lit(1)).alias("distinct_rows"))
                      .where(F.col("rows") > 1)
                      .select(F.lit(name).alias("table_name"), "key_value", "rows", "distinct_rows"))
    return _union(frames)


def hot_keys(tables: Mapping[str, DataFrame], keys=("customer_id", "product_id"), k: int = 10) -> DataFrame:
    """The ``k`` values with the most rows of each table's ``keys``, and their share of all its rows.

    NULL is a value like any other. Ties go to the smaller value, NULL first.
    """
    frames = [df.select(*[F.col(c).cast("long") for c in keys if c in df.columns])
              .unpivot([], [c for c in keys if c in df.columns], "key_column", "key_value")
              .withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    column = ["table_name", "key_column"]
    counts = _union(frames).groupBy(*column, "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    totals = counts.groupBy(*column).agg(F.sum("row_count").alias("_rows"))
    order = Window.partitionBy(*column).orderBy(F.desc("row_count"), F.asc_nulls_first("key_value"))
    top = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return top.join(totals, column).select(*column, "position", "key_value", "row_count",
                                           (F.col("row_count") / F.col("_rows")).alias("share"))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, null_count) for every column; NaN is missing."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                         for i, c in enumerate(df.columns)])
        frames.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                    F.inline(rows))
                      .select("table_name", "column_name", "rows", "null_count"))
    return _union(frames)


def _reference_flags(child: DataFrame, customers: DataFrame, products: DataFrame,
                     keep=("customer_id", "product_id")) -> DataFrame:
    """The child's ``keep`` columns with ``_known_customer`` and ``_known_product`` markers."""
    ckeys = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    pkeys = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    return lookup(lookup(child.select(*keep), ckeys, ["customer_id"]), pkeys, ["product_id"])


def orphan_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per child table and relation: null ids, unknown-id rows and distinct unknown ids.

    Each child is scanned once; both relations are counted in one aggregate.
    """
    frames = []
    relations = [("customer", "customer_id", "_known_customer"), ("product", "product_id", "_known_product")]
    for name in CHILD_TABLES:
        flagged = _reference_flags(tables[name], tables["shop_customers"], tables["shop_products"])
        metrics = []
        for relation, key, marker in relations:
            unknown = F.col(key).isNotNull() & F.col(marker).isNull()
            metrics += [F.count_if(F.col(key).isNull()).alias(f"{relation}_null"),
                        F.count_if(unknown).alias(f"{relation}_rows"),
                        F.count_distinct(F.when(unknown, F.col(key))).alias(f"{relation}_ids")]
        rows = F.array(*[F.struct(F.lit(relation).alias("relation"),
                                  F.col(f"{relation}_null").alias("null_ids"),
                                  F.col(f"{relation}_rows").alias("unknown_rows"),
                                  F.col(f"{relation}_ids").alias("unknown_ids"))
                         for relation, _, _ in relations])
        frames.append(flagged.agg(*metrics).select(F.lit(name).alias("child_table"), F.inline(rows)))
    return _union(frames)


def future_timestamps(tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Per time column: rows stamped after ``as_of`` and the latest time."""
    frames = []
    for name, column in TIME_COLUMNS.items():
        c = F.col(column)
        frames.append(tables[name].agg(F.count_if(c > run_clock(as_of)).alias("future_rows"),
                                       F.max(c).alias("latest"))
                      .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                              "future_rows", "latest"))
    return _union(frames)


def source_gate(tables: Mapping[str, DataFrame], as_of=None,
                rating_low: int = 1, rating_high: int = 5) -> DataFrame:
    """Repeat, key, reference, rating and clock checks of every staged table.

    Each table is read twice: once for the whole-row duplicate grouping and
    once for one aggregate holding every other check.
    """
    frames = []
    for name, df in tables.items():
        checks = [("null_key", F.count_if(F.col(_key(df)).isNull()))]
        source = df
        if name in CHILD_TABLES:
            source = _reference_flags(df, tables["shop_customers"], tables["shop_products"],
                                      keep=df.columns)
            checks.append(("orphan_ids", F.count_if(
                F.col("customer_id").isNull() | F.col("_known_customer").isNull()
                | F.col("product_id").isNull() | F.col("_known_product").isNull())))
        if name == "product_reviews":
            r = F.col("rating")
            checks.append(("rating_range", F.count_if(r.isNotNull() & ((r < rating_low) | (r > rating_high)))))
        if name in TIME_COLUMNS:
            checks.append(("future_timestamps", F.count_if(F.col(TIME_COLUMNS[name]) > run_clock(as_of))))
        fused = source.agg(*[expr.alias(check) for check, expr in checks])
        repeats = _whole_row_counts(df).select((F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))
        both = (fused.unionByName(repeats, allowMissingColumns=True)
                .agg(*[F.max(c).alias(c) for c in ["duplicate_rows"] + [c for c, _ in checks]]))
        rows = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations"))
                         for c in ["duplicate_rows"] + [c for c, _ in checks]])
        frames.append(both.select(F.lit(name).alias("table_name"), F.inline(rows)))
    return _union(frames).withColumn("passed", F.col("violations") == 0)
