"""Data-quality checks over any DataFrame, and the fact table's quality gate.

Every check returns a DataFrame (a report or the offending rows) so that it
stays lazy and distributed; only :func:`enforce_gate` collects, and then only
the gate's fixed five report rows.

The gate scans the fact table twice whatever its size: once for one fused
aggregate (null cells, rating range, future times and both orphan tests,
via left joins against the distinct parent keys) and once for the
whole-row duplicate grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.joins import lookup


class QualityGateError(RuntimeError):
    """A quality gate failed; ``report`` holds every check's result row."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


def run_clock(as_of) -> Column:
    """The run's clock: a given instant, or the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast(T.TimestampType())


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def row_count(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """One row: ``row_count``, the rows for which ``where`` is true (all if None)."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias("row_count"))
    cond = F.expr(where) if isinstance(where, str) else where
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("row_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by two or more rows, with their row count (nulls group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_rows(df: DataFrame, count_name: str = "duplicate_count") -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with their size."""
    return duplicate_keys(df, df.columns, count_name)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column, in table order: position, column_name, null_count, passed.

    All columns are counted in a single aggregate; NaN counts as missing.
    """
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)])
    return (counts.select(F.inline(rows))
            .withColumn("passed", F.col("null_count") == 0))


def value_range(df: DataFrame, column: str, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """min and max of the non-null values, count outside [low, high], and passed."""
    c = F.col(column)
    return (df.agg(F.min(c).cast("double").alias(f"min_{column}"),
                   F.max(c).cast("double").alias(f"max_{column}"),
                   F.count_if(c.isNotNull() & ((c < low) | (c > high))).alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is null or matches no parent key (repeats kept)."""
    return lookup(child, parent.select(key).distinct(), [key], "left_anti")


def future_timestamps(df: DataFrame, column: str = "timestamp", as_of=None) -> DataFrame:
    """One row: invalid_dates, rows stamped strictly after ``as_of``, and passed."""
    return (df.agg(F.count_if(F.col(column) > run_clock(as_of)).alias("invalid_dates"))
            .withColumn("passed", F.col("invalid_dates") == 0))


def orphan_report(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """(relation, id, rows): fact ids unknown to their parent, null as its own id."""
    unknown_products = (orphans(fact, products, "product_id")
                        .groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
                        .withColumn("relation", F.lit("product")))
    unknown_customers = (orphans(fact, customers, "customer_id")
                         .groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
                         .withColumn("relation", F.lit("customer")))
    return unknown_products.unionByName(unknown_customers).select("relation", "id", "rows")


def quality_report(fact: DataFrame, products: DataFrame, customers: DataFrame,
                   as_of=None, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """The five gate checks over the fact table, one row each, in gate order.

    Columns: position, check_name, violations, passed, and ``columns``, the
    columns at fault. An empty fact table passes every check.
    """
    pkeys = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    ckeys = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    checked = lookup(lookup(fact, pkeys, ["product_id"]), ckeys, ["customer_id"])
    columns = fact.columns
    rating = F.col("rating")
    fused = checked.agg(
        *[F.count_if(is_missing(fact, c)).alias(f"_null_{c}") for c in columns],
        F.count_if(rating.isNotNull() & ((rating < low) | (rating > high))).alias("_rating"),
        F.count_if(F.col("_p").isNull()).alias("_orphan_product"),
        F.count_if(F.col("_c").isNull()).alias("_orphan_customer"),
        F.count_if(F.col("timestamp") > run_clock(as_of)).alias("_future"),
    )
    dup_groups = duplicate_rows(fact).agg(F.count(F.lit(1)).alias("_dups"))
    # Two one-row aggregates become one row without a join.
    both = (fused.unionByName(dup_groups, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in fused.columns + ["_dups"]]))
    null_total = sum((F.col(f"_null_{c}") for c in columns), F.lit(0).cast("long"))
    null_cols = F.filter(F.array(*[F.when(F.col(f"_null_{c}") > 0, F.lit(c)) for c in columns]),
                         lambda x: x.isNotNull())
    orphan_cols = F.filter(F.array(F.when(F.col("_orphan_product") > 0, F.lit("product_id")),
                                   F.when(F.col("_orphan_customer") > 0, F.lit("customer_id"))),
                           lambda x: x.isNotNull())
    checks = [
        ("duplicate_rows", F.col("_dups"), F.array(*[F.lit(c) for c in columns])),
        ("null_values", null_total, null_cols),
        ("rating_range", F.col("_rating"), F.array(F.lit("rating"))),
        ("orphan_ids", F.col("_orphan_product") + F.col("_orphan_customer"), orphan_cols),
        ("future_timestamps", F.col("_future"), F.array(F.lit("timestamp"))),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("check_name"),
                 violations.cast("long").alias("violations"), cols.alias("columns"))
        for i, (name, violations, cols) in enumerate(checks)])
    return (both.select(F.inline(rows))
            .withColumn("passed", F.col("violations") == 0)
            .select("position", "check_name", "violations", "passed", "columns"))


def failed_checks(fact: DataFrame, products: DataFrame, customers: DataFrame, as_of=None,
                  low: float = 0.0, high: float = 5.0) -> DataFrame:
    """``fact`` rows with ``failed_check``: the first of the gate's row checks that each breaks, or NULL."""
    pkeys = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    ckeys = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    rating = F.col("rating")
    missing = F.greatest(*[is_missing(fact, c) for c in fact.columns])
    check = (F.when(missing, F.lit("null_values"))
             .when((rating < low) | (rating > high), F.lit("rating_range"))
             .when(F.col("_p").isNull() | F.col("_c").isNull(), F.lit("orphan_ids"))
             .when(F.col("timestamp") > run_clock(as_of), F.lit("future_timestamps")))
    checked = lookup(lookup(fact, pkeys, ["product_id"]), ckeys, ["customer_id"])
    return checked.select(*fact.columns, check.alias("failed_check"))


def enforce_gate(report: DataFrame) -> list[dict]:
    """Collect a gate report (a handful of rows) and raise at the first failed check."""
    rows = [r.asDict() for r in report.orderBy("position").collect()]
    for row in rows:
        if not row["passed"]:
            cols = ", ".join(row.get("columns") or [])
            raise QualityGateError(
                f"quality check {row['check_name']} failed with {row['violations']} "
                f"violations (columns: {cols})", rows)
    return rows
