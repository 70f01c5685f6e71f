"""Loading the product-popularity fact table.

The fact table is append-only: daily loads never update or delete rows. Only
:func:`reload_month` replaces rows, a whole month at once. A load
appends only the candidate rows whose (product, customer, time) key is not
yet in the table, so a rerun over the same inputs adds nothing except rows
with a null customer (plain equality never matches a null) unless the
null-safe key test is chosen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.facts import new_fact_rows, new_popularity_rows, product_popularity
from shoplake.operators.quality import failed_checks
from shoplake.schemas import FACT
from shoplake.sources import storage


def create_fact_table(spark: SparkSession, path: str) -> bool:
    """Create the empty fact table at ``path`` if it does not exist."""
    return storage.create_table(spark, path, FACT)


def append_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Append a query result by column name, without any key test.

    Fails with :class:`~shoplake.sources.storage.TableMissingError` when the
    table does not exist; creates nothing in that case.
    """
    return storage.append_table(spark, rows, path)


def load_new_facts(spark: SparkSession, path: str, candidates: DataFrame,
                   null_safe: bool = False) -> DataFrame:
    """Append the candidates whose key is not yet in the fact table; return them.

    The key test and the append run as one Spark job, whose output becomes
    visible only when the job commits.
    """
    target = storage.read_appended(spark, path)
    return storage.append_table(spark, new_fact_rows(candidates, target, null_safe), path)


def load_popularity(spark: SparkSession, path: str, events: DataFrame, reviews: DataFrame,
                    products: DataFrame, orders: DataFrame, customers: DataFrame,
                    null_safe: bool = False) -> DataFrame:
    """One incremental popularity load: append rows whose key is new; return them.

    Keys already in the table are removed from the event grain before the
    dimension joins, so the work of a daily load follows its new rows.
    """
    target = storage.read_appended(spark, path)
    rows = new_popularity_rows(events, reviews, products, orders, customers, target, null_safe)
    return storage.append_table(spark, rows, path)


def reload_month(spark: SparkSession, path: str, month: dt.date, events: DataFrame, reviews: DataFrame,
                 products: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the fact rows of a UTC month anew and put them in the place of the stored ones; return them.

    For late reviews, orders or corrections: daily loads leave loaded rows as they are.
    Only the month's events are read and joined. Other months keep their rows as first
    loaded, and a second run changes nothing.
    """
    low = dt.datetime(month.year, month.month, 1)
    high = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    of_month = events.where((F.col("event_timestamp") >= _utc(low)) & (F.col("event_timestamp") < _utc(high)))
    rows = product_popularity(of_month, reviews, products, orders, customers)
    return storage.replace_range(spark, rows, path, "timestamp", low, high)


def _utc(time: dt.datetime):
    return F.to_timestamp(F.lit(f"{time:%Y-%m-%d %H:%M:%S}Z"), "yyyy-MM-dd HH:mm:ssX")


def append_query(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Append the result of a SQL query to the table at ``path`` and return the new rows.

    The query reads the session's tables and views by name. If the table does
    not exist or the query fails, nothing is created or changed.
    """
    storage.table_schema(spark, path)
    return append_rows(spark, path, spark.sql(query))


def load_audited(spark: SparkSession, path: str, quarantine: str, candidates: DataFrame,
                 products: DataFrame, customers: DataFrame, work: str, as_of=None) -> DataFrame:
    """Append the new candidates that pass the fact's row checks; quarantine the others.

    Returns the candidates whose key is not in the table yet, with the first
    check that each fails, or NULL. The quarantine always holds the failing
    rows of the latest load: they are candidates again in the next one. ``work``
    is a new folder for the checked rows, so that both tables get the same ones.
    """
    fresh = new_fact_rows(candidates, storage.read_appended(spark, path))
    failed_checks(fresh, products, customers, as_of).write.parquet(work)
    checked = spark.read.parquet(work)
    storage.create_table(spark, quarantine, checked.schema)
    storage.replace_table(spark, checked.where("failed_check IS NOT NULL"), quarantine)
    storage.append_table(spark, checked.where("failed_check IS NULL"), path)
    return checked


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows of the fact table."""
    return storage.read_appended(spark, path)
