"""Fact-table jobs over a folder of shop tables.

Each job takes a session and the folder holding the shop's Parquet tables
and returns a DataFrame. Jobs that load the fact table write into a fresh
work folder under the cluster's checkpoint folder.

Two instants parameterise the jobs over the shop's 2023-2024 history:
``EARLIER_RUNS_CUTOFF`` stands for the state left by earlier daily runs (the
fact as built from events before mid-2024), and ``HISTORY_CLOSE`` is the
clock for the future-time checks, the end of the history period.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import facts, quality
from shoplake.plans.fact_load import append_query, append_rows, create_fact_table, load_audited, load_popularity, read_fact, reload_month
from shoplake.session import work_dir
from shoplake.sources.tables import ShopTables, shop_tables

EARLIER_RUNS_CUTOFF = "2024-07-01 00:00:00"
HISTORY_CLOSE = "2025-01-01 00:00:00"


def _ts(value: str):
    return F.lit(value).cast("timestamp")


def popularity(t: ShopTables, events: DataFrame | None = None) -> DataFrame:
    """Popularity fact rows from the shop tables, optionally over a subset of the events."""
    return facts.product_popularity(t.events if events is None else events,
                                    t.reviews, t.products, t.orders, t.customers)


def load(spark: SparkSession, path: str, t: ShopTables, events: DataFrame | None = None,
         null_safe: bool = False) -> DataFrame:
    """One incremental popularity load from the shop tables into ``path``."""
    return load_popularity(spark, path, t.events if events is None else events,
                           t.reviews, t.products, t.orders, t.customers, null_safe)


def events_before(t: ShopTables, cutoff: str) -> DataFrame:
    """Behaviour events stamped before ``cutoff``."""
    return t.events.where(F.col("event_timestamp") < _ts(cutoff))


# --- pure transformations --------------------------------------------------

def product_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    """Product-popularity fact rows over all shop tables."""
    return popularity(shop_tables(spark, root))


def engaged_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events that can feed the fact: not views, with a type and a time."""
    return facts.engaged_events(shop_tables(spark, root).events)


def product_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Review rows, rated rows and the rounded mean rating per reviewed product."""
    return facts.product_ratings(shop_tables(spark, root).reviews)


def ordered_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product pairs with at least one order, and their order rows."""
    return facts.ordered_pairs(shop_tables(spark, root).orders)


def event_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Engaged events with product name and category and customer country."""
    t = shop_tables(spark, root)
    return facts.event_dimensions(t.events, t.products, t.customers)


def dropped_fact_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Engaged events that yield no fact row, with the first reason."""
    t = shop_tables(spark, root)
    return facts.dropped_fact_events(t.events, t.products, t.reviews)


def fact_delta_job(spark: SparkSession, root: str, cutoff: str = EARLIER_RUNS_CUTOFF) -> DataFrame:
    """Engaged events not yet represented in the fact built by earlier runs."""
    t = shop_tables(spark, root)
    return facts.events_missing_from_fact(t.events, popularity(t, events_before(t, cutoff)))


def fact_row_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows against non-view behaviour events (informative only)."""
    t = shop_tables(spark, root)
    fact_rows = popularity(t).agg(F.count(F.lit(1)).alias("fact_rows"))
    source_rows = (t.events.where(F.col("event_type").isNotNull() & (F.col("event_type") != "view"))
                   .agg(F.count(F.lit(1)).alias("source_rows")))
    both = (fact_rows.unionByName(source_rows, allowMissingColumns=True)
            .agg(F.max("fact_rows").alias("fact_rows"), F.max("source_rows").alias("source_rows")))
    return (both.withColumn("difference", F.col("source_rows") - F.col("fact_rows"))
            .withColumn("matches", F.col("difference") == 0))


def popularity_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, distinct customers and ordered rows per product and interaction type."""
    fact = popularity(shop_tables(spark, root))
    return (fact.groupBy("product_id", "interaction_type")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_if(F.col("was_ordered") == "yes").alias("ordered_rows"),
                 F.max("rating").alias("rating")))


# --- loads into a fact table -------------------------------------------------

def _new_fact_table(spark: SparkSession) -> str:
    path = f"{work_dir(spark, 'fact')}/fact_product_popularity"
    create_fact_table(spark, path)
    return path


def _earlier_runs(spark: SparkSession, t: ShopTables, cutoff: str) -> str:
    """A fact table holding what earlier runs loaded from events before ``cutoff``."""
    path = _new_fact_table(spark)
    load(spark, path, t, events_before(t, cutoff))
    return path


def incremental_popularity_load_job(spark: SparkSession, root: str,
                                    cutoff: str = EARLIER_RUNS_CUTOFF) -> DataFrame:
    """The rows one daily load appends to a fact table built by earlier runs."""
    t = shop_tables(spark, root)
    path = _earlier_runs(spark, t, cutoff)
    return load(spark, path, t)


def null_safe_incremental_load_job(spark: SparkSession, root: str,
                                   cutoff: str = EARLIER_RUNS_CUTOFF) -> DataFrame:
    """As the incremental load, but a null customer matches a null customer."""
    t = shop_tables(spark, root)
    path = _earlier_runs(spark, t, cutoff)
    return load(spark, path, t, null_safe=True)


def append_fact_rows_job(spark: SparkSession, root: str,
                         cutoff: str = EARLIER_RUNS_CUTOFF) -> DataFrame:
    """Append a full popularity result, columns reordered, to an existing table."""
    t = shop_tables(spark, root)
    path = _new_fact_table(spark)
    append_rows(spark, path, popularity(t).where(F.col("timestamp") < _ts(cutoff)))
    shuffled = popularity(t)
    append_rows(spark, path, shuffled.select(*reversed(shuffled.columns)))
    return read_fact(spark, path)


def _fact_seen_before(spark: SparkSession, t: ShopTables, cutoff: str) -> str:
    """A fact table built from the events, reviews and orders stamped before ``cutoff``, undated ones included."""
    def seen(table: DataFrame, time: str) -> DataFrame:
        return table.where(F.col(time).isNull() | (F.col(time) < _ts(cutoff)))

    path = _new_fact_table(spark)
    load_popularity(spark, path, seen(t.events, "event_timestamp"), seen(t.reviews, "review_timestamp"),
                    t.products, seen(t.orders, "order_date"), t.customers)
    return path


def reload_fact_month_job(spark: SparkSession, root: str, month: dt.date = dt.date(2024, 3, 1),
                          cutoff: str = EARLIER_RUNS_CUTOFF) -> DataFrame:
    """The fact table that earlier runs built, after one of its months was computed anew from all data."""
    t = shop_tables(spark, root)
    path = _fact_seen_before(spark, t, cutoff)
    reload_month(spark, path, month, t.events, t.reviews, t.products, t.orders, t.customers)
    return read_fact(spark, path)


def audited_fact_load_job(spark: SparkSession, root: str, cutoff: str = EARLIER_RUNS_CUTOFF,
                          as_of: str = HISTORY_CLOSE) -> DataFrame:
    """The rows one audited load takes after earlier runs, each with the check that kept it out, if any."""
    t = shop_tables(spark, root)
    path = _new_fact_table(spark)
    work = work_dir(spark, "audited")
    taken = None
    for number, events in enumerate([events_before(t, cutoff), t.events]):
        candidates = popularity(t, events)
        taken = load_audited(spark, path, f"{work}/quarantine", candidates, t.products, t.customers,
                             f"{work}/checked-{number}", as_of)
    return taken


ORDERS_AS_FACTS = """
SELECT o.product_id, o.customer_id, p.product_name, p.category AS product_category, 'order' AS interaction_type,
       'yes' AS was_ordered, CAST(NULL AS DOUBLE) AS rating, c.country AS customer_country, o.order_date AS timestamp
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def run_sql_load_job(spark: SparkSession, root: str, query: str = ORDERS_AS_FACTS) -> DataFrame:
    """The fact table after the result of a SQL query over the staged tables was appended to it.

    The tables are registered as temporary views under their own names, the
    fact as ``fact_product_popularity``.
    """
    t = shop_tables(spark, root)
    path = _new_fact_table(spark)
    append_rows(spark, path, popularity(t))
    for name, table in {**t.by_table_name(), "fact_product_popularity": read_fact(spark, path)}.items():
        table.createOrReplaceTempView(name)
    append_query(spark, path, query)
    return read_fact(spark, path)


def fact_after_two_loads(spark: SparkSession, root: str,
                         cutoff: str = EARLIER_RUNS_CUTOFF) -> DataFrame:
    """The fact table after earlier runs and then two daily loads of all data."""
    t = shop_tables(spark, root)
    path = _earlier_runs(spark, t, cutoff)
    load(spark, path, t)
    load(spark, path, t)
    return read_fact(spark, path)


def fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Distinct rows found on one side only: ``stale`` in ``stored``, ``missing`` in ``rebuilt``; nulls are equal.

    Both sides are grouped together, so each is computed and shuffled once. Rows hardly
    repeat within a side: grouping them before the shuffle would only take memory.
    """
    sides = stored.withColumn("_stored", F.lit(True)).unionByName(rebuilt.withColumn("_stored", F.lit(False)))
    return (sides.repartition(*facts.FACT_KEY).groupBy(*stored.columns)
            .agg(F.min("_stored").alias("_all_stored"), F.max("_stored").alias("_any_stored"))
            .where("_all_stored = _any_stored")
            .select(F.when(F.col("_any_stored"), "stale").otherwise("missing").alias("side"), *stored.columns))


def fact_rebuild_drift_job(spark: SparkSession, root: str,
                           cutoff: str = EARLIER_RUNS_CUTOFF) -> DataFrame:
    """Rows where an incrementally built fact differs from a full rebuild.

    The first state sees only events, reviews and orders stamped before the
    cutoff (undated ones included); the incremental load then adds all data.
    """
    t = shop_tables(spark, root)
    path = _fact_seen_before(spark, t, cutoff)
    load(spark, path, t)
    return fact_drift(read_fact(spark, path), popularity(t))


def popularity_daily_replay_job(spark: SparkSession, root: str,
                                first_day: str = "2023-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """The fact table after one incremental load per day, replayed in one job.

    Each day's append lands in its own ``load_day`` partition of a new fact
    table; the result is the whole table.
    """
    import datetime as dt

    from shoplake.operators.replay import replay_daily_loads

    t = shop_tables(spark, root)
    rows = replay_daily_loads(t.events, t.reviews, t.products, t.orders, t.customers,
                              dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day))
    path = f"{work_dir(spark, 'replay')}/fact_product_popularity"
    # Rebalance on the partition column: about one file per day, with adaptive
    # execution splitting any day that holds far more rows than the others.
    rows.hint("rebalance", "load_day").write.partitionBy("load_day").mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*rows.columns[:-1])


# --- checks over the loaded fact table ---------------------------------------

def row_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the fact table after earlier runs and two daily loads."""
    return quality.row_count(fact_after_two_loads(spark, root))


def duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal rows (nulls equal) in the fact table after two daily loads."""
    return quality.duplicate_rows(fact_after_two_loads(spark, root))


def null_count_job(spark: SparkSession, root: str, column: str = "customer_country") -> DataFrame:
    """Rows with a missing customer country in the fact table after two daily loads."""
    fact = fact_after_two_loads(spark, root)
    return fact.agg(F.count_if(quality.is_missing(fact, column)).alias("null_count"))


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the fact table after two daily loads."""
    return quality.null_counts(fact_after_two_loads(spark, root))


def rating_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Rating range and out-of-range count of the fact table after two daily loads."""
    return quality.value_range(fact_after_two_loads(spark, root), "rating", 0.0, 5.0)


def orphan_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows (after two daily loads) whose customer is null or unknown."""
    t = shop_tables(spark, root)
    return quality.orphans(fact_after_two_loads(spark, root), t.customers, "customer_id").select("customer_id")


def future_timestamps_job(spark: SparkSession, root: str, as_of: str = HISTORY_CLOSE) -> DataFrame:
    """Fact rows (after two daily loads) stamped after the clock."""
    return quality.future_timestamps(fact_after_two_loads(spark, root), "timestamp", as_of)


def orphan_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Unknown product and customer ids of the fact table after two daily loads."""
    t = shop_tables(spark, root)
    return quality.orphan_report(fact_after_two_loads(spark, root), t.products, t.customers)


def fact_quality_gate_job(spark: SparkSession, root: str, as_of: str = HISTORY_CLOSE) -> DataFrame:
    """The gate's five report rows over a freshly built fact table.

    The fact is written once to a work table so the checks read stored rows
    rather than recomputing the joins. The report is returned whether or not
    a check fails; :func:`shoplake.operators.quality.enforce_gate` raises.
    """
    t = shop_tables(spark, root)
    path = _new_fact_table(spark)
    append_rows(spark, path, popularity(t))
    report = quality.quality_report(read_fact(spark, path), t.products, t.customers, as_of)
    return report.drop("columns")


def orphan_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose product is null or unknown to the product table."""
    t = shop_tables(spark, root)
    return quality.orphans(t.orders, t.products, "product_id").select("order_id", "product_id")


def duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """behavior_id values held by more than one behaviour row."""
    return quality.duplicate_keys(shop_tables(spark, root).events, ["behavior_id"])


# --- result SQL: the same results stated in plain SQL ------------------------

_ENGAGED = "event_type IS NOT NULL AND event_type <> 'view' AND event_timestamp IS NOT NULL"

# Half-up rounding to two places from the integer sum and count, away from zero.
_ROUNDED_MEAN = ("CASE WHEN n > 0 THEN sign(total) * CAST((200 * abs(total) + n) // (2 * n) AS DOUBLE)"
                 " / 100 END")


def popularity_sql(events: str = "customer_behaviour", reviews: str = "product_reviews",
                   orders: str = "shop_orders") -> str:
    """SQL stating the popularity fact over the named relations."""
    return f"""
SELECT DISTINCT e.product_id, e.customer_id, p.product_name, p.category AS product_category,
       e.event_type AS interaction_type,
       CASE WHEN b.product_id IS NULL THEN 'no' ELSE 'yes' END AS was_ordered,
       r.rating, c.country AS customer_country, e.event_timestamp AS "timestamp"
FROM {events} e
JOIN (SELECT product_id, {_ROUNDED_MEAN} AS rating
      FROM (SELECT product_id, sum(rating) AS total, count(rating) AS n
            FROM {reviews} WHERE product_id IS NOT NULL GROUP BY product_id)) r
  ON r.product_id = e.product_id
JOIN shop_products p ON p.product_id = e.product_id
LEFT JOIN (SELECT DISTINCT customer_id, product_id FROM {orders}) b
  ON b.customer_id = e.customer_id AND b.product_id = e.product_id
LEFT JOIN shop_customers c ON c.customer_id = e.customer_id
WHERE e.event_type IS NOT NULL AND e.event_type <> 'view' AND e.event_timestamp IS NOT NULL
"""


_EARLIER_EVENTS = (f"(SELECT * FROM customer_behaviour "
                   f"WHERE event_timestamp < TIMESTAMP '{EARLIER_RUNS_CUTOFF}')")

PRODUCT_POPULARITY_SQL = popularity_sql()

ENGAGED_EVENTS_SQL = f"SELECT * FROM customer_behaviour WHERE {_ENGAGED}"

PRODUCT_RATINGS_SQL = f"""
SELECT product_id, reviews, rated_reviews, {_ROUNDED_MEAN} AS rating
FROM (SELECT product_id, count(*) AS reviews, count(rating) AS rated_reviews,
             count(rating) AS n, sum(rating) AS total
      FROM product_reviews WHERE product_id IS NOT NULL GROUP BY product_id)
"""

ORDERED_PAIRS_SQL = """
SELECT customer_id, product_id, count(*) AS orders FROM shop_orders
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id
"""

EVENT_DIMENSIONS_SQL = f"""
SELECT e.behavior_id, e.customer_id, e.product_id, e.event_type, e.event_timestamp,
       p.product_name, p.category, c.country
FROM (SELECT * FROM customer_behaviour WHERE {_ENGAGED}) e
JOIN shop_products p ON p.product_id = e.product_id
LEFT JOIN shop_customers c ON c.customer_id = e.customer_id
"""

DROPPED_FACT_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT e.*, CASE
      WHEN e.product_id IS NULL THEN 'null_product'
      WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = e.product_id) THEN 'unknown_product'
      WHEN NOT EXISTS (SELECT 1 FROM product_reviews r WHERE r.product_id = e.product_id) THEN 'unreviewed_product'
    END AS reason
  FROM (SELECT * FROM customer_behaviour WHERE {_ENGAGED}) e)
WHERE reason IS NOT NULL
"""

FACT_DELTA_SQL = f"""
WITH t AS ({popularity_sql(_EARLIER_EVENTS)})
SELECT e.* FROM customer_behaviour e
WHERE {_ENGAGED.replace('event_', 'e.event_')}
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.product_id = e.product_id
                  AND t.customer_id = e.customer_id AND t."timestamp" = e.event_timestamp)
"""

INCREMENTAL_POPULARITY_LOAD_SQL = f"""
WITH t AS ({popularity_sql(_EARLIER_EVENTS)}), n AS ({popularity_sql()})
SELECT * FROM n WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.product_id = n.product_id AND t.customer_id = n.customer_id
  AND t."timestamp" = n."timestamp")
"""

NULL_SAFE_INCREMENTAL_LOAD_SQL = f"""
WITH t AS ({popularity_sql(_EARLIER_EVENTS)}), n AS ({popularity_sql()})
SELECT * FROM n WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.product_id IS NOT DISTINCT FROM n.product_id
  AND t.customer_id IS NOT DISTINCT FROM n.customer_id
  AND t."timestamp" IS NOT DISTINCT FROM n."timestamp")
"""

APPEND_FACT_ROWS_SQL = f"""
SELECT * FROM ({popularity_sql()}) WHERE "timestamp" < TIMESTAMP '{EARLIER_RUNS_CUTOFF}'
UNION ALL
SELECT * FROM ({popularity_sql()})
"""

# The fact table after earlier runs and two daily loads: T, then N, then
# N's null-customer rows once more.
FACT_AFTER_TWO_LOADS_SQL = f"""
WITH t AS ({popularity_sql(_EARLIER_EVENTS)}), a AS ({popularity_sql()}),
n AS (SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.product_id = a.product_id AND t.customer_id = a.customer_id
  AND t."timestamp" = a."timestamp"))
SELECT * FROM t UNION ALL SELECT * FROM n UNION ALL SELECT * FROM n WHERE customer_id IS NULL
"""

ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({FACT_AFTER_TWO_LOADS_SQL})"

DUPLICATE_ROWS_SQL = f"""
SELECT product_id, customer_id, product_name, product_category, interaction_type, was_ordered,
       rating, customer_country, "timestamp", count(*) AS duplicate_count
FROM ({FACT_AFTER_TWO_LOADS_SQL})
GROUP BY ALL HAVING count(*) > 1
"""

NULL_COUNT_SQL = (f"SELECT count(*) FILTER (WHERE customer_country IS NULL) AS null_count "
                  f"FROM ({FACT_AFTER_TWO_LOADS_SQL})")

NULL_PROFILE_SQL = f"""
WITH f AS ({FACT_AFTER_TWO_LOADS_SQL}),
c AS (SELECT count(*) FILTER (WHERE product_id IS NULL) AS c1,
             count(*) FILTER (WHERE customer_id IS NULL) AS c2,
             count(*) FILTER (WHERE product_name IS NULL) AS c3,
             count(*) FILTER (WHERE product_category IS NULL) AS c4,
             count(*) FILTER (WHERE interaction_type IS NULL) AS c5,
             count(*) FILTER (WHERE was_ordered IS NULL) AS c6,
             count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS c7,
             count(*) FILTER (WHERE customer_country IS NULL) AS c8,
             count(*) FILTER (WHERE "timestamp" IS NULL) AS c9 FROM f)
SELECT position, column_name, null_count, null_count = 0 AS passed FROM (
  SELECT 1 AS position, 'product_id' AS column_name, c1 AS null_count FROM c UNION ALL
  SELECT 2, 'customer_id', c2 FROM c UNION ALL SELECT 3, 'product_name', c3 FROM c UNION ALL
  SELECT 4, 'product_category', c4 FROM c UNION ALL SELECT 5, 'interaction_type', c5 FROM c UNION ALL
  SELECT 6, 'was_ordered', c6 FROM c UNION ALL SELECT 7, 'rating', c7 FROM c UNION ALL
  SELECT 8, 'customer_country', c8 FROM c UNION ALL SELECT 9, 'timestamp', c9 FROM c)
"""

RATING_RANGE_SQL = f"""
SELECT min(rating) AS min_rating, max(rating) AS max_rating,
       count(*) FILTER (WHERE rating < 0 OR rating > 5) AS violations,
       count(*) FILTER (WHERE rating < 0 OR rating > 5) = 0 AS passed
FROM ({FACT_AFTER_TWO_LOADS_SQL})
"""

ORPHAN_CUSTOMERS_SQL = f"""
SELECT f.customer_id FROM ({FACT_AFTER_TWO_LOADS_SQL}) f
WHERE f.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = f.customer_id)
"""

FUTURE_TIMESTAMPS_SQL = f"""
SELECT count(*) FILTER (WHERE "timestamp" > TIMESTAMP '{HISTORY_CLOSE}') AS invalid_dates,
       count(*) FILTER (WHERE "timestamp" > TIMESTAMP '{HISTORY_CLOSE}') = 0 AS passed
FROM ({FACT_AFTER_TWO_LOADS_SQL})
"""

ORPHAN_REPORT_SQL = f"""
WITH f AS ({FACT_AFTER_TWO_LOADS_SQL})
SELECT 'product' AS relation, product_id AS id, count(*) AS "rows" FROM f
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, count(*) FROM f
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

FACT_QUALITY_GATE_SQL = f"""
WITH f AS ({popularity_sql()}),
d AS (SELECT count(*) AS v FROM (SELECT product_id, customer_id, product_name, product_category,
             interaction_type, was_ordered, rating, customer_country, "timestamp"
      FROM f GROUP BY ALL HAVING count(*) > 1)),
n AS (SELECT sum((product_id IS NULL)::INT + (customer_id IS NULL)::INT + (product_name IS NULL)::INT
               + (product_category IS NULL)::INT + (interaction_type IS NULL)::INT
               + (was_ordered IS NULL)::INT + (rating IS NULL OR isnan(rating))::INT
               + (customer_country IS NULL)::INT + ("timestamp" IS NULL)::INT) AS v FROM f),
r AS (SELECT count(*) FILTER (WHERE rating < 0 OR rating > 5) AS v FROM f),
o AS (SELECT (SELECT count(*) FROM f WHERE product_id IS NULL OR product_id NOT IN
                (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))
           + (SELECT count(*) FROM f WHERE customer_id IS NULL OR customer_id NOT IN
                (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS v),
t AS (SELECT count(*) FILTER (WHERE "timestamp" > TIMESTAMP '{HISTORY_CLOSE}') AS v FROM f)
SELECT position, check_name, coalesce(v, 0) AS violations, coalesce(v, 0) = 0 AS passed FROM (
  SELECT 1 AS position, 'duplicate_rows' AS check_name, v FROM d UNION ALL
  SELECT 2, 'null_values', v FROM n UNION ALL SELECT 3, 'rating_range', v FROM r UNION ALL
  SELECT 4, 'orphan_ids', v FROM o UNION ALL SELECT 5, 'future_timestamps', v FROM t)
"""

FACT_ROW_RECONCILIATION_SQL = f"""
SELECT fact_rows, source_rows, source_rows - fact_rows AS difference,
       source_rows = fact_rows AS matches
FROM (SELECT (SELECT count(*) FROM ({popularity_sql()})) AS fact_rows,
             (SELECT count(*) FROM customer_behaviour
              WHERE event_type IS NOT NULL AND event_type <> 'view') AS source_rows)
"""

POPULARITY_BY_PRODUCT_SQL = f"""
SELECT product_id, interaction_type, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE was_ordered = 'yes') AS ordered_rows, max(rating) AS rating
FROM ({popularity_sql()}) GROUP BY product_id, interaction_type
"""

ORPHAN_PRODUCTS_SQL = """
SELECT o.order_id, o.product_id FROM shop_orders o
WHERE o.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id)
"""

DUPLICATE_KEYS_SQL = """
SELECT behavior_id, count(*) AS duplicate_count FROM customer_behaviour
GROUP BY behavior_id HAVING count(*) > 1
"""

_SEEN_EVENTS = (f"(SELECT * FROM customer_behaviour WHERE event_timestamp IS NULL "
                f"OR event_timestamp < TIMESTAMP '{EARLIER_RUNS_CUTOFF}')")
_SEEN_REVIEWS = (f"(SELECT * FROM product_reviews WHERE review_timestamp IS NULL "
                 f"OR review_timestamp < TIMESTAMP '{EARLIER_RUNS_CUTOFF}')")
_SEEN_ORDERS = (f"(SELECT * FROM shop_orders WHERE order_date IS NULL "
                f"OR order_date < TIMESTAMP '{EARLIER_RUNS_CUTOFF}')")

_MARCH = "timestamp >= TIMESTAMP '2024-03-01' AND timestamp < TIMESTAMP '2024-04-01'"

RELOAD_FACT_MONTH_SQL = f"""
SELECT * FROM ({popularity_sql(_SEEN_EVENTS, _SEEN_REVIEWS, _SEEN_ORDERS)}) WHERE NOT ({_MARCH})
UNION ALL SELECT * FROM ({PRODUCT_POPULARITY_SQL}) WHERE {_MARCH}
"""

FACT_REBUILD_DRIFT_SQL = f"""
WITH s AS ({popularity_sql(_SEEN_EVENTS, _SEEN_REVIEWS, _SEEN_ORDERS)}),
r AS ({popularity_sql()}),
n AS (SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.product_id = r.product_id AND s.customer_id = r.customer_id
  AND s."timestamp" = r."timestamp")),
i AS (SELECT * FROM s UNION SELECT * FROM n)
SELECT 'stale' AS side, * FROM (SELECT * FROM i EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'missing', * FROM (SELECT * FROM r EXCEPT SELECT * FROM i)
"""


def _audited_sql(fact: str) -> str:
    return f"""
SELECT f.*, CASE WHEN f.product_id IS NULL OR customer_id IS NULL OR product_name IS NULL OR product_category IS NULL
                      OR interaction_type IS NULL OR was_ordered IS NULL OR rating IS NULL OR isnan(rating)
                      OR customer_country IS NULL OR "timestamp" IS NULL THEN 'null_values'
                 WHEN rating < 0 OR rating > 5 THEN 'rating_range'
                 WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = f.product_id)
                   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = f.customer_id) THEN 'orphan_ids'
                 WHEN "timestamp" > TIMESTAMP '{HISTORY_CLOSE}' THEN 'future_timestamps' END AS failed_check
FROM ({fact}) f"""


AUDITED_FACT_LOAD_SQL = f"""
WITH t AS (SELECT * FROM ({_audited_sql(popularity_sql(_EARLIER_EVENTS))}) WHERE failed_check IS NULL),
n AS ({_audited_sql(popularity_sql())})
SELECT * FROM n WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.product_id = n.product_id AND t.customer_id = n.customer_id AND t."timestamp" = n."timestamp")
"""

RUN_SQL_LOAD_SQL = f"{popularity_sql()} UNION ALL {ORDERS_AS_FACTS}"
