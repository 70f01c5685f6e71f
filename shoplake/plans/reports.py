"""Source-table checks, analytics and approximate reports over a folder of shop tables.

The ``*_SQL`` constants state the exact results in plain SQL over tables
registered under their own names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import analytics, cleaning, profiles
from shoplake.operators.quality import QualityGateError, duplicate_rows
from shoplake.plans.facts import HISTORY_CLOSE, popularity, popularity_sql
from shoplake.schemas import STAGED_TABLES
from shoplake.session import work_dir
from shoplake.sources.tables import shop_tables

# Order in which reports list the staged tables.
TABLE_ORDER = ["shop_customers", "shop_products", "shop_orders", "customer_behaviour", "product_reviews"]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    by_name = shop_tables(spark, root).by_table_name()
    return {name: by_name[name] for name in TABLE_ORDER}


# --- source checks -------------------------------------------------------------

def has_duplicate_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each staged table's first column holds a value more than once."""
    return profiles.has_duplicate_key(_tables(spark, root))


def staged_table_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count, distinct and null first-column keys, and repeated rows per staged table."""
    return profiles.table_profile(_tables(spark, root))


def source_key_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """First-column values on two or more rows of each staged table."""
    return profiles.key_duplicates(_tables(spark, root))


def source_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of every staged table."""
    return profiles.null_profile(_tables(spark, root))


def source_orphan_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Null and unknown customer and product references per child table."""
    return profiles.orphan_report(_tables(spark, root))


def source_future_timestamps_job(spark: SparkSession, root: str, as_of: str = HISTORY_CLOSE) -> DataFrame:
    """Rows stamped after the clock, and the latest time, per time column."""
    return profiles.future_timestamps(_tables(spark, root), as_of)


def source_quality_gate_job(spark: SparkSession, root: str, as_of: str = HISTORY_CLOSE) -> DataFrame:
    """The stored report of every source check, whether or not one fails."""
    path = work_dir(spark, "source-gate")
    try:
        run_source_gate(_tables(spark, root), path, as_of)
    except QualityGateError:
        pass
    return spark.read.parquet(path)


def run_source_gate(tables: dict[str, DataFrame], path: str, as_of: str | None = None) -> list[dict]:
    """Check the source tables, store the whole report at ``path``, and raise if any check failed.

    The report has one row per table and check.
    """
    report = profiles.source_gate(tables, as_of)
    report.write.parquet(path)
    rows = [r.asDict() for r in report.sparkSession.read.parquet(path).collect()]
    failed = [f"{r['table_name']}.{r['check_name']}" for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(f"source checks failed: {', '.join(failed)}", rows)
    return rows


def hot_key_report_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The customers and products that hold the most rows of each staged table and of the fact."""
    return profiles.hot_keys(_tables(spark, root) | {"fact": popularity(shop_tables(spark, root))}, k=k)


def review_rating_domain_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews rated outside the documented 1 to 5 scale."""
    r = F.col("rating")
    return (shop_tables(spark, root).reviews.where(r.isNotNull() & ((r < 1) | (r > 5)))
            .select("review_id", "product_id", "rating"))


def allowed_text_rows_job(spark: SparkSession, root: str,
                          columns=("first_name", "last_name", "city", "country")) -> DataFrame:
    """Customers whose name, city and country hold only plain ASCII text."""
    return cleaning.filter_allowed_text(shop_tables(spark, root).customers, list(columns))


# --- analytics -------------------------------------------------------------------

def duplicate_event_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events delivered more than once, with their copies."""
    return duplicate_rows(shop_tables(spark, root).events, "copies")


def event_type_domain_job(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event type against the documented set, raw and normalised."""
    return analytics.event_type_domain(shop_tables(spark, root).events)


def order_amount_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Range of order amounts and counts of missing, zero and negative ones."""
    return analytics.order_amount_range(shop_tables(spark, root).orders)


def same_instant_event_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Product, customer and time triples with several engaged event types."""
    return analytics.same_instant_event_types(shop_tables(spark, root).events)


def product_interaction_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Per product, views, clicks, cart additions, purchases and customers."""
    return analytics.interaction_funnel(shop_tables(spark, root).events)


def top_products_by_engagement_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with the most fact rows."""
    return analytics.top_products(popularity(shop_tables(spark, root)), k)


def category_daily_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact rows, customers and ordered rows per product category."""
    return analytics.category_daily_engagement(popularity(shop_tables(spark, root)))


def country_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, customers and ordered share per customer country."""
    return analytics.country_engagement(popularity(shop_tables(spark, root)))


def ordered_vs_unordered_rating_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean fact rating of ordered against never-ordered pairs."""
    return analytics.rating_by_order_flag(popularity(shop_tables(spark, root)))


def monthly_category_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines and revenue per calendar month and product category."""
    t = shop_tables(spark, root)
    return analytics.monthly_category_revenue(t.orders, t.products)


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, spend and first and last order per customer."""
    return analytics.customer_order_summary(shop_tables(spark, root).orders)


def verified_rating_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """Per product, verified against unverified mean rating and their gap."""
    return analytics.verified_rating_gap(shop_tables(spark, root).reviews)


def review_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per category, catalogue products and the share with a review."""
    t = shop_tables(spark, root)
    return analytics.review_coverage(t.products, t.reviews)


def repeat_purchase_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Per category and month, pairs that ordered and the share that ordered again."""
    t = shop_tables(spark, root)
    return analytics.repeat_purchase_rate(t.orders, t.products)


def fact_backfill_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """How the daily loads of 2023-2024 back-fill the fact with late data."""
    import datetime as dt

    from shoplake.operators.replay import replay_daily_loads
    t = shop_tables(spark, root)
    loads = replay_daily_loads(t.events, t.reviews, t.products, t.orders, t.customers,
                               dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    return analytics.backfill_profile(loads)


def approx_distinct_customers_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per product."""
    return analytics.approx_distinct_customers(shop_tables(spark, root).events)


def approx_rating_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile rating per product."""
    return analytics.approx_rating_quantiles(shop_tables(spark, root).reviews)


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The most engaged products with their event counts."""
    return analytics.top_products_by_events(shop_tables(spark, root).events)


def approx_duplicate_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct first-column keys per staged table."""
    return analytics.approx_key_check(_tables(spark, root))


# --- result SQL: the same results stated in plain SQL ------------------------

def _per_table(template: str) -> str:
    keys = {"shop_customers": "customer_id", "shop_products": "product_id", "shop_orders": "order_id",
            "customer_behaviour": "behavior_id", "product_reviews": "review_id"}
    return "\nUNION ALL\n".join(template.format(t=t, k=k) for t, k in keys.items())


HAS_DUPLICATE_KEY_SQL = _per_table(
    "SELECT '{t}' AS table_name, '{k}' AS key_column, "
    "EXISTS (SELECT 1 FROM {t} GROUP BY {k} HAVING count(*) > 1) AS has_duplicate")

STAGED_TABLE_PROFILE_SQL = _per_table(
    "SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT {k}) AS distinct_keys, "
    "count(*) FILTER (WHERE {k} IS NULL) AS null_keys, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows FROM {t}")

SOURCE_KEY_DUPLICATES_SQL = _per_table(
    "SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS \"rows\", "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.{k} IS NOT DISTINCT FROM g.{k})) "
    "AS distinct_rows FROM {t} g GROUP BY {k} HAVING count(*) > 1")

REVIEW_RATING_DOMAIN_SQL = """
SELECT review_id, product_id, rating FROM product_reviews
WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
"""

SOURCE_ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS child_table, '{rel}' AS relation,
       count(*) FILTER (WHERE {k} IS NULL) AS null_ids,
       count(*) FILTER (WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS unknown_rows,
       count(DISTINCT {k}) FILTER (WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS unknown_ids
FROM {t}"""
    for t in ["shop_orders", "customer_behaviour", "product_reviews"]
    for rel, k, p in [("customer", "customer_id", "shop_customers"), ("product", "product_id", "shop_products")])

SOURCE_FUTURE_TIMESTAMPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} > TIMESTAMP '{HISTORY_CLOSE}') AS future_rows, max({c}) AS latest FROM {t}"
    for t, c in profiles.TIME_COLUMNS.items())

ALLOWED_TEXT_ROWS_SQL = """
SELECT * FROM shop_customers
WHERE coalesce(regexp_full_match(first_name, '[A-Za-z0-9\\s.,;:?!-]*'), true)
  AND coalesce(regexp_full_match(last_name, '[A-Za-z0-9\\s.,;:?!-]*'), true)
  AND coalesce(regexp_full_match(city, '[A-Za-z0-9\\s.,;:?!-]*'), true)
  AND coalesce(regexp_full_match(country, '[A-Za-z0-9\\s.,;:?!-]*'), true)
"""

DUPLICATE_EVENT_DELIVERIES_SQL = """
SELECT behavior_id, customer_id, product_id, event_type, event_timestamp, count(*) AS copies
FROM customer_behaviour GROUP BY ALL HAVING count(*) > 1
"""

EVENT_TYPE_DOMAIN_SQL = """
SELECT event_type, count(*) AS "rows",
       lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS normalized,
       coalesce(event_type IN ('view', 'click', 'add_to_cart', 'purchase'), false) AS known,
       coalesce(lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'))
                IN ('view', 'click', 'add_to_cart', 'purchase'), false) AS known_normalized
FROM customer_behaviour GROUP BY event_type
"""

ORDER_AMOUNT_RANGE_SQL = """
SELECT min(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS min_amount,
       max(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS max_amount,
       count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS null_rows,
       count(*) FILTER (WHERE total_amount = 0) AS zero_rows,
       count(*) FILTER (WHERE total_amount < 0) AS negative_rows, count(*) AS "rows"
FROM shop_orders
"""

SAME_INSTANT_EVENT_TYPES_SQL = """
SELECT product_id, customer_id, event_timestamp, list_sort(list(DISTINCT event_type)) AS event_types,
       count(*) AS "rows"
FROM customer_behaviour
WHERE event_type IS NOT NULL AND event_type <> 'view' AND event_timestamp IS NOT NULL
GROUP BY product_id, customer_id, event_timestamp HAVING count(DISTINCT event_type) > 1
"""

PRODUCT_INTERACTION_FUNNEL_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type IS NULL
                        OR event_type NOT IN ('view', 'click', 'add_to_cart', 'purchase')) AS other_events,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM customer_behaviour WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

TOP_PRODUCTS_BY_ENGAGEMENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fact_rows DESC, product_id) AS INTEGER) AS rank, product_id, fact_rows
FROM (SELECT product_id, count(*) AS fact_rows FROM ({popularity_sql()}) GROUP BY product_id)
ORDER BY fact_rows DESC, product_id LIMIT 10
"""

CATEGORY_DAILY_ENGAGEMENT_SQL = f"""
SELECT product_category, CAST("timestamp" AS DATE) AS day, count(*) AS fact_rows,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE was_ordered = 'yes') AS ordered_rows
FROM ({popularity_sql()}) GROUP BY ALL
"""

COUNTRY_ENGAGEMENT_SQL = f"""
SELECT customer_country, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
       (count(*) FILTER (WHERE was_ordered = 'yes'))::DOUBLE / count(*) AS ordered_share
FROM ({popularity_sql()}) GROUP BY customer_country
"""

ORDERED_VS_UNORDERED_RATING_SQL = f"""
SELECT was_ordered, count(*) AS fact_rows, count(rating) AS rated_rows, avg(rating) AS mean_rating
FROM ({popularity_sql()}) GROUP BY was_ordered
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category,
       count(*) AS order_lines, sum(o.total_amount) AS revenue
FROM shop_orders o LEFT JOIN (SELECT DISTINCT product_id, category FROM shop_products) p
  ON p.product_id = o.product_id
WHERE o.order_date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(total_amount) AS spend,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

VERIFIED_RATING_GAP_SQL = """
SELECT product_id, avg(rating) FILTER (WHERE verified_purchase) AS verified_mean,
       avg(rating) FILTER (WHERE NOT verified_purchase) AS unverified_mean,
       avg(rating) FILTER (WHERE verified_purchase) - avg(rating) FILTER (WHERE NOT verified_purchase) AS gap
FROM product_reviews WHERE product_id IS NOT NULL AND rating IS NOT NULL GROUP BY product_id
"""

REVIEW_COVERAGE_SQL = """
SELECT category, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (WHERE product_id IN
           (SELECT product_id FROM product_reviews WHERE product_id IS NOT NULL)) AS reviewed,
       (count(DISTINCT product_id) FILTER (WHERE product_id IN
           (SELECT product_id FROM product_reviews WHERE product_id IS NOT NULL)))::DOUBLE
         / count(DISTINCT product_id) AS share
FROM shop_products GROUP BY category
"""

SOURCE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS \"rows\", "
    f"count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + f") AS null_count FROM {t}"
    for t in TABLE_ORDER for f in STAGED_TABLES[t].fields)

_SOURCE_CHECKS = []
for _t in TABLE_ORDER:
    _k = STAGED_TABLES[_t].fields[0].name
    _SOURCE_CHECKS.append(
        f"SELECT '{_t}' AS table_name, 'duplicate_rows' AS check_name, "
        f"(SELECT count(*) FROM {_t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_t})) AS violations")
    _SOURCE_CHECKS.append(f"SELECT '{_t}', 'null_key', count(*) FILTER (WHERE {_k} IS NULL) FROM {_t}")
    if _t in profiles.CHILD_TABLES:
        _SOURCE_CHECKS.append(
            f"SELECT '{_t}', 'orphan_ids', count(*) FROM {_t} x WHERE x.customer_id IS NULL "
            f"OR x.product_id IS NULL "
            f"OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = x.customer_id) "
            f"OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = x.product_id)")
    if _t == "product_reviews":
        _SOURCE_CHECKS.append(
            f"SELECT '{_t}', 'rating_range', count(*) FILTER (WHERE rating < 1 OR rating > 5) FROM {_t}")
    if _t in profiles.TIME_COLUMNS:
        _SOURCE_CHECKS.append(
            f"SELECT '{_t}', 'future_timestamps', count(*) FILTER "
            f"(WHERE {profiles.TIME_COLUMNS[_t]} > TIMESTAMP '{HISTORY_CLOSE}') FROM {_t}")
SOURCE_QUALITY_GATE_SQL = ("SELECT table_name, check_name, violations, violations = 0 AS passed FROM ("
                           + "\nUNION ALL\n".join(_SOURCE_CHECKS) + ")")

REPEAT_PURCHASE_RATE_SQL = """
SELECT category, CAST(date_trunc('month', first_order) AS DATE) AS month, count(*) AS buyers,
       count(*) FILTER (WHERE orders > 1) AS repeat_buyers,
       (count(*) FILTER (WHERE orders > 1))::DOUBLE / count(*) AS repeat_rate
FROM (SELECT customer_id, product_id, min(order_date) AS first_order, count(DISTINCT order_id) AS orders
      FROM shop_orders
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
      GROUP BY customer_id, product_id) o
LEFT JOIN (SELECT DISTINCT product_id, category FROM shop_products) p USING (product_id)
GROUP BY ALL
"""

_KEY_COLUMNS = [("shop_customers", "customer_id"), ("shop_products", "product_id"),
                *[(t, c) for t in ("shop_orders", "customer_behaviour", "product_reviews", "fact")
                  for c in ("customer_id", "product_id")]]
HOT_KEY_REPORT_SQL = f"""
WITH fact AS ({popularity_sql()}),
k AS ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, '{c}' AS key_column, {c} AS key_value FROM {t}"
                          for t, c in _KEY_COLUMNS)}),
n AS (SELECT table_name, key_column, key_value, count(*) AS row_count FROM k GROUP BY ALL)
SELECT table_name, key_column,
       row_number() OVER (PARTITION BY table_name, key_column
                          ORDER BY row_count DESC, key_value NULLS FIRST) AS position,
       key_value, row_count, row_count / sum(row_count) OVER (PARTITION BY table_name, key_column) AS share
FROM n QUALIFY position <= 10
"""
