"""Jobs on what customers do: products bought together, abandoned carts, visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.visits import customer_visits
from shoplake.plans.facts import HISTORY_CLOSE
from shoplake.sources.tables import shop_tables


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    items = shop_tables(spark, root).orders.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
    # An order holds few products, so its pairs are few too.
    pairs = (items.select("order_id", F.col("product_id").alias("product_a"))
             .join(items.select("order_id", F.col("product_id").alias("product_b")), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    orders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.select("order_id").distinct().count()
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM shop_orders WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM i)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2
"""


def abandoned_carts_job(spark: SparkSession, root: str, as_of: str = HISTORY_CLOSE) -> DataFrame:
    """Products that customers put in their cart and then neither removed nor bought."""
    tables = shop_tables(spark, root)
    kind = F.col("event_type")
    events = tables.events.where(kind.isin("add_to_cart", "remove_from_cart", "purchase")).select(
        "customer_id", "product_id", (kind == "add_to_cart").alias("added"), F.col("event_timestamp").alias("time"))
    orders = tables.orders.select("customer_id", "product_id", F.lit(False).alias("added"), F.col("order_date").alias("time"))
    known = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("time") <= F.lit(as_of).cast("timestamp"))
    return (events.union(orders).where(known).groupBy("customer_id", "product_id")
            .agg(F.max(F.when(F.col("added"), F.col("time"))).alias("last_added"),
                 F.max(F.when(~F.col("added"), F.col("time"))).alias("ended"))
            .where("last_added IS NOT NULL AND (ended IS NULL OR ended < last_added)").drop("ended"))


ABANDONED_CARTS_SQL = f"""
WITH a AS (SELECT customer_id, product_id, max(event_timestamp) AS last_added FROM customer_behaviour
           WHERE event_type = 'add_to_cart' AND event_timestamp <= '{HISTORY_CLOSE}'
             AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM a
WHERE NOT EXISTS (SELECT 1 FROM customer_behaviour e WHERE e.customer_id = a.customer_id AND e.product_id = a.product_id
                  AND e.event_type IN ('remove_from_cart', 'purchase')
                  AND e.event_timestamp >= a.last_added AND e.event_timestamp <= '{HISTORY_CLOSE}')
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = a.customer_id AND o.product_id = a.product_id
                  AND o.order_date >= a.last_added AND o.order_date <= '{HISTORY_CLOSE}')
"""


def customer_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's events grouped into visits, with what every visit led to."""
    return customer_visits(shop_tables(spark, root).events)


CUSTOMER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM customer_behaviour WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
s AS (SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp)
                                  + INTERVAL 30 MINUTE AS opens FROM e),
v AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS visit FROM s)
SELECT customer_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS events,
       count(DISTINCT product_id) AS products, count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM v GROUP BY customer_id, visit
"""
