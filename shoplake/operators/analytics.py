"""Shop analytics over behaviour events, orders, reviews and the fact table.

All are single-pass aggregations with partial (map-side) aggregation, so a
hot product or customer is pre-reduced on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.facts import is_engaged
from shoplake.operators.joins import lookup

# The documented behaviour event types.
KNOWN_EVENT_TYPES = ["view", "click", "add_to_cart", "purchase"]


def event_type_domain(events: DataFrame) -> DataFrame:
    """Each stored event type with its row count, normalised form and whether it is known."""
    t = F.col("event_type")
    normalized = F.lower(F.regexp_replace(t, r"^\s+|\s+$", ""))
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("normalized", normalized)
            .withColumn("known", F.coalesce(t.isin(KNOWN_EVENT_TYPES), F.lit(False)))
            .withColumn("known_normalized",
                        F.coalesce(F.col("normalized").isin(KNOWN_EVENT_TYPES), F.lit(False))))


def order_amount_range(orders: DataFrame) -> DataFrame:
    """Range of non-missing amounts and counts of missing, zero and negative ones."""
    a = F.col("total_amount")
    present = a.isNotNull() & ~F.isnan(a)
    return orders.agg(F.min(F.when(present, a)).alias("min_amount"),
                      F.max(F.when(present, a)).alias("max_amount"),
                      F.count_if(~present).alias("null_rows"),
                      F.count_if(a == 0).alias("zero_rows"),
                      F.count_if(a < 0).alias("negative_rows"),
                      F.count(F.lit(1)).alias("rows"))


def same_instant_event_types(events: DataFrame) -> DataFrame:
    """(product, customer, time) triples of engaged events with two or more types."""
    return (events.where(is_engaged(F.col("event_type"), F.col("event_timestamp")))
            .groupBy("product_id", "customer_id", "event_timestamp")
            .agg(F.sort_array(F.collect_set("event_type")).alias("event_types"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("event_types") > 1))


def interaction_funnel(events: DataFrame) -> DataFrame:
    """Per product: views, clicks, cart additions, purchases, other events and customers.

    Exact re-deliveries (rows equal in every column) count once.
    """
    t = F.col("event_type")
    return (events.where(F.col("product_id").isNotNull()).distinct()
            .groupBy("product_id")
            .agg(F.count_if(t == "view").alias("views"),
                 F.count_if(t == "click").alias("clicks"),
                 F.count_if(t == "add_to_cart").alias("carts"),
                 F.count_if(t == "purchase").alias("purchases"),
                 F.count_if(t.isNull() | ~t.isin(KNOWN_EVENT_TYPES)).alias("other_events"),
                 F.count_distinct("customer_id").alias("customers")))


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most fact rows (ties by product id), ranked 1..k.

    The top-k is taken with a bounded sort per task before one final merge;
    only the k result rows are numbered.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    top = counts.orderBy(F.col("fact_rows").desc(), F.col("product_id").asc()).limit(k)
    return top.select(F.row_number().over(
        Window.orderBy(F.col("fact_rows").desc(), F.col("product_id").asc())).cast("int").alias("rank"),
        "product_id", "fact_rows")


def _engagement(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("fact_rows"),
                       F.count_distinct("customer_id").alias("customers"),
                       F.count_if(F.col("was_ordered") == "yes").alias("ordered_rows"))


def category_daily_engagement(fact: DataFrame) -> DataFrame:
    """Fact rows, customers and ordered rows per category and UTC day."""
    return _engagement(fact.groupBy("product_category", F.to_date("timestamp").alias("day")))


def country_engagement(fact: DataFrame) -> DataFrame:
    """Fact rows, customers and ordered share per stored country value."""
    return (_engagement(fact.groupBy("customer_country"))
            .withColumn("ordered_share", F.col("ordered_rows") / F.col("fact_rows"))
            .drop("ordered_rows"))


def rating_by_order_flag(fact: DataFrame) -> DataFrame:
    """Fact rows, rated rows and mean rating per order flag."""
    return fact.groupBy("was_ordered").agg(F.count(F.lit(1)).alias("fact_rows"),
                                           F.count("rating").alias("rated_rows"),
                                           F.avg("rating").alias("mean_rating"))


def monthly_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Dated order lines and revenue per month and each matching category."""
    categories = products.select("product_id", "category").distinct()
    return (lookup(orders.where(F.col("order_date").isNotNull()), categories, ["product_id"])
            .groupBy(F.trunc("order_date", "month").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("total_amount").alias("revenue")))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Distinct orders, lines, spend and first and last order per customer."""
    return (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("total_amount").alias("spend"),
                 F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Mean rating of verified and unverified reviews per product, and the gap."""
    v, r = F.col("verified_purchase"), F.col("rating")
    return (reviews.where(F.col("product_id").isNotNull() & r.isNotNull()).groupBy("product_id")
            .agg(F.avg(F.when(v, r)).alias("verified_mean"),
                 F.avg(F.when(~v, r)).alias("unverified_mean"))
            .withColumn("gap", F.col("verified_mean") - F.col("unverified_mean")))


def review_coverage(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products per stored category and how many have any review."""
    reviewed = (reviews.where(F.col("product_id").isNotNull()).select("product_id").distinct()
                .withColumn("_reviewed", F.lit(True)))
    return (products.select("product_id", "category").distinct()
            .join(reviewed, "product_id", "left")
            .groupBy("category")
            .agg(F.count_distinct("product_id").alias("products"),
                 F.count_distinct(F.when(F.col("_reviewed"), F.col("product_id"))).alias("reviewed"))
            .withColumn("share", F.col("reviewed") / F.col("products")))


# --- approximate ---------------------------------------------------------------

def approx_distinct_customers(events: DataFrame, bits: int = 12) -> DataFrame:
    """Estimated distinct customers per product from a sketch of ``2 ** bits`` slots each.

    A sketch starts small and grows only with its customers, so a product of few
    customers costs little in every task. With 12 bits the error is about 2%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(bits)))
    return (events.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(estimate.cast("double").alias("customers_estimate")))


def approx_rating_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile rating per product from a bounded-size quantile sketch."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (reviews.where(F.col("product_id").isNotNull() & F.col("rating").isNotNull())
            .groupBy("product_id").agg(q.alias("_q"))
            .select("product_id", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def top_products_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most behaviour rows.

    One counter per product is all the state a frequency sketch would need
    at this grain, so the counts are exact; the top-k is a bounded sort.
    """
    return (events.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("double").alias("events_estimate"))
            .orderBy(F.col("events_estimate").desc(), F.col("product_id")).limit(k))


def approx_key_check(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct first-column keys per table."""
    frames = []
    for name, df in tables.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"),
                             F.approx_count_distinct(df.columns[0], rsd).cast("double").alias("keys_estimate"))
                      .select(F.lit(name).alias("table_name"), "rows", "keys_estimate",
                              (F.lit(1.0) - F.try_divide("keys_estimate", F.col("rows"))).alias("repeated_share")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def repeat_purchase_rate(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and month of a pair's first order: customer and
    product pairs that ordered, and how many ordered the same product again
    in a later order."""
    pairs = (orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("order_date").isNotNull())
             .groupBy("customer_id", "product_id")
             .agg(F.min("order_date").alias("_first"), F.count_distinct("order_id").alias("_orders")))
    categories = products.select("product_id", "category").distinct()
    return (pairs.join(categories, "product_id", "left")
            .groupBy("category", F.trunc("_first", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") > 1).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def backfill_profile(loads: DataFrame) -> DataFrame:
    """Per load day of a replayed fact: rows loaded, rows for events of earlier
    days (late data or late first reviews), and the largest lag in days."""
    lag = F.datediff(F.col("load_day"), F.to_date("timestamp"))
    return (loads.groupBy("load_day")
            .agg(F.count(F.lit(1)).alias("loaded_rows"), F.count_if(lag > 0).alias("late_rows"),
                 F.max(lag).alias("max_lag_days")))
