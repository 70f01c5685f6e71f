"""The product-popularity fact and its building blocks.

A fact row is an engaged behaviour event (not a view, with a type and a time)
enriched with the product's name and category, whether the customer ever
ordered the product, the product's mean review rating and the customer's
country. The grain is one row per distinct (product, customer, event type,
time) and per distinct product and customer attribute values.

The plan aggregates before it joins (eager aggregation): reviews are reduced
to one mean per product and orders to one row per (customer, product) pair
before they meet the events, and events are deduplicated on the four grain
columns first. Joining every event with every review and order row and
grouping afterwards gives the same rows, but multiplies the hot product's
events by its review count before any reduction. Because every joined side
is unique on its join key (or distinct on its attributes), the joined result
is already distinct and needs no final nine-column shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.schemas import FACT_COLUMNS

GRAIN = ["product_id", "customer_id", "event_type", "event_timestamp"]
FACT_KEY = ["product_id", "customer_id", "timestamp"]


def is_engaged(event_type: Column, event_timestamp: Column) -> Column:
    """Not exactly 'view' (case and spaces count), with a type and a time."""
    return event_type.isNotNull() & (event_type != "view") & event_timestamp.isNotNull()


def engaged_events(events: DataFrame) -> DataFrame:
    """Behaviour events that can feed the fact, all columns, repeats kept."""
    return events.where(is_engaged(F.col("event_type"), F.col("event_timestamp")))


def mean_rating(rating: Column) -> Column:
    """Mean of the non-null ratings, rounded half away from zero to two places."""
    return F.round(F.avg(rating), 2)


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: review rows, rated rows and the rounded mean rating.

    Every rating counts, in range or not; a product whose ratings are all
    null keeps a row with a null rating. Partial aggregation before the
    shuffle keeps a hot product to one row per map task.
    """
    return (reviews.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("rating").alias("rated_reviews"),
                 mean_rating(F.col("rating")).alias("rating")))


def ordered_pairs(orders: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs with at least one order of any status."""
    return (orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("customer_id", "product_id")
            .agg(F.count(F.lit(1)).alias("orders")))


def event_dimensions(events: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each engaged event with each product row of its product and each customer row.

    Events with a null or unknown product are dropped; an unknown or null
    customer keeps the event once with a null country. Repeated keys multiply.
    """
    with_product = engaged_events(events).join(
        products.select("product_id", "product_name", "category"), "product_id")
    return (lookup(with_product, customers.select("customer_id", "country"), ["customer_id"])
            .select("behavior_id", "customer_id", "product_id", "event_type", "event_timestamp",
                    "product_name", "category", "country"))


def popularity_grain(events: DataFrame) -> DataFrame:
    """Distinct (product, customer, event type, time) of engaged events with a product.

    Partial aggregation on every task collapses re-delivered copies before
    the shuffle.
    """
    return (engaged_events(events)
            .where(F.col("product_id").isNotNull())
            .select(*GRAIN).distinct())


def enrich_grain(grain: DataFrame, reviews: DataFrame, products: DataFrame,
                 orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows for the given grain rows, in the fact table's column order."""
    ratings = product_ratings(reviews).select("product_id", "rating")
    product_attrs = (products.select("product_id", "product_name",
                                     F.col("category").alias("product_category"))
                     .distinct())
    pairs = ordered_pairs(orders).select("customer_id", "product_id",
                                         F.lit(True).alias("_ordered"))
    countries = (customers.select("customer_id", F.col("country").alias("customer_country"))
                 .distinct())
    # One join of the events for all that a product adds.
    rated = ratings.join(product_attrs, "product_id").withColumn("_rated", F.lit(True))
    with_product = lookup(grain, rated, ["product_id"]).where("_rated").drop("_rated")
    with_customer = lookup(lookup(with_product, pairs, ["customer_id", "product_id"]),
                           countries, ["customer_id"])
    return (with_customer
            .select(
                "product_id", "customer_id", "product_name", "product_category",
                F.col("event_type").alias("interaction_type"),
                F.when(F.col("_ordered"), F.lit("yes")).otherwise(F.lit("no")).alias("was_ordered"),
                "rating", "customer_country",
                F.col("event_timestamp").alias("timestamp"))
            .select(*FACT_COLUMNS))


def product_popularity(events: DataFrame, reviews: DataFrame, products: DataFrame,
                       orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Product-popularity fact rows, distinct, in the fact table's column order."""
    return enrich_grain(popularity_grain(events), reviews, products, orders, customers)


def _key_condition(left: DataFrame, keys: DataFrame, time_column: str, null_safe: bool):
    pairs = [(left["product_id"], keys["product_id"]), (left["customer_id"], keys["customer_id"]),
             (left[time_column], keys["timestamp"])]
    return [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs]


def new_popularity_rows(events: DataFrame, reviews: DataFrame, products: DataFrame,
                        orders: DataFrame, customers: DataFrame, target: DataFrame,
                        null_safe: bool = False) -> DataFrame:
    """Popularity rows whose (product, customer, time) key is not in ``target``.

    The key consists of grain columns only, so keys already loaded are
    removed from the deduplicated grain before any dimension join: a daily
    load joins just its new rows with products, ratings, orders and
    customers, not the whole history.
    """
    keys = target.select(*FACT_KEY).distinct()
    grain = popularity_grain(events)
    if null_safe:
        fresh = grain.join(keys, _key_condition(grain, keys, "event_timestamp", True), "left_anti")
    else:
        fresh = lookup(grain, keys.withColumnRenamed("timestamp", "event_timestamp"),
                       ["product_id", "customer_id", "event_timestamp"], "left_anti")
    return enrich_grain(fresh, reviews, products, orders, customers)


def new_fact_rows(candidates: DataFrame, target: DataFrame, null_safe: bool = False) -> DataFrame:
    """Candidate fact rows whose (product, customer, time) key is not in ``target``.

    With plain equality a null customer never matches, so such rows are new
    on every run; ``null_safe=True`` lets two nulls match. The event type is
    not part of the key.
    """
    keys = target.select(*FACT_KEY).distinct()
    if null_safe:
        return candidates.join(keys, _key_condition(candidates, keys, "timestamp", True), "left_anti")
    return lookup(candidates, keys, FACT_KEY, "left_anti")


def events_missing_from_fact(events: DataFrame, target: DataFrame) -> DataFrame:
    """Engaged events whose (product, customer, time) has no row in ``target``."""
    keys = target.select(*FACT_KEY).distinct().withColumnRenamed("timestamp", "event_timestamp")
    return lookup(engaged_events(events), keys, ["product_id", "customer_id", "event_timestamp"], "left_anti")


def dropped_fact_events(events: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Engaged events that yield no fact row, with the first reason that applies."""
    engaged = engaged_events(events)
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    reviewed = (reviews.where(F.col("product_id").isNotNull()).select("product_id").distinct()
                .withColumn("_reviewed", F.lit(True)))
    reason = (F.when(F.col("product_id").isNull(), F.lit("null_product"))
              .when(F.col("_known").isNull(), F.lit("unknown_product"))
              .when(F.col("_reviewed").isNull(), F.lit("unreviewed_product")))
    return (lookup(lookup(engaged, known, ["product_id"]), reviewed, ["product_id"])
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("behavior_id", "customer_id", "product_id", "event_type", "event_timestamp",
                    "reason"))
