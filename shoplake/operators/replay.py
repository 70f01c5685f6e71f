"""Replaying the daily incremental fact load over a span of days in one job.

A daily run on day D sees the events and reviews stamped before D + 1 day
(undated reviews from the first day on) and all orders, products and
customers, and appends the popularity rows whose (product, customer, time)
key is not yet in the table. Replaying that run for every day of a span is
one Spark job here, not one job per day, because each row's fate follows
from two dates:

- an event grain row becomes visible on ``V``, the later of the first day
  and its own date;
- its product can first be rated on ``R``, the first day a review of it is
  visible.

It is first loadable on ``F = max(V, R)``. All event types at one
(product, customer, time) share ``V`` and ``R``, so they load together on
``F`` with the product's rating as of ``F``, and never again. A row with a
null customer never matches the key test, so it is appended again on every
day from ``F`` to the last day, each time with that day's rating.

The rating as of a day is a running sum and count of ratings by review day
per product, looked up as of the needed days: one window per product over
at most two rows per day of the span, whatever the product's event volume.
Each output row carries ``load_day``, the run that appended it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.facts import GRAIN, engaged_events
from shoplake.operators.joins import lookup
from shoplake.schemas import FACT_COLUMNS


def replay_daily_loads(events: DataFrame, reviews: DataFrame, products: DataFrame,
                       orders: DataFrame, customers: DataFrame,
                       first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The fact rows appended by daily runs from ``first_day`` to ``last_day``.

    Columns: the nine fact columns and ``load_day`` (DATE).
    """
    d0, dl = F.lit(first_day), F.lit(last_day)

    def visible_from(ts):
        return F.greatest(F.to_date(ts), d0)

    review_days = (reviews.where(F.col("product_id").isNotNull())
                   .withColumn("day", F.when(F.col("review_timestamp").isNull(), d0)
                               .otherwise(visible_from(F.col("review_timestamp"))))
                   .where(F.col("day") <= dl)
                   .groupBy("product_id", "day")
                   .agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n")))
    rated_from = review_days.groupBy("product_id").agg(F.min("day").alias("_r"))

    grain = (engaged_events(events).where(F.col("product_id").isNotNull())
             .select(*GRAIN).distinct()
             .withColumn("_v", visible_from(F.col("event_timestamp")))
             .where(F.col("_v") <= dl)
             .join(rated_from, "product_id")
             .withColumn("_f", F.greatest("_v", "_r"))
             .drop("_v", "_r"))

    # Attach product, order and country attributes once per grain row, before
    # the rows of null customers are repeated for every later day.
    product_attrs = (products.select("product_id", "product_name",
                                     F.col("category").alias("product_category")).distinct())
    pairs = (orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", "product_id").distinct().withColumn("_ordered", F.lit(True)))
    countries = customers.select("customer_id", F.col("country").alias("customer_country")).distinct()
    enriched = lookup(lookup(grain.join(product_attrs, "product_id"), pairs, ["customer_id", "product_id"]),
                      countries, ["customer_id"])

    # One row per load: the first loadable day for a known customer, every day
    # from it on for a null customer.
    anonymous = F.col("customer_id").isNull()
    days = F.when(anonymous, F.sequence(F.col("_f"), dl)).otherwise(F.array(F.col("_f")))
    loads = enriched.withColumn("load_day", F.explode(days)).drop("_f")

    # Days whose rating each product needs, from one bounded aggregate per
    # product: its known rows' first days, and every day from the first day of
    # its null-customer rows on (at most one row per day of the span).
    needed = (grain.groupBy("product_id")
              .agg(F.collect_set(F.when(~anonymous, F.col("_f"))).alias("_known"),
                   F.min(F.when(anonymous, F.col("_f"))).alias("_from"))
              .select("product_id", F.explode(F.array_union(
                  "_known", F.coalesce(F.sequence(F.col("_from"), dl), F.array().cast("array<date>"))))
                  .alias("day")))
    timeline = (review_days.withColumn("_kind", F.lit(0))
                .unionByName(needed.withColumn("_kind", F.lit(1)), allowMissingColumns=True))
    upto = (Window.partitionBy("product_id").orderBy("day", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ratings = (timeline
               .withColumn("_cum_sum", F.sum("_sum").over(upto))
               .withColumn("_cum_n", F.sum("_n").over(upto))
               .where(F.col("_kind") == 1)
               .select("product_id", F.col("day").alias("load_day"),
                       F.when(F.col("_cum_n") > 0,
                              F.round(F.col("_cum_sum").cast("double") / F.col("_cum_n"), 2))
                       .alias("rating")))

    return (loads
            .join(ratings, ["product_id", "load_day"])
            .select("product_id", "customer_id", "product_name", "product_category",
                    F.col("event_type").alias("interaction_type"),
                    F.when(F.col("_ordered"), F.lit("yes")).otherwise(F.lit("no")).alias("was_ordered"),
                    "rating", "customer_country", F.col("event_timestamp").alias("timestamp"),
                    "load_day")
            .select(*FACT_COLUMNS, "load_day"))
