"""Visits: a customer's events without a longer pause between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup

GAP = dt.timedelta(minutes=30)


def customer_visits(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per visit: its times, events, products, cart additions and purchases.

    An event belongs to its customer's visit if it comes at most ``gap`` after the event
    before. Repeated rows count once; rows without a customer or time don't count.

    Rows are placed by a customer's day once: repeats are dropped and visits opened there.
    Days are linked through one row each, so no task has to order the whole history of a
    shared account. Only days with an event at most ``gap`` from midnight can be linked.
    """
    day = ["customer_id", "_day"]
    time, length = F.col("event_timestamp"), F.lit(gap)
    rows = (events.select("behavior_id", "customer_id", "product_id", "event_type", "event_timestamp")
            .where("customer_id IS NOT NULL AND event_timestamp IS NOT NULL")
            .withColumn("_day", F.to_date(time)).repartition(*day))
    # Sorted like the day's events below, so that one sort serves both.
    copies = Window.partitionBy(*day, "event_timestamp", "behavior_id", "product_id", "event_type").orderBy("behavior_id")
    in_day = Window.partitionBy(*day).orderBy("event_timestamp")
    days = Window.partitionBy("customer_id").orderBy("_day")

    before = F.lag(time).over(in_day)
    opened = (rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
              .withColumn("_opened", F.when(before.isNull() | (time > before + length), time))
              .withColumn("_start", F.max("_opened").over(in_day)))

    # The last event of a day knows the day's first time and its last visit.
    ends = (opened.withColumn("_first", F.min(time).over(in_day)).withColumn("_next", F.lead(time).over(in_day))
            .where(F.col("_next").isNull())
            .where((F.to_date(F.col("_first") - length) != F.col("_day")) | (F.to_date(time + length) != F.col("_day"))))
    # A visit that began on an earlier day.
    running = (ends.withColumn("_goes_on", F.coalesce(F.col("_first") <= F.lag(time).over(days) + length, F.lit(False)))
               .withColumn("_began", F.when(~F.col("_goes_on") | (F.col("_start") > F.col("_first")), F.col("_start")))
               .withColumn("_running", F.last("_began", ignorenulls=True).over(
                   days.rowsBetween(Window.unboundedPreceding, -1)))
               .where("_goes_on").select(*day, "_first", "_running"))
    start = F.when(F.col("_start") == F.col("_first"), F.col("_running")).otherwise(F.col("_start"))
    return (lookup(opened, running, day, buckets=0)
            .groupBy("customer_id", start.alias("visit_start"))
            .agg(F.max("event_timestamp").alias("visit_end"), F.count(F.lit(1)).alias("events"),
                 F.count_distinct("product_id").alias("products"),
                 F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases")))
