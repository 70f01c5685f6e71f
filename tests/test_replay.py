"""The one-job replay of daily fact loads equals running the load day by day."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from shoplake.operators.analytics import backfill_profile
from shoplake.operators.facts import product_popularity
from shoplake.operators.replay import replay_daily_loads
from shoplake.plans.fact_load import create_fact_table, load_new_facts, read_fact
from shoplake.session import work_dir
from shoplake.sources.tables import shop_tables


def test_replay_equals_daily_loads(spark, data_root):
    t = shop_tables(spark, data_dir("odd"))
    first, last = dt.date(2023, 3, 1), dt.date(2023, 3, 20)
    # Events stamped after the span must never load.
    events = t.events.where(F.col("event_timestamp") < F.lit("2023-03-25").cast("timestamp"))
    replayed = replay_daily_loads(events, t.reviews, t.products, t.orders, t.customers, first, last)

    path = f"{work_dir(spark, 'test-replay')}/fact"
    create_fact_table(spark, path)
    day, appended = first, []
    while day <= last:
        until = F.lit(str(day + dt.timedelta(days=1))).cast("timestamp")
        seen_events = events.where(F.col("event_timestamp") < until)
        seen_reviews = t.reviews.where(F.col("review_timestamp").isNull() | (F.col("review_timestamp") < until))
        rows = load_new_facts(spark, path, product_popularity(seen_events, seen_reviews, t.products,
                                                              t.orders, t.customers))
        appended.append(rows.withColumn("load_day", F.lit(day)))
        day += dt.timedelta(days=1)
    daily = read_fact(spark, path)
    assert daily.count() > 0
    closed = replayed.drop("load_day")
    assert closed.exceptAll(daily).isEmpty() and daily.exceptAll(closed).isEmpty()

    by_day = appended[0]
    for df in appended[1:]:
        by_day = by_day.unionByName(df)
    assert replayed.exceptAll(by_day).isEmpty() and by_day.exceptAll(replayed).isEmpty()
    expected = {r.load_day: tuple(r) for r in backfill_profile(by_day).collect()}
    got = {r.load_day: tuple(r) for r in backfill_profile(replayed).collect()}
    assert got == expected
