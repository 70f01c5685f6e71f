"""References that follow key repair, orphans of a replaced table, and customer visits."""

import datetime as dt
import random
from collections import defaultdict

from compare import assert_same_rows, data_dir
from shoplake.operators.references import relink, replacement_orphans
from shoplake.operators.visits import customer_visits
from shoplake.plans.recommendations import CUSTOMER_VISITS_SQL, customer_visits_job
from shoplake.plans.relink import RELINK_REFERENCES_SQL, relink_references_job
from shoplake.sources.tables import landed_lines


def day(n):
    return dt.datetime(2024, 1, n)


def test_a_reference_means_what_it_named_on_arrival(spark):
    # Key 7 names one row from day 1, another from day 3 (twice in one delivery: the later line counts).
    named = spark.createDataFrame(
        [(7, 1, day(1), 2, 1), (7, 5, day(3), 2, 8), (7, 6, day(3), 3, 9), (8, 4, day(2), 2, 5), (None, 9, day(1), 3, 2)],
        "key_before long, key_after long, landed_at timestamp, line_no int, line_id long")
    rows = [(1, 7, day(1)), (2, 7, day(2)), (3, 7, day(3)), (4, 7, day(9)), (5, 8, day(1)), (6, 8, day(2)), (7, None, day(9)), (8, 99, day(9)),
            (8, 99, day(9))]
    got = relink(spark.createDataFrame(rows, "line_id long, customer_id long, landed_at timestamp"), named, "customer_id", "now")
    assert sorted((r.line_id, r.now) for r in got.where("now IS NOT NULL").collect()) == [(1, 1), (2, 1), (3, 6), (4, 6), (6, 4)]
    assert got.count() == len(rows)


def test_replacement_orphans(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "product_id long")
    got = replacement_orphans(ids(1, 2, 2, 3, None), ids(3, 2, 4), "product_id", {"a": ids(1, 1, 2, 9, None), "b": ids(3, 4), "c": ids(1)})
    assert sorted(map(tuple, got.collect())) == [("a", 1, 2), ("c", 1, 1)]


def test_visits_cross_midnight_and_count_repeats_once(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 1, 2, None]), rnd.choice([1, 2, None]), rnd.choice(["view", "purchase", "add_to_cart", "Purchase", None]),
             rnd.choice([None] + [day(1) + dt.timedelta(minutes=10 * rnd.randrange(900))] * 20)) for i in range(600)]
    rows += [(1000 + i, 3, i, "view", day(2) + dt.timedelta(minutes=30 * i)) for i in range(150)]  # One visit over four days.
    events = spark.createDataFrame(rows + rows[:50], "behavior_id long, customer_id long, product_id long, event_type string, event_timestamp timestamp")
    by_customer = defaultdict(list)
    for r in rows:
        if r[1] is not None and r[4] is not None:
            by_customer[r[1]].append(r)
    want = []
    for customer, own in by_customer.items():
        visits = []
        for r in sorted(own, key=lambda r: r[4]):
            if not visits or r[4] - visits[-1][-1][4] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(r)
        want += [(customer, v[0][4], v[-1][4], len(v), len({r[2] for r in v} - {None}), sum(r[3] == "add_to_cart" for r in v),
                  sum(r[3] == "purchase" for r in v)) for v in visits]
    assert sorted(map(tuple, customer_visits(events).collect())) == sorted(want)


def test_visits_with_a_pause_of_days_reused_ids_and_null_columns(spark):
    at = lambda d, h: day(d) + dt.timedelta(hours=h)
    rows = [(1, 7, 1, "view", at(1, 12)), (1, 7, 2, "view", at(1, 12)), (1, 7, 2, None, at(1, 12)), (1, 7, 2, None, at(1, 12)),
            (2, 7, None, "add_to_cart", at(3, 12)), (3, 7, 1, "purchase", at(5, 13)), (4, 7, 1, "purchase", at(7, 1)), (5, 8, 1, "view", at(3, 0))]
    events = spark.createDataFrame(rows, "behavior_id long, customer_id long, product_id long, event_type string, event_timestamp timestamp")
    want = [(7, at(1, 12), at(3, 12), 4, 2, 1, 0), (7, at(5, 13), at(7, 1), 2, 1, 0, 2), (8, at(3, 0), at(3, 0), 1, 1, 0, 0)]
    assert sorted(map(tuple, customer_visits(events, dt.timedelta(days=2)).collect())) == want
    assert customer_visits(events.limit(0)).isEmpty()


def test_visits_job(spark):
    folder = data_dir("sf0.001")
    assert assert_same_rows(customer_visits_job(spark, folder), CUSTOMER_VISITS_SQL, folder) > 0
