"""Source checks, analytics and approximate reports."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from shoplake.operators import analytics, cleaning, profiles
from shoplake.operators.quality import QualityGateError
from shoplake.plans import reports
from shoplake.operators import propensity
from shoplake.plans.models import propensity_holdout_auc
from shoplake.schemas import BEHAVIOUR, CUSTOMERS, ORDERS, PRODUCTS, REVIEWS

EXACT = ["has_duplicate_key", "staged_table_profile", "source_key_duplicates", "source_null_profile",
         "source_orphan_report", "source_future_timestamps", "source_quality_gate", "review_rating_domain",
         "allowed_text_rows", "duplicate_event_deliveries", "event_type_domain", "order_amount_range",
         "same_instant_event_types", "product_interaction_funnel", "top_products_by_engagement",
         "category_daily_engagement", "country_engagement", "ordered_vs_unordered_rating",
         "monthly_category_revenue", "customer_order_summary", "verified_rating_gap", "review_coverage", "hot_key_report"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_result_sql(spark, data_root, scale, name):
    folder = data_dir(scale)
    assert_same_rows(getattr(reports, f"{name}_job")(spark, folder),
                     getattr(reports, f"{name.upper()}_SQL"), folder)


def test_allowed_text(spark):
    # Made-up names covering each allowed and rejected character class.
    rows = [(1, "Ann", "O'Neil"), (2, "José", "Lee"), (3, "Bo-Ra", "Kim, Jr."), (4, None, ""),
            (5, "a@b", "x"), (6, "Tab\there", "ok?!;:")]
    df = spark.createDataFrame(rows, "id long, first string, last string")
    assert sorted(r.id for r in cleaning.filter_allowed_text(df, ["first", "last"]).collect()) == [3, 4, 6]


def _exact_distinct(spark, folder):
    events = reports.shop_tables(spark, folder).events
    return {r.product_id: r.n for r in events.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect()}


def test_approx_distinct_within_bound(spark, data_root):
    folder = data_dir("sf0.1")
    exact = _exact_distinct(spark, folder)
    est = {r.product_id: r.customers_estimate
           for r in reports.approx_distinct_customers_per_product_job(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.1 * exact[p] for p in exact)


def test_approx_quantiles_within_rank_bound(spark, data_root):
    folder = data_dir("sf0.1")
    reviews = reports.shop_tables(spark, folder).reviews.where(
        F.col("product_id").isNotNull() & F.col("rating").isNotNull())
    values = {}
    for r in reviews.select("product_id", "rating").collect():
        values.setdefault(r.product_id, []).append(r.rating)
    for row in reports.approx_rating_quantiles_job(spark, folder).collect():
        ratings = sorted(values[row.product_id])
        n = len(ratings)
        for q, v in [(0.5, row.p50), (0.9, row.p90)]:
            ranks = [i + 1 for i, x in enumerate(ratings) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_approx_top_products(spark, data_root):
    folder = data_dir("sf0.1")
    events = reports.shop_tables(spark, folder).events.where(F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in events.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = {r.product_id: r.events_estimate for r in reports.approx_top_products_job(spark, folder).collect()}
    assert len(got) <= 10 and all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
    tenth = sorted(exact.values(), reverse=True)[9]
    assert all(p in got for p, c in exact.items() if c > tenth + 0.002 * n)


def test_approx_key_check(spark, data_root):
    folder = data_dir("sf0.1")
    tables = reports._tables(spark, folder)
    for row in reports.approx_duplicate_key_check_job(spark, folder).collect():
        df = tables[row.table_name]
        exact = df.select(df.columns[0]).where(F.col(df.columns[0]).isNotNull()).distinct().count()
        assert row.rows == df.count() and abs(row.keys_estimate - exact) <= 0.05 * exact


def test_top_products_ties_break_by_id(spark):
    fact = spark.createDataFrame([(3,), (3,), (1,), (1,), (2,)], "product_id long")
    got = [(r.rank, r.product_id, r.fact_rows) for r in analytics.top_products(fact, 2).collect()]
    assert got == [(1, 1, 2), (2, 3, 2)]


def test_propensity_beats_chance_on_held_out_half_year(spark, data_root):
    # Scoring must also work in a session that has observed metrics before.
    spark.range(1).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    result = propensity_holdout_auc(spark, data_dir("sf0.01"))
    assert result["pairs"] > 0 and result["auc"] > 0.7


def test_source_gate_stores_its_report_before_it_fails(spark, tmp_path):
    def tables(customers):
        made = {"shop_customers": (customers, CUSTOMERS), "shop_products": ([], PRODUCTS), "shop_orders": ([], ORDERS),
                "customer_behaviour": ([], BEHAVIOUR), "product_reviews": ([], REVIEWS)}
        return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in made.items()}

    empty = [None] * (len(CUSTOMERS) - 1)
    assert all(r["passed"] for r in reports.run_source_gate(tables([(1, *empty)]), f"{tmp_path}/good"))
    with pytest.raises(QualityGateError, match="shop_customers.null_key"):
        reports.run_source_gate(tables([(1, *empty), (None, *empty)]), f"{tmp_path}/bad")
    stored = spark.read.parquet(f"{tmp_path}/bad")
    assert stored.where("NOT passed").select("table_name", "check_name", "violations").collect() == [
        ("shop_customers", "null_key", 1)]
    assert stored.count() == spark.read.parquet(f"{tmp_path}/good").count()


def test_hot_keys_rank_ties_and_nulls(spark):
    orders = spark.createDataFrame([(7, 1), (7, 2), (5, 2), (None, None), (5, None), (None, 3)],
                                   "customer_id long, product_id long")
    got = profiles.hot_keys({"orders": orders, "none": orders.limit(0)}, k=2).orderBy("key_column", "position").collect()
    assert [tuple(r) for r in got] == [
        ("orders", "customer_id", 1, None, 2, 2 / 6), ("orders", "customer_id", 2, 5, 2, 2 / 6),
        ("orders", "product_id", 1, None, 2, 2 / 6), ("orders", "product_id", 2, 2, 2, 2 / 6)]


def test_repeat_purchase_rate_by_hand(spark):
    time = lambda month, day: dt.datetime(2024, month, day)
    # Customer 1 orders product 1 again, customer 2 orders it once and product 2 later.
    orders = spark.createDataFrame(
        [(1, 1, 1, time(1, 5)), (2, 1, 1, time(3, 1)), (3, 2, 1, time(1, 9)), (4, 2, 2, time(2, 1)), (5, None, 2, time(2, 2))],
        "order_id long, customer_id long, product_id long, order_date timestamp")
    products = spark.createDataFrame([(1, "toys"), (2, "toys")], "product_id long, category string")
    got = analytics.repeat_purchase_rate(orders, products).orderBy("month").collect()
    assert [tuple(r) for r in got] == [("toys", dt.date(2024, 1, 1), 2, 1, 0.5), ("toys", dt.date(2024, 2, 1), 1, 0, 0.0)]


def test_propensity_features_shuffle_the_activity_once(spark):
    # Made-up events, orders and reviews of two customers.
    time = lambda df: df.withColumn(df.columns[-1], F.to_timestamp(df.columns[-1]))
    events = time(spark.createDataFrame([(1, 10, "view", "2024-01-01"), (1, 10, "click", "2024-01-03"), (1, 20, None, "2024-01-02"),
                                         (2, 10, "view", "2024-02-02"), (None, 10, "view", "2024-01-01")],
                                        "customer_id long, product_id long, event_type string, event_timestamp string"))
    orders = time(spark.createDataFrame([(1, 20, "2024-01-04"), (1, 10, "2024-01-07"), (2, 20, "2024-01-08"), (2, 30, "2024-01-01")],
                                        "customer_id long, product_id long, order_date string"))
    reviews = time(spark.createDataFrame([(10, 4, "2024-01-02"), (10, 1, "2024-01-09")], "product_id long, rating int, review_timestamp string"))
    got = propensity.pair_features(events, orders, reviews, "2024-01-05", "2024-01-08")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(customer_id" in line for line in plan.splitlines()) == 1
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 10, 1, 1, 0, 0, 0, 2.0, 0, 3, 1, 4.0, 1, 0, 1.0),
        (1, 20, 0, 0, 0, 0, 1, 3.0, 1, 3, 1, 0.0, 0, 1, 0.0),
        (2, 30, 0, 0, 0, 0, 0, 3650.0, 1, 0, 1, 0.0, 0, 1, 0.0)]
