"""The popularity fact on a hand-worked case, and against the result SQL."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from shoplake import schemas
from shoplake.operators import facts
from shoplake.plans import fact_load
from shoplake.plans import facts as jobs
from shoplake.sources import storage

T1 = dt.datetime(2024, 1, 10, 8, 0, 0)
T2 = dt.datetime(2024, 1, 11, 9, 30, 0)


@pytest.fixture(scope="module")
def shop(spark):
    # A made-up shop for the test: two customers, four products, a few reviews and events.
    customers = spark.createDataFrame(
        [(1, "RO"), (2, "DE")], "customer_id long, country string")
    products = spark.createDataFrame(
        [(10, "Lamp", "Home"), (20, "Pen", "Office"), (30, "Mug", "Home"), (50, "Cap", "Wear")],
        "product_id long, product_name string, category string")
    reviews = spark.createDataFrame(
        [(10, 5), (10, 4), (10, 4), (10, None), (20, None), (40, 3), (50, 1), (50, 2)],
        "product_id long, rating long")
    orders = spark.createDataFrame(
        [(1, 10, "delivered", T1), (1, 10, "shipped", T1), (2, 50, "cancelled", T2 + dt.timedelta(days=9))],
        "customer_id long, product_id long, status string, order_date timestamp")
    events = spark.createDataFrame([
        (1, 1, 10, "click", T1), (2, 1, 10, "click", T1), (3, 1, 10, "purchase", T1),
        (4, 1, 10, "view", T2), (5, 2, 10, "View", T2), (6, 2, 10, None, T2), (7, 2, 10, "click", None),
        (8, 2, 20, "click", T1), (9, 2, 30, "click", T1), (10, 2, 40, "click", T1),
        (11, 9, 10, "click", T1), (12, None, 10, "click", T1), (13, 2, 50, "add_to_cart", T1),
    ], "behavior_id long, customer_id long, product_id long, event_type string, event_timestamp timestamp")
    return events, reviews, products, orders, customers


def test_hand_worked_case(shop):
    rows = {(r.product_id, r.customer_id, r.interaction_type): r
            for r in facts.product_popularity(*shop).collect()}
    assert len(rows) == 7
    assert rows[(10, 1, "click")].was_ordered == "yes" and rows[(10, 1, "click")].rating == 4.33
    assert rows[(10, 1, "purchase")].customer_country == "RO"
    assert rows[(10, 2, "View")].was_ordered == "no" and rows[(10, 2, "View")].customer_country == "DE"
    assert rows[(20, 2, "click")].rating is None
    assert rows[(10, 9, "click")].customer_country is None
    assert rows[(10, None, "click")].was_ordered == "no"
    assert rows[(50, 2, "add_to_cart")].was_ordered == "yes" and rows[(50, 2, "add_to_cart")].rating == 1.5
    assert (30, 2, "click") not in rows and (40, 2, "click") not in rows


def test_late_review_back_fills(spark, shop):
    events, reviews, products, orders, customers = shop
    more = reviews.unionByName(spark.createDataFrame([(30, 2)], "product_id long, rating long"))
    rows = {(r.product_id, r.customer_id): r
            for r in facts.product_popularity(events, more, products, orders, customers).collect()}
    assert rows[(30, 2)].rating == 2.0 and rows[(30, 2)].was_ordered == "no"


def test_rounding_half_away_from_zero(spark):
    reviews = spark.createDataFrame(
        [(1, 1)] * 39 + [(1, 2)] + [(2, -1)] * 39 + [(2, -2)] + [(3, 4), (3, None)] + [(4, None)],
        "product_id long, rating long")
    ratings = {r.product_id: r.rating for r in facts.product_ratings(reviews).collect()}
    assert ratings[1] == 1.03  # 41/40 = 1.025
    assert ratings[2] == -1.03  # -41/40, away from zero
    assert ratings[3] == 4.0
    assert ratings[4] is None


def test_result_is_distinct_and_typed(spark, data_root):
    df = jobs.product_popularity_job(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schemas.FACT]
    assert df.count() == df.distinct().count()


def test_equals_join_then_group_form(spark, data_root):
    """Aggregating before the joins gives the rows of joining every review and
    order row with every event and grouping afterwards."""
    t = jobs.shop_tables(spark, data_dir("sf0.01"))
    wide = (facts.engaged_events(t.events)
            .join(t.reviews.select("product_id", "rating"), "product_id")
            .join(t.products.select("product_id", "product_name", "category"), "product_id")
            .join(t.orders.select("customer_id", "product_id", F.lit(1).alias("order_seen")),
                  ["customer_id", "product_id"], "left")
            .join(t.customers.select("customer_id", "country"), "customer_id", "left"))
    grouped = (wide.groupBy("product_id", "customer_id", "product_name", "category", "event_type",
                            "order_seen", "country", "event_timestamp")
               .agg(F.round(F.avg("rating"), 2).alias("rating"))
               .select("product_id", "customer_id", "product_name",
                       F.col("category").alias("product_category"),
                       F.col("event_type").alias("interaction_type"),
                       F.when(F.col("order_seen").isNull(), "no").otherwise("yes").alias("was_ordered"),
                       "rating", F.col("country").alias("customer_country"),
                       F.col("event_timestamp").alias("timestamp")))
    got = jobs.product_popularity_job(spark, data_dir("sf0.01"))
    assert got.exceptAll(grouped).isEmpty() and grouped.exceptAll(got).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [
    "product_popularity", "engaged_events", "product_ratings", "ordered_pairs", "event_dimensions",
    "dropped_fact_events", "fact_delta", "incremental_popularity_load", "null_safe_incremental_load",
    "append_fact_rows", "fact_rebuild_drift", "fact_row_reconciliation", "popularity_by_product",
    "row_count", "duplicate_rows", "null_count", "null_profile", "rating_range", "orphan_customers",
    "future_timestamps", "orphan_report", "fact_quality_gate", "orphan_products", "duplicate_keys",
    "audited_fact_load", "run_sql_load"])
def test_matches_result_sql(spark, data_root, scale, name):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, f"{name}_job")(spark, folder), getattr(jobs, f"{name.upper()}_SQL"), folder)


def test_rounding_matches_exact_half_away_from_zero_for_all_small_means(spark):
    """Every mean of up to 400 integer ratings between -1 and 10 rounds as the
    exact rational would, half away from zero."""
    sums = 4401  # candidate sums -400..4000 for each count
    pairs = (spark.range(400 * sums)
             .select((F.floor(F.col("id") / sums) + 1).alias("n"), (F.col("id") % sums - 400).alias("s"))
             .where((F.col("s") >= -F.col("n")) & (F.col("s") <= 10 * F.col("n"))))
    got = pairs.select("n", "s", F.round(F.col("s").cast("double") / F.col("n"), 2).alias("r"))
    exact = (F.signum("s") * F.floor((200 * F.abs("s") + F.col("n")) / (2 * F.col("n")))) / 100
    assert got.where(F.col("r") != exact).count() == 0


def test_drift_counts_rows_once_and_nulls_as_equal(spark):
    row = lambda customer, rating=4.0, country="RO": (10, customer, "Lamp", None, "click", "no", rating, country, T1)
    stored = spark.createDataFrame([row(1), row(1), row(None), row(2, 3.0), row(2, 3.0), row(3, None)], schemas.FACT)
    rebuilt = spark.createDataFrame([row(1), row(None), row(None), row(2), row(3), row(4, None, None)], schemas.FACT)
    want = [("stale", *row(2, 3.0)), ("stale", *row(3, None)), ("missing", *row(2)), ("missing", *row(3)), ("missing", *row(4, None, None))]
    assert sorted(map(tuple, jobs.fact_drift(stored, rebuilt).collect()), key=repr) == sorted(want, key=repr)
    assert jobs.fact_drift(stored, rebuilt.limit(0)).count() == 4
    assert jobs.fact_drift(stored.limit(0), rebuilt.limit(0)).isEmpty()


def test_audited_load_quarantines_and_takes_again(spark, tmp_path):
    row = lambda product, customer, rating=4.0, time=T1: (product, customer, "Lamp", "Home", "click", "no", rating, "RO", time)
    products = spark.createDataFrame([(10,)], "product_id long")
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    candidates = spark.createDataFrame(
        [row(10, 1), row(10, 2, time=T2), row(10, None), row(10, 2, 7.0), row(99, 1), row(10, 1, time=dt.datetime(2030, 1, 1))],
        schemas.FACT)
    fact, quarantine = f"{tmp_path}/fact", f"{tmp_path}/quarantine"
    fact_load.create_fact_table(spark, fact)
    checks = []
    for run in range(2):
        taken = fact_load.load_audited(spark, fact, quarantine, candidates, products, customers, f"{tmp_path}/{run}", "2025-01-01")
        checks.append(sorted(r.failed_check or "" for r in taken.collect()))
        assert fact_load.read_fact(spark, fact).count() == 2
        assert storage.read_replaced(spark, quarantine).count() == 4
    failed = ["future_timestamps", "null_values", "orphan_ids", "rating_range"]
    assert checks == [["", "", *failed], failed]


def test_query_load_needs_its_table_and_a_valid_query(spark, tmp_path):
    good = "SELECT 1L AS n"
    with pytest.raises(storage.TableMissingError):
        fact_load.append_query(spark, f"{tmp_path}/absent", good)
    assert not storage.exists(spark, f"{tmp_path}/absent")
    storage.create_table(spark, f"{tmp_path}/t", spark.sql(good).schema)
    fact_load.append_query(spark, f"{tmp_path}/t", good)
    with pytest.raises(AnalysisException):
        fact_load.append_query(spark, f"{tmp_path}/t", "SELECT n FROM no_such_table")
    assert storage.read_appended(spark, f"{tmp_path}/t").collect() == [(1,)]
