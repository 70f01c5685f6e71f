"""Purchase propensity: which (customer, product) pairs are likely to be ordered next.

Features are computed for every pair with any behaviour event or order
before a cutoff instant; pairs never seen together are not candidates, so no
customer-by-product cross product is ever formed. The label of a pair is
whether it has an order in the horizon after the cutoff. A logistic
regression (Spark ML, trained with distributed tree aggregation) learns
from one cutoff and scores pairs at a later one.

Pair features: counts of views, clicks, cart additions, purchases and other
events, days since the pair's last event, and prior orders of the pair.
Customer features: events and orders overall. Product features: mean
rating, reviews, orders overall. Counts enter as ``log1p``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.facts import mean_rating
from shoplake.session import work_dir

PAIR = ["customer_id", "product_id"]
FEATURES = ["views", "clicks", "carts", "purchases", "other_events", "days_since_event",
            "pair_orders", "customer_events", "customer_orders", "product_rating",
            "product_reviews", "product_orders"]


def _before(df: DataFrame, column: str, cutoff) -> DataFrame:
    return df.where(F.col(column) < F.lit(cutoff).cast("timestamp"))


def _activity(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Events and orders of known customers and products: ``kind`` is the event's feature, or ``order``."""
    t = F.col("event_type")
    kind = (F.when(t == "view", "views").when(t == "click", "clicks").when(t == "add_to_cart", "carts")
            .when(t == "purchase", "purchases").otherwise("other_events"))
    rows = (events.select(*PAIR, kind.alias("kind"), F.col("event_timestamp").alias("at"))
            .unionByName(orders.select(*PAIR, F.lit("order").alias("kind"), F.col("order_date").alias("at"))))
    return rows.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())


def pair_features(events: DataFrame, orders: DataFrame, reviews: DataFrame, cutoff, label_end=None) -> DataFrame:
    """One row per (customer, product) pair active before ``cutoff``, with features.

    With ``label_end``, also ``label``: 1.0 when the pair has an order in [cutoff, label_end).

    Events and orders are shuffled once, by customer. That serves the pairs as well
    as the customers' totals; only the product features take another shuffle.
    """
    cut = F.lit(cutoff).cast("timestamp")
    past = F.col("at") < cut
    activity = _activity(_before(events, "event_timestamp", cutoff),
                         _before(orders, "order_date", cutoff if label_end is None else label_end))
    is_order = F.col("kind") == "order"
    counts = ["views", "clicks", "carts", "purchases", "other_events"]
    pairs = activity.repartition("customer_id").groupBy(*PAIR).agg(
        *[F.count_if(F.col("kind") == c).alias(c) for c in counts],
        ((F.unix_timestamp(cut) - F.unix_timestamp(F.max(F.when(~is_order, F.col("at"))))) / 86400.0).alias("days_since_event"),
        F.count_if(is_order & past).alias("pair_orders"),
        F.max(F.when(is_order & ~past, 1.0).otherwise(0.0)).alias("label"))
    of_customer = Window.partitionBy("customer_id")
    pairs = (pairs.where(F.col("days_since_event").isNotNull() | (F.col("pair_orders") > 0))
             .withColumns({"customer_events": F.sum(sum((F.col(c) for c in counts[1:]), F.col(counts[0]))).over(of_customer),
                           "customer_orders": F.sum("pair_orders").over(of_customer)}))

    r = _before(reviews, "review_timestamp", cutoff).where(F.col("product_id").isNotNull())
    o = _before(orders, "order_date", cutoff).where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    products = (r.groupBy("product_id").agg(mean_rating(F.col("rating")).alias("product_rating"),
                                            F.count(F.lit(1)).alias("product_reviews"))
                .join(o.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders")),
                      "product_id", "full"))
    return (pairs.join(products, "product_id", "left")
            .fillna(0, subset=["product_reviews", "product_orders"])
            .fillna({"days_since_event": 3650.0, "product_rating": 0.0})
            .select(*PAIR, *FEATURES, *["label"] * (label_end is not None)))


def _logged(df: DataFrame) -> DataFrame:
    counts = [c for c in FEATURES if c not in ("days_since_event", "product_rating")]
    return df.select(*[F.log1p(F.col(c).cast("double")).alias(c) if c in counts
                       else F.col(c).cast("double").alias(c) for c in df.columns if c in FEATURES],
                     *[c for c in df.columns if c not in FEATURES])


def train(labelled: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Fit the feature scaling and logistic regression on labelled pairs.

    The pairs are stored first, as scaling and regression both read them.
    The model is stored and read back, which leaves out its training summary:
    that holds the session, and a session that ever observed a metric cannot be
    sent to the tasks that score.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ])
    spark = labelled.sparkSession
    path = work_dir(spark, "propensity-model")
    labelled.select(*FEATURES, "label").write.parquet(f"{path}/pairs")
    pipeline.fit(_logged(spark.read.parquet(f"{path}/pairs"))).save(f"{path}/model")
    return PipelineModel.load(f"{path}/model")


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(customer_id, product_id, propensity) for every candidate pair."""
    scored = model.transform(_logged(features))
    return scored.select(*PAIR, vector_to_array("probability")[1].alias("propensity"))


def area_under_roc(model: PipelineModel, labelled: DataFrame) -> float:
    """Area under the ROC curve of the model on labelled pairs."""
    scored = model.transform(_logged(labelled))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)
