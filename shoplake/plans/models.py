"""Model jobs: purchase propensity of (customer, product) pairs.

The model learns from the half-year before ``LABEL_START`` (features before
it, labels from orders in the following half-year) and scores every pair
active before ``SCORE_AT`` for the period after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import propensity
from shoplake.plans.facts import HISTORY_CLOSE
from shoplake.sources.tables import shop_tables

LABEL_START = "2024-07-01 00:00:00"
SCORE_AT = HISTORY_CLOSE


def purchase_propensity_model_job(spark: SparkSession, root: str, label_start: str = LABEL_START,
                                  label_end: str = HISTORY_CLOSE, score_at: str = SCORE_AT) -> DataFrame:
    """(customer_id, product_id, propensity) for pairs active before ``score_at``."""
    t = shop_tables(spark, root)
    model = propensity.train(propensity.pair_features(t.events, t.orders, t.reviews, label_start, label_end))
    return propensity.score(model, propensity.pair_features(t.events, t.orders, t.reviews, score_at))


def propensity_holdout_auc(spark: SparkSession, root: str, train_at: str = "2024-01-01 00:00:00",
                           test_at: str = LABEL_START, test_end: str = HISTORY_CLOSE) -> dict:
    """Train on one half-year, evaluate on the next: area under the ROC curve on held-out pairs."""
    t = shop_tables(spark, root)

    def labelled(cutoff, end):
        return propensity.pair_features(t.events, t.orders, t.reviews, cutoff, end)

    model = propensity.train(labelled(train_at, test_at))
    held_out = labelled(test_at, test_end)
    return {"auc": propensity.area_under_roc(model, held_out), "pairs": held_out.count()}
