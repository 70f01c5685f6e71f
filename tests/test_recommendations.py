"""Recommendation jobs against their result SQL."""

import pytest

from compare import assert_same_rows, data_dir
from shoplake.plans import recommendations


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["products_bought_together", "abandoned_carts"])
def test_matches_result_sql(spark, name, scale):
    job, sql = getattr(recommendations, f"{name}_job"), getattr(recommendations, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0
