"""Plan shape: filters reach the scan, no Python in the hot path, no single-task windows."""

import io
import re
from contextlib import redirect_stdout

from compare import data_dir
from shoplake.plans import facts, ingest, recommendations, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_plan_prunes_columns_and_uses_no_python(spark, data_root):
    text = plan_text(facts.product_popularity_job(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "ReadSchema: struct<customer_id:bigint,product_id:bigint,event_type:string,event_timestamp:timestamp>" in text
    scan = text[text.index("customer_behaviour.parquet"):]
    pushed = scan[scan.index("PushedFilters"):scan.index("\n", scan.index("PushedFilters"))]
    for f in ["IsNotNull(event_type)", "IsNotNull(event_timestamp)", "Not(EqualTo(event_type,view))",
              "IsNotNull(product_id)"]:
        assert f in pushed


def test_cutoff_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan_text(facts.fact_delta_job(spark, data_dir("sf0.01")))
    assert "LessThan(event_timestamp,2024-07-01" in text


def test_drift_plans_the_rebuild_once(spark, data_root):
    text = plan_text(facts.fact_rebuild_drift_job(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Location: .*customer_behaviour\.parquet", text)) == 1


def test_visits_place_and_sort_events_by_day_once(spark, data_root):
    text = plan_text(recommendations.customer_visits_job(spark, data_dir("sf0.001")))
    steps = text[:text.index("\n\n\n")]
    assert steps.count("Exchange") <= 7, steps
    assert "_null_key_salt" not in text


def test_numbering_has_no_single_partition_window(spark, data_root):
    for df in [ingest.arrival_row_numbers_job(spark, data_dir("sf0.01")),
               ingest.repair_keys_job(spark, data_dir("sf0.01"))]:
        text = plan_text(df)
        assert "SinglePartition" not in text
        assert "PythonUDF" not in text


def test_reports_use_no_python(spark, data_root):
    for name in ["source_quality_gate", "product_interaction_funnel", "approx_rating_quantiles"]:
        text = plan_text(getattr(reports, f"{name}_job")(spark, data_dir("sf0.01")))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_lookups_read_only_the_columns_they_need(spark, data_root):
    plan = plan_text(reports.monthly_category_revenue_job(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<[^>]*>", plan)
    assert any("order_date" in x for x in schemas) and not any("status" in x for x in schemas)


def test_hot_product_is_split_in_the_fact_build(spark, data_root):
    session = spark.newSession()
    for key, value in {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1",
                       "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                       "adaptive.skewJoin.skewedPartitionFactor": "2", "adaptive.advisoryPartitionSizeInBytes": "4KB",
                       "adaptive.coalescePartitions.enabled": "false", "shuffle.partitions": "64"}.items():
        session.conf.set(f"spark.sql.{key}", value)
    fact = facts.product_popularity_job(session, data_dir("sf0.1"))
    fact.collect()
    assert re.search(r"SortMergeJoin\(skew=true\) \[product_id", fact._jdf.queryExecution().executedPlan().toString())
