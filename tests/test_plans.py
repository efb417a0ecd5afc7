"""Physical-plan properties: pruning and pushdown reach the scan, no Python
evaluation, no cartesian products."""

import pytest

from campaignwatch.plans import jobs
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reaches_the_event_scan(spark):
    df = jobs.scan_event_shards(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters" in plan and "event_date" in plan.split("PushedFilters")[1][:300]
    assert "20260901" in plan


def test_web_feed_reads_only_needed_columns(spark):
    plan = plan_text(jobs.web_daily_extract(spark, data_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("ingested_at" not in line and "transaction_id" not in line for line in read)


def test_parameter_bag_is_read_only_for_key_and_session_id(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_text(jobs.web_daily_extract(spark, data_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("string_value" not in line and "double_value" not in line for line in read)


@pytest.mark.parametrize(
    "name",
    ["web_daily_extract", "daily_performance_mart", "reconciliation_mart", "booking_funnel_mart", "kpi_summary_mart",
     "spend_anomaly_scores", "alert_incidents", "allocate_conversions_largest_remainder", "top_campaigns"],
)
def test_no_python_evaluation_or_cartesian_product(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.kpi_summary_mart(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.kpi_summary_mart(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
