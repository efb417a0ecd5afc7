"""The nightly job, incremental upserts and streams against their batch results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignwatch.plans import incremental, jobs
from campaignwatch.plans.build import Inputs
from campaignwatch.sources.schemas import RUN_REPORTS, WEB_EVENTS
from campaignwatch.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc


def same(a, b):
    return spark_rows(a) == spark_rows(b)


def _split_by_landing(spark, df, order_col, folder, parts=3):
    """Write ``df`` as several files in landing order, to stream them one by one."""
    micros = F.unix_micros(F.col(order_col))
    cuts = df.select(micros.alias("u")).approxQuantile("u", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for p in range(parts):
        lo, hi = bounds[p], bounds[p + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        df.where(cond).write.mode("overwrite").parquet(f"{folder}/part={p + 1}")


def test_checks_only_run_matches_the_full_check_run_without_the_run_level_checks(spark):
    root = data_dir("sf0.01")
    full = jobs.quality_check_run(spark, root).where(
        ~F.col("check").isin("expected_marts_built", "source_watermark_divergence")
    )
    only = jobs.checks_only_run(spark, root)
    assert same(only.drop("run_failed"), full.drop("run_failed"))
    failed = {r.client_id: r.f for r in only.groupBy("client_id").agg(
        F.bool_or((F.col("severity") == "CRITICAL") & ~F.col("passed")).alias("f")).collect()}
    assert all(r.run_failed == failed[r.client_id] for r in only.collect())


def test_report_rows_carry_sorted_checks_and_full_metadata(spark):
    import json

    root = data_dir("sf0.001")
    rows = jobs.quality_report_append(spark, root).collect()
    assert len(rows) == read_table(spark, root, "deployments").count()
    for r in rows:
        names = [c["check"] for c in r.checks]
        assert names == sorted(names)
        meta = json.loads(r.metadata)
        assert {"extractions", "window_start", "window_end", "source_max_dates", "source_category_max_dates",
                "historical_totals"} <= set(meta)
        assert r.pipeline_status == ("failed" if any(c["severity"] == "CRITICAL" and not c["passed"] for c in r.checks) else "success")


def only(inputs, *clients):
    return Inputs(inputs.deployments.where(F.col("client_id").isin(*clients)), inputs.web_events, inputs.ad_daily, inputs.bookings)


def test_checks_only_run_keeps_clients_with_empty_marts(spark):
    root = data_dir("sf0.001")
    full = {(r.client_id, r.check) for r in jobs.quality_check_run(spark, root).collect()}
    again = {(r.client_id, r.check) for r in jobs.checks_only_run(spark, root).collect()}
    assert again <= full
    assert {check for _, check in full - again} == {"expected_marts_built", "source_watermark_divergence"}
    assert {client for client, _ in again} == {client for client, check in full if check not in ("expected_marts_built", "source_watermark_divergence")}


def test_expected_marts_check_reads_no_events(spark):
    plan = jobs.expected_marts_check(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "deployments.parquet" in plan and "web_events" not in plan
