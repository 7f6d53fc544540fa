"""Physical plan checks: no Python UDFs, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from chanlens import jobs
from chanlens.plans import models
from compare import data_dir

JOBS = [
    "daily_mart",
    "funnel_mart",
    "cac_mart",
    "sessionize_web_events",
    "linear_attribution",
    "user_funnel_ordered",
    "campaign_performance_daily",
    "cleaning_audit",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian(spark, data_root, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.funnel_mart(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<event_id:string" in plan
    assert "page_url" not in plan and "received_at" not in plan


def test_distinct_counts_do_not_multiply_rows(spark, data_root):
    root = data_dir("sf0.001")
    features = models.user_features(
        jobs.int_web_events(spark, root), jobs.int_crm_sales(spark, root), models.PROPENSITY_CUTOFF
    )
    for df in (jobs.column_profile(spark, root), jobs.top_landing_pages(spark, root), features):
        assert "Expand" not in plan_text(df)
