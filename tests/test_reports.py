"""Reports of the tiny shop, worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from chanlens import jobs
from chanlens.session import new_run_folder
from chanlens.sources.warehouse import Warehouse
from shop import write_shop

D5, D6, D7 = (date(2026, 1, day) for day in (5, 6, 7))
GOOGLE, TIKTOK, ORGANIC = "google_ads", "tiktok_ads", "organic"

EXPECTED = {
    "report_spend_vs_revenue": {(GOOGLE, 80.0, 100.0), (TIKTOK, 50.0, 0.0)},
    "report_overall_roas": {(GOOGLE, 1.25, 1), (TIKTOK, 0.0, 2)},
    "report_cac_ranking": {(GOOGLE, 80.0, 1, 90.0, 80.0, 1), (TIKTOK, 50.0, 0, 0.0, None, 2)},
    "report_funnel_percent": {
        (TIKTOK, 2, 0, 0, 0.0, None, 1),
        (GOOGLE, 1, 1, 1, 100.0, 100.0, 2),
        (ORGANIC, 1, 0, 1, 0.0, None, 3),
    },
    "channel_rollup_report": {
        *((level, week, GOOGLE, 80.0, 100.0, 1, 1.25) for level, week in (("week_channel", D5), ("channel", None))),
        *((level, week, TIKTOK, 50.0, 0.0, 0, 0.0) for level, week in (("week_channel", D5), ("channel", None))),
        *((level, week, ORGANIC, 0.0, 20.0, 1, None) for level, week in (("week_channel", D5), ("channel", None))),
        ("total", None, None, 130.0, 120.0, 2, 0.923),
    },
    "channel_kpis": {
        (GOOGLE, 80.0, 4000, 80.0, 1, 1, 1, 100.0, 0.02, 1.0, 20.0, 1.0, 1.25, 100.0),
        (TIKTOK, 50.0, 500, 5.0, 2, 0, 0, 0.0, 0.01, 10.0, 100.0, 0.0, 0.0, None),
        (ORGANIC, 0.0, 0, 0.0, 1, 0, 1, 20.0, None, None, None, 1.0, None, 20.0),
    },
    "rolling_7day_roas": {
        (D5, GOOGLE, 40.0, 100.0, 1, 2.5),
        (D6, GOOGLE, 80.0, 100.0, 2, 1.25),
        (D6, TIKTOK, 50.0, 0.0, 1, 0.0),
        (D7, ORGANIC, 0.0, 20.0, 1, None),
    },
    "campaign_performance_daily": {
        (D5, "GO-1", GOOGLE, 10.0, 1000, 20.0, 1, 1, 1, 100.0, 0.02, 0.5, 10.0),
        (D5, "GO-2", GOOGLE, 30.0, 1000, 20.0, 0, 0, 0, 0.0, 0.02, 1.5, 0.0),
        (D6, "GO-1", GOOGLE, 40.0, 2000, 40.0, 0, 0, 0, 0.0, 0.02, 1.0, 0.0),
        (D6, "TI-1", TIKTOK, 50.0, 500, 5.0, 1, 0, 0, 0.0, 0.01, 10.0, 0.0),
    },
    "mart_reconciliation": {
        ("spend", 130.0, 130.0, 0.0, True),
        ("impressions", 4500.0, 4500.0, 0.0, True),
        ("clicks", 85.0, 85.0, 0.0, True),
        ("page_views", 4.0, 4.0, 0.0, True),
        ("signups", 1.0, 1.0, 0.0, True),
        ("purchases", 2.0, 2.0, 0.0, True),
        ("revenue", 120.0, 120.0, 0.0, True),
    },
    "filter_paid_channels": {
        (D5, GOOGLE, 40.0, 2000, 40.0, 1, 1, 1, 100.0, 2.5),
        (D6, GOOGLE, 40.0, 2000, 40.0, 0, 0, 0, 0.0, 0.0),
        (D6, TIKTOK, 50.0, 500, 5.0, 2, 0, 0, 0.0, 0.0),
    },
    "agg_count_distinct": {(GOOGLE, "channel", 1), (TIKTOK, "channel", 2), (ORGANIC, "channel", 1), (None, "total", 4)},
    "fn_day_bucket": {(D5, 3), (D6, 2), (D7, 2)},
    "warehouse_sql": {(GOOGLE, 80.0, 1, 80.0, 1, 1, 1, 3), (TIKTOK, 50.0, 0, None, 2, 0, 0, 2)},
    "null_orphan_keys": {
        ("e1", "GO-1"), ("e2", "GO-1"), ("e3", "GO-1"), ("e4", "TI-1"), ("e5", None), ("e6", None), ("e7", None),
    },
}


@pytest.fixture(scope="module")
def shop(spark) -> str:
    return write_shop(spark)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, shop, name):
    report = getattr(jobs, name)(spark, shop)
    if name == "null_orphan_keys":
        report = report.select("event_id", "utm_campaign_id").distinct()
    rows = [tuple(row) for row in report.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == EXPECTED[name]


def test_published_tables_answer_sql(spark, shop):
    folder = new_run_folder(spark, "warehouse")
    Warehouse(spark, folder).replace(spark.range(3), "numbers")
    assert jobs.warehouse_sql(spark, shop, "SELECT max(id) FROM numbers", folder).first()[0] == 2
