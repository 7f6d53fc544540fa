"""A hand-computed case through cleaning, marts, checks and the batch run.

Dates are in January 2026. Spend, events and deals are small enough that
every expected number below was worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from chanlens.plans import cleaning, pipeline, quality
from chanlens.sources.warehouse import Warehouse

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


AD_SPEND = [
    (D1, "google_ads", "GO-001", "g", 100.0, 1000, 10.0),
    (D1, "google_ads", "GO-001", "g", -100.0, 1000, 10.0),
    (D2, "facebook_ads", "FA-001", "f", 60.0, 600, None),
    (D2, "tiktok_ads", "TI-001", "t", 0.0, 0, 0.0),
    (D2, "linkedin_ads", "LI-001", "l", -5.0, 50, 1.0),
]
EVENTS = [
    ("E1", ts(1), 1, "page_view", "google_ads", "GO-001", None),
    ("E1", ts(1), 1, "page_view", "google_ads", "GO-001", None),
    ("E2", ts(1), 1, "signup", "google_ads", "GO-001", None),
    ("E3", ts(1), 1, "purchase", "google_ads", "GO-001", 30.0),
    ("E4", ts(1), 1, "purchase", "google_ads", "GO-999", 20.0),
    ("E5", ts(2), 1, "purchase", "facebook_ads", "FA-001", 50.0),
    ("E6", ts(2), 2, "purchase", "facebook_ads", "FA-001", 40.0),
    ("E7", ts(2), 3, "page_view", "organic", None, None),
    ("E8", ts(2), 3, "page_view", "linkedin_ads", "LI-001", None),
]
DEALS = [
    ("D1", 1, ts(2, 18), 100.0, "rep", "inbound"),
    ("D1", 1, ts(2, 18), 100.0, "rep", "inbound"),
    ("D2", 2, None, 40.0, "rep", "inbound"),
]
AD_SCHEMA = (
    "date date, channel string, campaign_id string, campaign_name string, spend double, "
    "impressions bigint, clicks double"
)
EV_SCHEMA = (
    "event_id string, timestamp timestamp_ntz, user_id bigint, event_type string, "
    "utm_channel string, utm_campaign_id string, revenue double"
)
DEAL_SCHEMA = (
    "deal_id string, user_id bigint, close_date timestamp_ntz, deal_value double, "
    "sales_rep string, lead_source string"
)


@pytest.fixture(scope="module")
def raw(spark):
    return (
        spark.createDataFrame(AD_SPEND, AD_SCHEMA),
        spark.createDataFrame(EVENTS, EV_SCHEMA),
        spark.createDataFrame(DEALS, DEAL_SCHEMA),
    )


@pytest.fixture(scope="module")
def layers(raw):
    return pipeline.build_layers(*raw)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_counts(layers):
    assert layers["int_ad_spend"].count() == 3
    assert layers["int_web_events"].count() == 8
    assert layers["int_crm_sales"].count() == 2
    lost = rows(layers["int_web_events"].where("utm_campaign_id IS NULL"), "event_id")
    assert lost == [("E4",), ("E7",), ("E8",)]
    n = cleaning.unattributed_paid_events(layers["int_web_events"], layers["int_ad_spend"]).first()[0]
    assert n == 1


def test_daily_mart(layers):
    got = rows(
        layers["mart_channel_performance_daily"],
        "date", "channel", "spend", "impressions", "clicks", "page_views", "signups", "purchases",
        "revenue", "roas",
    )
    assert got == [
        (D1, "google_ads", 100.0, 1000, 10.0, 1, 1, 2, 50.0, 0.5),
        (D2, "facebook_ads", 60.0, 600, 0.0, 0, 0, 2, 90.0, 1.5),
        (D2, "linkedin_ads", 0.0, 0, 0.0, 1, 0, 0, 0.0, None),
        (D2, "organic", 0.0, 0, 0.0, 1, 0, 0, 0.0, None),
        (D2, "tiktok_ads", 0.0, 0, 0.0, 0, 0, 0, 0.0, None),
    ]


def test_funnel_mart(layers):
    got = rows(
        layers["mart_funnel_conversion"],
        "channel", "page_views", "signups", "purchases", "page_view_to_signup_rate", "signup_to_purchase_rate",
    )
    assert got == [
        ("facebook_ads", 0, 0, 2, None, None),
        ("google_ads", 1, 1, 2, 1.0, 2.0),
        ("linkedin_ads", 1, 0, 0, 0.0, None),
        ("organic", 1, 0, 0, 0.0, None),
    ]


def test_cac_mart_fans_out(layers):
    got = rows(
        layers["mart_customer_acquisition_cost"], "channel", "total_spend", "new_customers", "total_revenue", "cac"
    )
    assert got == [
        ("facebook_ads", 60.0, 1, 100.0, 60.0),
        ("google_ads", 100.0, 1, 200.0, 100.0),
        ("tiktok_ads", 0.0, 0, 0.0, None),
    ]


def test_staging_checks_and_gate(layers):
    staged = {k: layers[k] for k in pipeline.STAGED}
    res = quality.run_checks(staged, quality.staging_checks()).orderBy("ordinal").collect()
    assert [r["passed"] for r in res] == [False] * 7
    assert [r["n_violations"] for r in res] == [1, 1, 2, 1, 1, 1, 1]
    cleaned = {k: layers[k] for k in pipeline.CLEANED}
    gate = quality.run_checks(cleaned, quality.gate_checks()).collect()
    assert all(r["passed"] for r in gate) and len(gate) == 5


def test_closed_version_survives_dedupe(spark):
    deals = spark.createDataFrame(
        [("D1", 1, None, 10.0, "r", "s"), ("D1", 1, ts(3), 10.0, "r", "s")], DEAL_SCHEMA
    )
    out = cleaning.clean_crm_sales(deals).collect()
    assert len(out) == 1 and out[0]["close_date"] == ts(3) and out[0]["is_open_deal"] is False


def test_valid_copy_survives_filter_then_dedupe(spark):
    rows_ = [
        (D1, "google_ads", "GO-001", "g", 100.0, 1, 1.0),
        (D1, "google_ads", "GO-001", "g", 100.0, 1, 1.0),
        (D1, "google_ads", "GO-002", "g", -50.0, 1, 1.0),
    ]
    out = cleaning.clean_ad_spend(spark.createDataFrame(rows_, AD_SCHEMA)).collect()
    assert len(out) == 1 and out[0]["spend"] >= 0


def test_cleaning_is_idempotent(layers):
    again = cleaning.clean_ad_spend(layers["int_ad_spend"])
    assert rows(again, *again.columns) == rows(layers["int_ad_spend"], *again.columns)


def test_ratio_rounds_like_sql(spark):
    from pyspark.sql import functions as F

    from chanlens.functions.numeric import ratio, round_half_away

    r = spark.range(1).select(
        ratio(F.lit(201.0), F.lit(200.0), 2).alias("a"),
        round_half_away(F.lit(1.005), 2).alias("b"),
        round_half_away(F.lit(-2.5), 0).alias("c"),
        ratio(F.lit(1.0), F.lit(0.0), 2).alias("d"),
    ).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (1.0, 1.0, -3.0, None)


def test_run_publishes_and_failed_gate_keeps_old_marts(spark, raw, tmp_path):
    root = str(tmp_path / "wh")
    run = pipeline.elt_run(spark, *raw, root)
    counts = dict(rows(run.row_counts, "table_name", "row_count"))
    assert counts["int_web_events"] == 8 and counts["mart_channel_performance_daily"] == 5
    wh = Warehouse(spark, root)
    before = rows(wh.read("mart_funnel_conversion"), "channel", "page_views")

    # A made-up event without an id: the cleaned table keeps it, the gate fails.
    bad_events = raw[1].unionByName(
        spark.createDataFrame([(None, ts(2), 9, "page_view", "direct", None, None)], EV_SCHEMA)
    )
    with pytest.raises(quality.GateFailedError):
        pipeline.elt_run(spark, raw[0], bad_events, raw[2], root)
    after = rows(wh.read("mart_funnel_conversion"), "channel", "page_views")
    assert after == before
    reports = spark.read.json(f"{root}/reports/*/dq_gate").where("fatal_failures > 0").count()
    assert reports == 1


def test_run_can_partition_date_keyed_tables(spark, raw, tmp_path):
    root = str(tmp_path / "wh")
    pipeline.elt_run(spark, *raw, root, partition_by_date=pipeline.DATE_KEYED)
    wh = Warehouse(spark, root)
    daily = wh.read("mart_channel_performance_daily")
    assert daily.columns[:2] == ["date", "channel"]
    assert dict(daily.dtypes)["date"] == "date"
    assert daily.where("date = DATE'2026-01-02'").count() == 4
    import os

    path = wh.published()["mart_channel_performance_daily"]
    assert any(d.startswith("date=") for d in os.listdir(path.replace("file:", "")))
