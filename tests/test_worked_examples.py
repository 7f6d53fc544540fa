"""Small inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from chanlens.plans import attribution, crm, models

D = dt.date(2026, 1, 5)


def feed(spark, name: str, lines: list[str]):
    rows = [(i, name, i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_rep_names_lose_all_outer_white_space(spark):
    deals = spark.createDataFrame(
        [("D1", 1, 10.0, "\tRep_1 ", False), ("D2", 2, 5.0, "rep_1", False), ("D3", 3, 99.0, "rep_2", True)],
        "deal_id string, user_id bigint, deal_value double, sales_rep string, is_open_deal boolean",
    )
    rows = crm.sales_rep_leaderboard(deals).collect()
    assert [(r["sales_rep"], r["n_deals"], r["closed_value"]) for r in rows] == [("rep_1", 2, 15.0)]


def test_spend_carries_over_days_without_rows(spark):
    days = [(D, "google_ads", 8.0, 0.0), (D + dt.timedelta(3), "google_ads", 1.0, 5.0)]
    daily = spark.createDataFrame(days, "date date, channel string, spend double, revenue double")
    carried = models.adstocked_spend(daily, ["google_ads"], decay=0.5).orderBy("date").collect()
    assert [r["adstock_google_ads"] for r in carried] == [8.0, 2.0]


def test_budget_stays_when_no_channel_responds(spark):
    mmm = spark.createDataFrame(
        [("a", -1.0, 70.0, 7), ("b", 0.0, 7.0, 7)], "channel string, coefficient double, total_spend double, n_days int"
    )
    split = {r["channel"]: r["proposed_daily_spend"] for r in models.budget_reallocation(mmm).collect()}
    assert split == {"a": 10.0, "b": 1.0}


def test_models_compared_over_one_join_with_events(spark):
    """One deal of 100 with touches a, b, b, c; one of 30 without a touch."""
    close = dt.datetime(2026, 1, 30)
    deals = spark.createDataFrame(
        [("D1", 1, close, 100.0, False), ("D2", 2, close, 30.0, False), ("D3", 1, close, 7.0, True)],
        "deal_id string, user_id bigint, close_date timestamp_ntz, deal_value double, is_open_deal boolean",
    )
    touches = [("E1", 14, "a"), ("E2", 7, "b"), ("E3", 7, "b"), ("E4", 0, "c"), ("E5", 31, "d"), ("E6", -1, "d")]
    events = spark.createDataFrame(
        [(event, close - dt.timedelta(days=age), 1, channel) for event, age, channel in touches],
        "event_id string, timestamp timestamp_ntz, user_id bigint, utm_channel string",
    )
    compared = attribution.compare_models(deals, events)
    found = {r["channel"]: tuple(r)[1:] for r in compared.collect()}
    # Weights by age: 1/4 for a, 1/2 twice for b, 1 for c; together 9/4.
    assert found.keys() == {"a", "b", "c", None}
    assert found["a"] == pytest.approx((100, 0, 25, 100 / 9, 40, 100))
    assert found["b"] == pytest.approx((0, 0, 50, 400 / 9, 20, 50))
    assert found["c"] == pytest.approx((0, 100, 25, 400 / 9, 40, 100))
    assert found[None] == pytest.approx((30, 30, 30, 30, 30, 0))
    plan = compared._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2, "deals with events, and deals with their credits"
