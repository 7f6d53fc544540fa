"""Predictive jobs: ranking quality, leakage, and sane forecasts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from chanlens import jobs
from chanlens.plans import models
from compare import data_dir


def test_propensity_ranks_buyers_and_ignores_the_future(spark, data_root):
    root = data_dir("sf0.01")
    events, deals = jobs.int_web_events(spark, root), jobs.int_crm_sales(spark, root)
    scores = models.purchase_propensity(events, deals).cache()
    labels = models.purchase_labels(events, models.PROPENSITY_CUTOFF, None)
    assert labels.count() >= 50
    assert models.roc_auc(scores, labels) >= 0.70
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0

    cut = F.lit(models.PROPENSITY_CUTOFF).cast("timestamp_ntz")
    past_events = events.where(F.col("timestamp") < cut)
    past_deals = deals.where(F.col("close_date").isNull() | (F.col("close_date") < cut))
    again = models.purchase_propensity(past_events, past_deals)
    diff = scores.alias("a").join(again.alias("b"), "user_id", "full")
    bad = diff.where(
        F.col("a.score").isNull() | F.col("b.score").isNull() | (F.abs(F.col("a.score") - F.col("b.score")) > 1e-9)
    )
    assert bad.count() == 0


def test_revenue_forecast_covers_the_next_week(spark, data_root):
    root = data_dir("sf0.001")
    daily = jobs.daily_mart(spark, root)
    fc = models.channel_revenue_forecast(daily).collect()
    last = daily.agg(F.max("date")).first()[0]
    assert fc and {(r["date"] - last).days for r in fc} == set(range(1, 8))
    assert all(r["forecast_revenue"] >= 0 for r in fc)


def test_budget_split_keeps_the_budget(spark, data_root):
    mmm = jobs.marketing_mix_model(spark, data_dir("sf0.01"))
    split = models.budget_reallocation(mmm).collect()
    current = sum(r["current_daily_spend"] for r in split)
    proposed = sum(r["proposed_daily_spend"] for r in split)
    assert math.isclose(current, proposed, rel_tol=1e-6)
    assert sum(r["proposed_daily_revenue"] for r in split) >= sum(r["current_daily_revenue"] for r in split) - 1e-6


def test_deal_forecast_scores_open_deals(spark, data_root):
    out = jobs.deal_close_forecast(spark, data_dir("sf0.01")).collect()
    assert out
    assert all(0.0 <= r["p_close"] <= 1.0 for r in out)
