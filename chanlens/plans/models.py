"""Predictive jobs: purchase propensity, deal close forecast, revenue
forecast, media-mix response and budget reallocation.

Features are Spark aggregates over the cleaned tables and models are
fitted with Spark ML, so training data never passes through the driver.
Every model learns only from data dated before its cutoff: it is trained on
an earlier window whose labels also fall before the cutoff, then applied to
features as of the cutoff, so changing anything at or after the cutoff
cannot change a score.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlens.functions.numeric import exact_sum, money_sum
from chanlens.functions.timefn import seconds_between
from chanlens.sources.raw import PAID_CHANNELS

PROPENSITY_CUTOFF = dt.datetime(2026, 3, 2)
LABEL_WINDOW_DAYS = 28

USER_FEATURES = [
    "log_events",
    "log_page_views",
    "log_signups",
    "log_purchases",
    "log_revenue",
    "active_days",
    "recency_days",
    "tenure_days",
    "n_channels",
    "paid_share",
    "recent_events",
    "closed_deals",
]


def user_features(events: DataFrame, deals: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Behaviour of each known user strictly before ``cutoff``.

    Days and channels are made distinct apart from the sums, so that a task
    holds one row per user for these.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    ev = events.where(F.col("user_id").isNotNull() & (F.col("timestamp") < c))
    week_before = c - F.expr("INTERVAL 7 DAYS")
    agg = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == "page_view").alias("pv"),
        F.count_if(F.col("event_type") == "signup").alias("su"),
        F.count_if(F.col("event_type") == "purchase").alias("pu"),
        money_sum(F.when(F.col("event_type") == "purchase", F.col("revenue"))).alias("rev"),
        F.max("timestamp").alias("last_ts"),
        F.min("timestamp").alias("first_ts"),
        F.avg(F.col("utm_channel").isin(list(PAID_CHANNELS)).cast("double")).alias("paid_share"),
        F.count_if(F.col("timestamp") >= week_before).alias("recent_events"),
    )
    closed = (
        deals.where(~F.col("is_open_deal") & F.col("user_id").isNotNull() & (F.col("close_date") < c))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("closed_deals"))
    )
    days = ev.select("user_id", F.to_date("timestamp").alias("day")).distinct()
    days = days.groupBy("user_id").agg(F.count("day").alias("active_days"))
    channels = ev.select("user_id", "utm_channel").distinct()
    channels = channels.groupBy("user_id").agg(F.count("utm_channel").alias("n_channels"))
    return agg.join(days, "user_id").join(channels, "user_id").join(closed, "user_id", "left").select(
        "user_id",
        F.log1p("n").alias("log_events"),
        F.log1p("pv").alias("log_page_views"),
        F.log1p("su").alias("log_signups"),
        F.log1p("pu").alias("log_purchases"),
        F.log1p(F.greatest(F.col("rev"), F.lit(0.0))).alias("log_revenue"),
        F.col("active_days").cast("double").alias("active_days"),
        (seconds_between(F.col("last_ts"), c) / 86400.0).alias("recency_days"),
        (seconds_between(F.col("first_ts"), c) / 86400.0).alias("tenure_days"),
        F.col("n_channels").cast("double").alias("n_channels"),
        F.coalesce("paid_share", F.lit(0.0)).alias("paid_share"),
        F.log1p("recent_events").alias("recent_events"),
        F.coalesce("closed_deals", F.lit(0)).cast("double").alias("closed_deals"),
    )


def purchase_labels(events: DataFrame, start: dt.datetime, end: dt.datetime | None) -> DataFrame:
    """Users with a purchase in ``[start, end)`` (no end: any time after)."""
    cond = (F.col("event_type") == "purchase") & (F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(end).cast("timestamp_ntz"))
    return events.where(cond & F.col("user_id").isNotNull()).select("user_id").distinct().withColumn(
        "label", F.lit(1.0)
    )


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def purchase_propensity(
    events: DataFrame,
    deals: DataFrame,
    cutoff: dt.datetime = PROPENSITY_CUTOFF,
    window_days: int = LABEL_WINDOW_DAYS,
) -> DataFrame:
    """Each user's chance of purchasing at or after ``cutoff``, in [0, 1].

    Trained on features before ``cutoff - window_days`` and labels in the
    window up to ``cutoff``; applied to features before ``cutoff``.
    """
    train_cut = cutoff - dt.timedelta(days=window_days)
    train = (
        user_features(events, deals, train_cut)
        .join(purchase_labels(events, train_cut, cutoff), "user_id", "left")
        .fillna({"label": 0.0})
    )
    model = _classifier(USER_FEATURES).fit(train)
    scored = model.transform(user_features(events, deals, cutoff))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label`` (0 or 1)."""
    j = scores.join(labels, "user_id", "left").fillna({"label": 0.0})
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(j.withColumn("score", F.col("score").cast("double"))))


# -- open deals ------------------------------------------------------------------------
DEAL_FEATURES = ["log_value", "log_user_events", "log_user_purchases", "recency_days", "prior_closed"]


def deal_features(deals: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Features of each deal as of ``as_of`` from its buyer's history."""
    c = F.lit(as_of).cast("timestamp_ntz")
    ev = events.where(F.col("user_id").isNotNull() & (F.col("timestamp") < c))
    per_user = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == "purchase").alias("p"),
        F.max("timestamp").alias("last_ts"),
    )
    closed = (
        deals.where(F.col("close_date") < c)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("prior_closed"))
    )
    return (
        deals.join(per_user, "user_id", "left")
        .join(closed, "user_id", "left")
        .select(
            "deal_id",
            "user_id",
            "deal_value",
            F.log1p(F.greatest(F.coalesce("deal_value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
            F.log1p(F.coalesce("n", F.lit(0))).alias("log_user_events"),
            F.log1p(F.coalesce("p", F.lit(0))).alias("log_user_purchases"),
            F.coalesce(seconds_between(F.col("last_ts"), c) / 86400.0, F.lit(365.0)).alias("recency_days"),
            F.coalesce("prior_closed", F.lit(0)).cast("double").alias("prior_closed"),
        )
    )


def deal_close_forecast(
    crm_sales: DataFrame, events: DataFrame, as_of: dt.datetime, horizon_days: int = 30
) -> DataFrame:
    """Chance that each deal open at ``as_of`` closes within ``horizon_days``.

    ``crm_sales`` holds every synced deal version (with ``synced_at``). A
    deal is open at a time when its newest version synced by then has no
    close date. The model is trained on deals open at ``as_of`` minus the
    horizon, labelled by whether a version synced by ``as_of`` shows them
    closed within the horizon; so only data up to ``as_of`` is used. One deal
    of each outcome, with average features, is added to the training rows, so
    that a short history still gives chances between 0 and 1.
    """

    def state_at(t: dt.datetime) -> DataFrame:
        ts = F.lit(t).cast("timestamp_ntz")
        w = Window.partitionBy("deal_id").orderBy(F.col("synced_at").desc(), F.col("close_date").desc_nulls_last())
        return (
            crm_sales.where(F.col("synced_at") <= ts)
            .withColumn("_r", F.row_number().over(w))
            .where("_r = 1")
            .drop("_r")
        )

    train_at = as_of - dt.timedelta(days=horizon_days)
    open_then = state_at(train_at).where(F.col("close_date").isNull()).select("deal_id", "user_id", "deal_value")
    closed_later = (
        state_at(as_of)
        .where(
            F.col("close_date").isNotNull()
            & (F.col("close_date") <= F.lit(as_of).cast("timestamp_ntz"))
        )
        .select("deal_id", F.lit(1.0).alias("label"))
    )
    train_deals = open_then.withColumn("close_date", F.lit(None).cast("timestamp_ntz"))
    train = (
        deal_features(train_deals, events, train_at)
        .join(closed_later, "deal_id", "left")
        .fillna({"label": 0.0})
    )
    open_now = state_at(as_of).where(F.col("close_date").isNull()).select(
        "deal_id", "user_id", "deal_value", "close_date"
    )
    feats = deal_features(open_now, events, as_of)
    average = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in DEAL_FEATURES]).withColumn(
        "label", F.explode(F.array(F.lit(0.0), F.lit(1.0)))
    )
    model = _classifier(DEAL_FEATURES).fit(train.select(*DEAL_FEATURES, "label").unionByName(average))
    scored = model.transform(feats).withColumn("p_close", vector_to_array("probability")[1])
    return scored.select(
        "deal_id",
        "user_id",
        "deal_value",
        F.col("p_close"),
        (F.col("p_close") * F.coalesce("deal_value", F.lit(0.0))).alias("expected_value"),
    )


# -- revenue forecast ------------------------------------------------------------------------
def channel_revenue_forecast(daily: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Daily purchase revenue per channel for the ``horizon_days`` after the history.

    A per-channel linear trend plus day-of-week effect, fitted by least
    squares on the whole daily mart. The fit is a
    handful of sums per channel (closed-form normal equations), so it is an
    aggregate, not a per-channel model object.
    """
    base = daily.where(F.col("date").isNotNull() & F.col("channel").isNotNull())
    per_day = base.groupBy("channel", "date").agg(exact_sum("revenue").alias("revenue"))
    last = per_day.agg(F.max("date").alias("d")).scalar()
    hist = per_day.withColumn("x", F.datediff(F.col("date"), last).cast("double"))
    dow = hist.groupBy("channel", F.dayofweek("date").alias("dow")).agg(F.avg("revenue").alias("dow_mean"))
    level = hist.groupBy("channel").agg(F.avg("revenue").alias("mean"))
    dow_effect = dow.join(level, "channel").select("channel", "dow", (F.col("dow_mean") - F.col("mean")).alias("eff"))
    deseason = hist.withColumn("dow", F.dayofweek("date")).join(dow_effect, ["channel", "dow"]).withColumn(
        "y", F.col("revenue") - F.col("eff")
    )
    fit = deseason.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    coef = fit.select("channel", slope.alias("b"), "n", "sx", "sy").withColumn(
        "a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n")
    )
    steps = F.sequence(F.lit(1), F.lit(horizon_days))
    future = coef.select("channel", "a", "b", F.explode(steps).alias("h")).withColumn(
        "date", F.date_add(last, F.col("h"))
    )
    return (
        future.withColumn("dow", F.dayofweek("date"))
        .join(dow_effect, ["channel", "dow"], "left")
        .select(
            "date",
            "channel",
            F.greatest(
                F.col("a") + F.col("b") * F.col("h").cast("double") + F.coalesce("eff", F.lit(0.0)), F.lit(0.0)
            ).alias("forecast_revenue"),
        )
    )


# -- media mix and budget -----------------------------------------------------------------------
MMM_DECAY = 0.5


def adstocked_spend(daily: DataFrame, channels=PAID_CHANNELS, decay: float = MMM_DECAY) -> DataFrame:
    """Daily spend per paid channel with geometric carry-over, one column each.

    ``adstock(t)`` sums ``decay^k * spend(t - k)`` over all earlier days. Days
    are counted on the calendar, so a day without rows still lets a day pass.
    """
    spend = (
        daily.where(F.col("channel").isin(list(channels)) & F.col("date").isNotNull())
        .groupBy("date")
        .pivot("channel", list(channels))
        .agg(exact_sum("spend"))
        .fillna(0.0)
    )
    revenue = daily.where(F.col("date").isNotNull()).groupBy("date").agg(exact_sum("revenue").alias("revenue"))
    days = spend.join(revenue, "date", "full").fillna(0.0).withColumn("_d", F.unix_date("date"))
    so_far = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("_past", F.collect_list(F.struct("_d", *channels)).over(so_far))
    cols = [
        F.aggregate(
            "_past", F.lit(0.0), lambda total, day: total + day[ch] * F.pow(F.lit(decay), F.col("_d") - day["_d"])
        ).alias(f"adstock_{ch}")
        for ch in channels
    ]
    return days.select("date", "revenue", *[F.col(c) for c in channels], *cols)



def marketing_mix_model(daily: DataFrame, channels=PAID_CHANNELS) -> DataFrame:
    """Fit daily revenue on log-adstocked spend per channel.

    Returns one row per channel: its coefficient (revenue per unit of
    log(1 + adstock)), total spend, the revenue the model attributes to it
    (coefficient times its log-adstock summed over days) and incremental
    return on spend. The day series is one row per day, so the window over
    days is small.
    """
    days = adstocked_spend(daily, channels)
    feats = [f"log_{c}" for c in channels]
    for c in channels:
        days = days.withColumn(f"log_{c}", F.log1p(F.col(f"adstock_{c}")))
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(days)
    model = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0).fit(assembled)
    coefs = [float(x) for x in model.coefficients]
    spark = daily.sparkSession
    coef_df = spark.createDataFrame(list(zip(channels, coefs)), "channel string, coefficient double")
    totals = days.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("channel"),
                        F.col(c).alias("spend"),
                        F.col(f"log_{c}").alias("x"),
                    )
                    for c in channels
                ]
            )
        )
    ).groupBy("channel").agg(
        F.sum("spend").alias("total_spend"), F.sum("x").alias("sum_x"), F.count(F.lit(1)).alias("n_days")
    )
    return coef_df.join(totals, "channel").select(
        "channel",
        "coefficient",
        "n_days",
        F.lit(float(model.intercept)).alias("intercept"),
        "total_spend",
        (F.col("coefficient") * F.col("sum_x")).alias("modelled_revenue"),
        F.when(F.col("total_spend") > 0, F.col("coefficient") * F.col("sum_x") / F.col("total_spend")).alias(
            "incremental_roas"
        ),
    )


def budget_reallocation(mmm: DataFrame) -> DataFrame:
    """Split the current daily paid budget to maximise modelled revenue.

    With response ``coefficient * log(1 + spend)`` per channel, the best
    split of a fixed budget B is water-filling: ``spend_c = max(0,
    coefficient_c / lam - 1)`` with ``lam`` set so the spends add up to B.
    The inputs are one row per channel of the fitted model, so the search
    runs over a handful of numbers; ``lam`` is found by bisection. When no
    channel responds to spend, the current split stays.
    """
    rows = mmm.select("channel", "coefficient", "total_spend", "n_days").collect()
    spark = mmm.sparkSession
    current = {r["channel"]: (r["total_spend"] or 0.0) / max(r["n_days"] or 1, 1) for r in rows}
    coef = {r["channel"]: max(float(r["coefficient"] or 0.0), 0.0) for r in rows}
    budget = sum(current.values())

    def spend_at(lam: float) -> dict[str, float]:
        return {c: max(0.0, k / lam - 1.0) for c, k in coef.items()}

    proposed = dict(current)
    if budget > 0 and any(k > 0 for k in coef.values()):
        lo, hi = 1e-12, max(coef.values())
        for _ in range(200):
            mid = (lo + hi) / 2
            if sum(spend_at(mid).values()) > budget:
                lo = mid
            else:
                hi = mid
        proposed = spend_at(hi)
    out = [
        (
            c,
            current[c],
            proposed[c],
            coef[c] * math.log1p(current[c]),
            coef[c] * math.log1p(proposed[c]),
        )
        for c in sorted(coef)
    ]
    return spark.createDataFrame(
        out,
        "channel string, current_daily_spend double, proposed_daily_spend double, "
        "current_daily_revenue double, proposed_daily_revenue double",
    )
