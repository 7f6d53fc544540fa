"""Visitor behaviour: activity, cohorts, funnels in time order, traffic.

All per-user results are aggregates (``groupBy`` with partial aggregation),
not windows, so a very active account - a monitoring bot can send a tenth
of all events - is reduced inside each input partition before the shuffle.
Where a per-user value must be joined back to events, the per-user side has
one row per user and the event side is filtered first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlens.functions.numeric import count_type, money_sum, ratio
from chanlens.functions.timefn import hour_start, micros_between, seconds_between, week_start
from chanlens.operators.ranks import grade
from chanlens.operators.sequence import with_previous
from chanlens.operators.sessions import sessionize
from chanlens.plans.cleaning import CLEANED_SQL
from chanlens.session import stored
from chanlens.sources.raw import PAID_CHANNELS

#: log2 of the HLL sketch size (2^14 buckets: about 0.8% relative error once
#: a group outgrows the sketch's exact list and set modes).
HLL_LG_K = 14
#: Rank accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def known_users(events: DataFrame) -> DataFrame:
    """Events with a user and a timestamp."""
    return events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def first_by_time(ts: str, *carry: str) -> Column:
    """Aggregate: the earliest row by ``ts`` then event_id (NULLs last).

    Returns a struct whose fields after the ordering are ``carry``.
    """
    return F.min(
        F.struct(
            F.col(ts).alias("ts"),
            F.col("event_id").isNull().alias("_idnull"),
            F.col("event_id").alias("event_id"),
            *[F.col(c).alias(c) for c in carry],
        )
    )


# -- activity ------------------------------------------------------------------------
def daily_active_users(int_web_events: DataFrame) -> DataFrame:
    """Exact distinct users and events per (day, channel)."""
    return (
        known_users(int_web_events)
        .groupBy(F.to_date("timestamp").alias("day"), F.col("utm_channel").alias("channel"))
        .agg(
            F.count_distinct("user_id").cast("long").alias("active_users"),
            F.count(F.lit(1)).cast("long").alias("events"),
        )
    )


def distinct_estimate(column: str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated distinct count of ``column`` from an HLL sketch.

    The sketch keeps exact coupons while a group is small and a fixed-size
    register array after that, so memory per group is bounded whatever the
    number of users, and partial sketches merge across partitions.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_users_daily(int_web_events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct users per (day, channel) estimated with an HLL sketch.

    The estimate is capped by the exact event count.
    """
    agg = (
        known_users(int_web_events)
        .groupBy(F.to_date("timestamp").alias("day"), F.col("utm_channel").alias("channel"))
        .agg(
            distinct_estimate("user_id", lg_k).alias("_est"),
            F.count(F.lit(1)).cast("long").alias("events"),
        )
    )
    return agg.select(
        "day",
        "channel",
        F.least(F.col("_est"), F.col("events")).cast("long").alias("active_users_est"),
        "events",
    )


def approx_campaign_reach(int_web_events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per campaign and per channel, in one pass.

    ``GROUPING SETS`` computes both levels from one scan and one shuffle.
    """
    base = int_web_events.where(F.col("user_id").isNotNull())
    agg = (
        base.groupingSets(
            [["utm_campaign_id"], ["utm_channel"]], "utm_campaign_id", "utm_channel"
        )
        .agg(
            F.count(F.lit(1)).cast("long").alias("events"),
            distinct_estimate("user_id", lg_k).alias("_est"),
            F.grouping_id().alias("_g"),
        )
    )
    level = F.when(F.col("_g") == 1, "campaign").otherwise("channel")
    out = agg.where((F.col("_g") != 1) | F.col("utm_campaign_id").isNotNull()).select(
        level.alias("level"),
        "utm_campaign_id",
        F.col("utm_channel").alias("channel"),
        "events",
        F.least(F.col("_est"), F.col("events")).cast("long").alias("reach_est"),
    )
    return out


def approx_revenue_quantiles(
    int_web_events: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of purchase revenue per channel.

    ``percentile_approx`` keeps a bounded summary per group and returns
    actual values of the column, with rank error about ``1 / accuracy``.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    agg = (
        int_web_events.where((F.col("event_type") == "purchase") & F.col("revenue").isNotNull())
        .groupBy(F.col("utm_channel").alias("channel"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    )
    return agg.select(
        "channel",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_users(int_web_events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` users with the most events and their share of traffic.

    The per-user counts are a partial aggregate; ``orderBy().limit()`` is a
    top-k that keeps ``top`` rows per partition before the final merge.
    """
    base = int_web_events.where(F.col("user_id").isNotNull())
    total = base.agg(F.count(F.lit(1)).alias("t")).scalar()
    per_user = base.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_events"),
        count_type("event_type", "purchase").alias("n_purchases"),
    )
    top_users = per_user.orderBy(F.desc("n_events"), F.asc("user_id")).limit(top)
    w = Window.orderBy(F.desc("n_events"), F.asc("user_id"))
    ranked = top_users.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "rank", "user_id", "n_events", (F.col("n_events") / total).alias("share"), "n_purchases"
    )


def bot_traffic_flags(int_web_events: DataFrame, max_daily: int = 200) -> DataFrame:
    """Users whose busiest day has more than ``max_daily`` events."""
    daily = (
        known_users(int_web_events)
        .groupBy("user_id", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("event_type") == "purchase").alias("p"),
        )
    )
    per_user = daily.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("active_days"),
        F.max("n").cast("long").alias("max_daily_events"),
        F.sum("n").cast("long").alias("total_events"),
        F.sum("p").cast("long").alias("_p"),
    )
    return per_user.where(F.col("max_daily_events") > max_daily).select(
        "user_id",
        "active_days",
        "max_daily_events",
        "total_events",
        (F.col("_p") / F.col("total_events")).alias("purchase_share"),
    )


def event_volume_by_hour(int_web_events: DataFrame) -> DataFrame:
    """Hourly events, users, page views, purchases and revenue."""
    return (
        int_web_events.where(F.col("timestamp").isNotNull())
        .groupBy(hour_start("timestamp").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("events"),
            F.count_distinct("user_id").cast("long").alias("users"),
            count_type("event_type", "page_view").alias("page_views"),
            count_type("event_type", "purchase").alias("purchases"),
            money_sum(F.when(F.col("event_type") == "purchase", F.col("revenue"))).alias("revenue"),
        )
    )


# -- cohorts and journeys -------------------------------------------------------------
def cohort_retention_weekly(int_web_events: DataFrame) -> DataFrame:
    """Weekly retention of users grouped by the week they were first seen."""
    user_weeks = (
        known_users(int_web_events)
        .select("user_id", week_start("timestamp").alias("week"))
        .distinct()
    )
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    active = (
        user_weeks.join(cohorts, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).cast("long").alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def time_to_purchase(int_web_events: DataFrame) -> DataFrame:
    """First visit to first purchase, bucketed, by the first visit's channel."""
    per_user = (
        known_users(int_web_events)
        .groupBy("user_id")
        .agg(
            first_by_time("timestamp", "utm_channel").alias("f"),
            F.min(F.when(F.col("event_type") == "purchase", F.col("timestamp"))).alias("q"),
        )
        .where(F.col("q").isNotNull())
    )
    lag = seconds_between(F.col("f.ts"), F.col("q"))
    bucket = (
        F.when(lag < 3600, "<1h")
        .when(lag < 86400, "1h-1d")
        .when(lag < 7 * 86400, "1d-7d")
        .otherwise("7d+")
    )
    return (
        per_user.select(F.col("f.utm_channel").alias("first_channel"), bucket.alias("bucket"), lag.alias("lag"))
        .groupBy("first_channel", "bucket")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_users"),
            (F.avg("lag") / 3600.0).alias("mean_hours"),
        )
    )


def user_funnel_ordered(int_web_events: DataFrame) -> DataFrame:
    """Users who viewed, then signed up, then purchased, in time order.

    Three aggregates joined on user_id: the first page view (with its
    channel), the first signup at or after it, the first purchase at or
    after that. Only signup and purchase rows take part in the joins.
    """
    ev = known_users(int_web_events)
    views = (
        ev.where(F.col("event_type") == "page_view")
        .groupBy("user_id")
        .agg(first_by_time("timestamp", "utm_channel").alias("_v"))
        .select("user_id", F.col("_v.ts").alias("v"), F.col("_v.utm_channel").alias("channel"))
    )
    signups = (
        ev.where(F.col("event_type") == "signup")
        .select("user_id", F.col("timestamp").alias("ts"))
        .join(views.select("user_id", "v"), "user_id")
        .where(F.col("ts") >= F.col("v"))
        .groupBy("user_id")
        .agg(F.min("ts").alias("s"))
    )
    purchases = (
        ev.where(F.col("event_type") == "purchase")
        .select("user_id", F.col("timestamp").alias("ts"))
        .join(signups, "user_id")
        .where(F.col("ts") >= F.col("s"))
        .groupBy("user_id")
        .agg(F.min("ts").alias("p"))
    )
    users = views.join(signups, "user_id", "left").join(purchases, "user_id", "left")
    agg = users.groupBy("channel").agg(
        F.count(F.lit(1)).cast("long").alias("users_viewed"),
        F.count("s").cast("long").alias("users_signed_up"),
        F.count("p").cast("long").alias("users_purchased"),
    )
    return agg.select(
        "channel",
        "users_viewed",
        "users_signed_up",
        "users_purchased",
        ratio("users_signed_up", "users_viewed", 4).alias("view_to_signup_rate"),
        ratio("users_purchased", "users_signed_up", 4).alias("signup_to_purchase_rate"),
    )


def new_vs_returning_purchasers(int_web_events: DataFrame) -> DataFrame:
    """Daily purchasers split into first-time and returning buyers."""
    p = (
        known_users(int_web_events)
        .where(F.col("event_type") == "purchase")
        .select("user_id", F.to_date("timestamp").alias("day"), "revenue")
    )
    first = p.groupBy("user_id").agg(F.min("day").alias("first_day"))
    j = p.join(first, "user_id").withColumn("is_new", F.col("day") == F.col("first_day"))
    return j.groupBy("day").agg(
        F.count_distinct("user_id").cast("long").alias("purchasers"),
        F.count_distinct(F.when(F.col("is_new"), F.col("user_id"))).cast("long").alias("new_purchasers"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("user_id"))).cast("long").alias("returning_purchasers"),
        money_sum(F.when(F.col("is_new"), F.col("revenue"))).alias("revenue_new"),
        money_sum(F.when(~F.col("is_new"), F.col("revenue"))).alias("revenue_returning"),
    )


# -- delivery and landing pages (raw events) ----------------------------------------------
def late_arrival_report(web_events: DataFrame) -> DataFrame:
    """How late events arrive, per event day, repeats included."""
    lag = seconds_between("timestamp", "received_at")
    ev = web_events.where(F.col("timestamp").isNotNull()).withColumn("_lag", lag)
    return ev.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(F.col("_lag") < 0).cast("long").alias("early"),
        F.count_if(F.col("_lag") > 3600).cast("long").alias("late_1h"),
        F.count_if(F.col("_lag") > 86400).cast("long").alias("late_1d"),
        F.count_if(F.col("_lag") > 2 * 86400).cast("long").alias("late_2d"),
        F.max("_lag").alias("max_lag_seconds"),
    )


VERSION_COLUMNS = [
    "timestamp",
    "user_id",
    "event_type",
    "utm_channel",
    "utm_campaign_id",
    "revenue",
    "page_url",
]


def duplicate_delivery_report(web_events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, and whether their copies differ."""
    ev = web_events.where(F.col("event_id").isNotNull())
    agg = ev.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_copies"),
        F.count_distinct(F.struct(*VERSION_COLUMNS)).cast("long").alias("n_versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return agg.where(F.col("n_copies") > 1).withColumn("conflicting", F.col("n_versions") > 1)


def landing_path(url: Column | str) -> Column:
    """The URL's path: text after the host, before the first '?'; '/' if empty."""
    u = F.col(url) if isinstance(url, str) else url
    after_host = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1)
    path = F.when(u.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), after_host).otherwise(
        F.regexp_extract(u, r"^([^?]*)", 1)
    )
    return F.when(path == "", F.lit("/")).otherwise(path)


def top_landing_pages(web_events: DataFrame, top: int = 20) -> DataFrame:
    """The most visited landing paths, with visitors and paid visits.

    Events and users are made distinct apart, so that a task holds each row once.
    """
    views = web_events.where(
        F.col("event_id").isNotNull()
        & F.col("page_url").isNotNull()
        & (F.col("event_type") == "page_view")
    ).withColumn("path", landing_path("page_url"))
    paid = F.coalesce(F.col("utm_channel").isin(list(PAID_CHANNELS)), F.lit(False))
    visits = (
        views.groupBy("path", "event_id")
        .agg(F.max(paid).alias("paid"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("paid").alias("paid_visits"))
    )
    visitors = views.select("path", "user_id").distinct().groupBy("path").agg(F.count("user_id").alias("visitors"))
    top_paths = visits.orderBy(F.desc("visits"), F.asc("path")).limit(top).join(visitors, "path")
    w = Window.orderBy(F.desc("visits"), F.asc("path"))
    return top_paths.select(
        F.row_number().over(w).cast("int").alias("rank"), "path", "visits", "visitors", "paid_visits"
    )


# -- sessions --------------------------------------------------------------------------
def sessionize_web_events(int_web_events: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessions of each user, split at more than ``gap_seconds`` of inactivity."""
    return sessionize(int_web_events, gap_seconds)


def session_metrics_by_channel(sessions: DataFrame) -> DataFrame:
    """Sessions, bounce rate, depth, duration and conversion by entry channel."""
    return sessions.groupBy("entry_channel").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.avg((F.col("n_events") == 1).cast("double")).alias("bounce_rate"),
        F.avg("n_events").alias("avg_events"),
        F.avg(seconds_between("session_start", "session_end")).alias("avg_duration_seconds"),
        F.avg(F.col("has_purchase").cast("double")).alias("conversion_rate"),
        money_sum("revenue").alias("revenue"),
    )


def page_flow(web_events: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Moves between pages: where each page's visitors go next, NULL when they leave.

    Every view counts as an exit from its page until a next view within the
    pause turns it into a move, so one aggregate gives moves and exits. Users
    are cut into hours, which keeps a very active one from filling a task.
    """
    views = (
        web_events.where("event_type = 'page_view' AND event_id IS NOT NULL AND user_id IS NOT NULL")
        .where("timestamp IS NOT NULL AND page_url IS NOT NULL")
        .select("event_id", "user_id", "timestamp", landing_path("page_url").alias("path"))
        .distinct()
        .withColumn("_tie", F.struct("event_id", "path"))
        .withColumn("_view", F.struct("timestamp", "path"))
    )
    ordered = with_previous(views, ["user_id"], "timestamp", "_tie", "_view", chunk_seconds=3600)
    follows = micros_between(F.col("prev.timestamp"), F.col("timestamp")) <= pause_seconds * 1_000_000

    def step(from_path: Column, to_path: Column, n: int) -> Column:
        return F.struct(from_path.alias("from_path"), to_path.cast("string").alias("to_path"), F.lit(n).alias("n"))

    view = F.array(step(F.col("path"), F.lit(None), 1))
    move = F.array(step(F.col("prev.path"), F.col("path"), 1), step(F.col("prev.path"), F.lit(None), -1))
    steps = ordered.select(F.inline(F.when(follows, F.concat(view, move)).otherwise(view)))
    flows = steps.groupBy("from_path", "to_path").agg(F.sum("n").alias("transitions")).where("transitions > 0")
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_path"))
    return flows.withColumn("share", share)


def customer_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Grade users from 1 to 5 by last purchase, number of purchases and revenue.

    ``purchases`` has one row per purchasing user, as ``marts.purchases_to_deals``
    gives it.
    """
    users = stored(
        purchases.select(
            "user_id",
            F.to_date("close_date").alias("last_purchase"),
            "n_purchases",
            F.col("deal_value").alias("revenue"),
        ),
        "purchasing_users",
    )
    return users.select(
        "*",
        grade(users, "last_purchase").alias("r_score"),
        grade(users, "n_purchases").alias("f_score"),
        grade(users, "revenue").alias("m_score"),
    )


# -- reference SQL ------------------------------------------------------------------------
# DuckDB SQL stating what the behaviour jobs return, over the raw tables.
_KNOWN = "int_web_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL"

DAILY_ACTIVE_USERS_SQL = f"""WITH {CLEANED_SQL}
SELECT CAST(timestamp AS DATE) AS day, utm_channel AS channel,
       count(DISTINCT user_id) AS active_users, count(*) AS events
FROM {_KNOWN} GROUP BY 1, 2"""

HEAVY_HITTER_USERS_SQL = f"""WITH {CLEANED_SQL},
u AS (SELECT user_id, count(*) AS n_events,
             count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
      FROM int_web_events WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY n_events DESC, user_id) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, user_id, n_events,
       n_events / (SELECT count(*) FROM int_web_events WHERE user_id IS NOT NULL)::DOUBLE AS share,
       n_purchases
FROM r WHERE rank <= 20"""

BOT_TRAFFIC_FLAGS_SQL = f"""WITH {CLEANED_SQL},
d AS (SELECT user_id, CAST(timestamp AS DATE) AS day, count(*) AS n,
             count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM {_KNOWN} GROUP BY 1, 2)
SELECT user_id, count(*) AS active_days, max(n) AS max_daily_events, sum(n)::BIGINT AS total_events,
       sum(p) / sum(n)::DOUBLE AS purchase_share
FROM d GROUP BY user_id HAVING max(n) > 200"""

EVENT_VOLUME_BY_HOUR_SQL = f"""WITH {CLEANED_SQL}
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE event_type = 'purchase'), 0)
            AS DOUBLE) AS revenue
FROM int_web_events WHERE timestamp IS NOT NULL GROUP BY 1"""

COHORT_RETENTION_WEEKLY_SQL = f"""WITH {CLEANED_SQL},
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM {_KNOWN}),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS active_users, count(*) / s.cohort_size::DOUBLE AS retention
FROM uw JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY 1, 2, 3"""

TIME_TO_PURCHASE_SQL = f"""WITH {CLEANED_SQL},
f AS (SELECT user_id, timestamp AS f_ts, utm_channel AS first_channel FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id NULLS LAST) AS rn
        FROM {_KNOWN}) WHERE rn = 1),
q AS (SELECT user_id, min(timestamp) AS q_ts FROM {_KNOWN} AND event_type = 'purchase' GROUP BY user_id),
l AS (SELECT first_channel, epoch_us(q_ts) - epoch_us(f_ts) AS lag_us FROM f JOIN q USING (user_id))
SELECT first_channel,
       CASE WHEN lag_us < 3600e6 THEN '<1h' WHEN lag_us < 86400e6 THEN '1h-1d'
            WHEN lag_us < 7 * 86400e6 THEN '1d-7d' ELSE '7d+' END AS bucket,
       count(*) AS n_users, avg(lag_us / 1e6) / 3600.0 AS mean_hours
FROM l GROUP BY 1, 2"""

USER_FUNNEL_ORDERED_SQL = f"""WITH {CLEANED_SQL},
k AS (SELECT * FROM {_KNOWN}),
v AS (SELECT user_id, timestamp AS v, utm_channel AS channel FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id NULLS LAST) AS rn
        FROM k WHERE event_type = 'page_view') WHERE rn = 1),
s AS (SELECT k.user_id, min(k.timestamp) AS s FROM k JOIN v USING (user_id)
      WHERE k.event_type = 'signup' AND k.timestamp >= v.v GROUP BY k.user_id),
p AS (SELECT k.user_id, min(k.timestamp) AS p FROM k JOIN s USING (user_id)
      WHERE k.event_type = 'purchase' AND k.timestamp >= s.s GROUP BY k.user_id),
u AS (SELECT v.channel, s.s, p.p FROM v LEFT JOIN s USING (user_id) LEFT JOIN p USING (user_id))
SELECT channel, count(*) AS users_viewed, count(s) AS users_signed_up, count(p) AS users_purchased,
       round(count(s) / nullif(count(*), 0)::DOUBLE, 4) AS view_to_signup_rate,
       round(count(p) / nullif(count(s), 0)::DOUBLE, 4) AS signup_to_purchase_rate
FROM u GROUP BY channel"""

NEW_VS_RETURNING_PURCHASERS_SQL = f"""WITH {CLEANED_SQL},
p AS (SELECT user_id, CAST(timestamp AS DATE) AS day, revenue FROM {_KNOWN} AND event_type = 'purchase'),
f AS (SELECT user_id, min(day) AS first_day FROM p GROUP BY user_id)
SELECT day, count(DISTINCT user_id) AS purchasers,
       count(DISTINCT user_id) FILTER (WHERE day = first_day) AS new_purchasers,
       count(DISTINCT user_id) FILTER (WHERE day <> first_day) AS returning_purchasers,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE day = first_day), 0) AS DOUBLE)
         AS revenue_new,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE day <> first_day), 0) AS DOUBLE)
         AS revenue_returning
FROM p JOIN f USING (user_id) GROUP BY day"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT CAST(timestamp AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS lag
           FROM web_events WHERE timestamp IS NOT NULL)
SELECT day, count(*) AS events, count(*) FILTER (WHERE lag < 0) AS early,
       count(*) FILTER (WHERE lag > 3600) AS late_1h, count(*) FILTER (WHERE lag > 86400) AS late_1d,
       count(*) FILTER (WHERE lag > 172800) AS late_2d, max(lag) AS max_lag_seconds
FROM e GROUP BY day"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH e AS (SELECT * FROM web_events WHERE event_id IS NOT NULL),
v AS (SELECT event_id, count(*) AS n_versions FROM (
        SELECT DISTINCT event_id, timestamp, user_id, event_type, utm_channel, utm_campaign_id,
               revenue, page_url FROM e) GROUP BY event_id),
c AS (SELECT event_id, count(*) AS n_copies, min(received_at) AS first_received,
             max(received_at) AS last_received FROM e GROUP BY event_id HAVING count(*) > 1)
SELECT c.event_id, c.n_copies, v.n_versions, c.first_received, c.last_received,
       v.n_versions > 1 AS conflicting
FROM c JOIN v USING (event_id)"""

TOP_LANDING_PAGES_SQL = """
WITH p AS (
  SELECT event_id, user_id, utm_channel,
         coalesce(nullif(regexp_extract(page_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)', 1), ''), '/')
           AS path
  FROM web_events
  WHERE event_id IS NOT NULL AND page_url IS NOT NULL AND event_type = 'page_view'),
a AS (SELECT path, count(DISTINCT event_id) AS visits, count(DISTINCT user_id) AS visitors,
             count(DISTINCT event_id) FILTER (
               WHERE utm_channel IN ('google_ads', 'facebook_ads', 'tiktok_ads', 'linkedin_ads'))
               AS paid_visits
      FROM p GROUP BY path),
r AS (SELECT *, row_number() OVER (ORDER BY visits DESC, path) AS rank FROM a)
SELECT CAST(rank AS INTEGER) AS rank, path, visits, visitors, paid_visits FROM r WHERE rank <= 20"""

SESSIONS_SQL = f"""WITH {CLEANED_SQL},
k AS (SELECT *, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, event_id NULLS LAST) AS prev,
             row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id NULLS LAST) AS pos
      FROM {_KNOWN}),
t AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY timestamp, event_id NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
      FROM k),
sessions AS (
  SELECT user_id, CAST(session_index AS INTEGER) AS session_index, min(timestamp) AS session_start,
         max(timestamp) AS session_end, count(*) AS n_events,
         count(*) FILTER (WHERE event_type = 'page_view') AS n_page_views,
         bool_or(coalesce(event_type = 'signup', false)) AS has_signup,
         bool_or(coalesce(event_type = 'purchase', false)) AS has_purchase,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE event_type = 'purchase'), 0)
              AS DOUBLE) AS revenue,
         arg_min_null(utm_channel, pos) AS entry_channel
  FROM t GROUP BY user_id, session_index)"""

SESSIONIZE_WEB_EVENTS_SQL = f"{SESSIONS_SQL} SELECT * FROM sessions"

SESSION_METRICS_BY_CHANNEL_SQL = f"""{SESSIONS_SQL}
SELECT entry_channel, count(*) AS sessions, avg(CASE WHEN n_events = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate,
       avg(n_events) AS avg_events,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_seconds,
       avg(CASE WHEN has_purchase THEN 1.0 ELSE 0.0 END) AS conversion_rate,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS revenue
FROM sessions GROUP BY entry_channel"""
