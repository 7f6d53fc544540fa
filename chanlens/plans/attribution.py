"""Multi-touch attribution of closed deals to channels.

A conversion is a closed deal (``is_open_deal`` false) with a known buyer.
Its touches are the buyer's events of any type with a timestamp and a
channel, from 30 days before the close up to the close. Touches are ordered
by timestamp, then event_id (NULLs last). Deals without touches are
credited to a row with channel NULL.

Events are joined to deals once and reduced to a row per deal and channel, from
which every rule-based model's share follows. So no deal's touches are ever
gathered in one place, and a very active buyer is reduced by partial
aggregation before any shuffle. The Markov model needs only the transition
counts between channels; the Shapley model, whose game counts deals whose
channel set is covered, reduces to an equal split of each deal among its
distinct channels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlens.functions.numeric import exact_sum, money_sum, ratio
from chanlens.functions.timefn import seconds_between
from chanlens.operators.sequence import collapsed_path, time_chunk
from chanlens.plans.cleaning import CLEANED_SQL

LOOKBACK_DAYS = 30
HALF_LIFE_DAYS = 7.0
OUTPUT = ["channel", "conversions", "attributed_value"]


def conversions(int_crm_sales: DataFrame) -> DataFrame:
    """Closed deals with a buyer: deal_id, user_id, close_date, deal_value."""
    return int_crm_sales.where(~F.col("is_open_deal") & F.col("user_id").isNotNull()).select(
        "deal_id", "user_id", "close_date", "deal_value"
    )


def touches(
    int_crm_sales: DataFrame, int_web_events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each conversion's touches: the buyer's events in the lookback window.

    An equi-join on user_id with a range filter; adaptive execution splits
    the partition of a buyer with very many events.
    """
    conv = conversions(int_crm_sales).alias("d")
    ev = int_web_events.where(
        F.col("user_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("utm_channel").isNotNull()
    ).select("user_id", "event_id", "timestamp", F.col("utm_channel").alias("channel"))
    ev = ev.alias("e")
    cond = (
        (F.col("d.user_id") == F.col("e.user_id"))
        & (F.col("e.timestamp") <= F.col("d.close_date"))
        & (F.col("e.timestamp") >= F.col("d.close_date") - F.expr(f"INTERVAL {lookback_days} DAYS"))
    )
    return conv.join(ev, cond, "inner").select(
        "d.deal_id", "d.user_id", "d.close_date", "d.deal_value", "e.event_id", "e.timestamp", "e.channel"
    )


def _touch_key() -> Column:
    return F.struct(
        F.col("timestamp").alias("t"),
        F.col("event_id").isNull().alias("n"),
        F.col("event_id").alias("i"),
        F.col("channel").alias("c"),
    )


def deal_credits(
    int_crm_sales: DataFrame, int_web_events: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """One row per conversion and channel that touched it, with its share under each model.

    Events are joined to deals once and at once reduced to a row per deal and
    channel. A deal's totals are windows over its few channels. A deal without
    touches has one row with channel NULL, which gets the whole deal from every
    model but ``shapley``. Columns that a caller doesn't use are not computed.
    """
    age_days = seconds_between("timestamp", "close_date") / 86400.0
    per_channel = (
        touches(int_crm_sales, int_web_events)
        .groupBy(F.col("deal_id").alias("_deal"), "channel")
        .agg(
            F.count(F.lit(1)).alias("k"),
            F.sum(F.pow(F.lit(2.0), -age_days / half_life_days)).alias("decayed"),
            F.min(_touch_key()).alias("earliest"),
            F.max(_touch_key()).alias("latest"),
        )
    )
    deal = Window.partitionBy("_deal")
    n = F.sum("k").over(deal)
    is_first = (F.col("channel") == F.min("earliest").over(deal)["c"]).cast("double")
    is_last = (F.col("channel") == F.max("latest").over(deal)["c"]).cast("double")
    shares = {
        "first_touch": is_first,
        "last_touch": is_last,
        "linear": F.col("k") / n,
        "time_decay": F.col("decayed") / F.sum("decayed").over(deal),
        "position_based": F.when(n == 1, F.lit(1.0))
        .when(n == 2, F.col("k") * 0.5)
        .otherwise(0.4 * is_first + 0.4 * is_last + 0.2 * (F.col("k") - is_first - is_last) / (n - 2)),
        "shapley": 1.0 / F.count(F.lit(1)).over(deal),
    }
    shared = per_channel.select("_deal", "channel", *[share.alias(name) for name, share in shares.items()])
    conv = conversions(int_crm_sales)
    joined = conv.join(shared, F.col("deal_id").eqNullSafe(F.col("_deal")), "left")
    whole = [F.coalesce(name, F.lit(1.0)).alias(name) for name in shares if name != "shapley"]
    return joined.select(*conv.columns, "channel", *whole, "shapley")


def _value(model: str) -> Column:
    """Deal value that a model gives; exact to 6 decimals where deals go whole to one channel."""
    if model in ("first_touch", "last_touch"):
        return money_sum(F.when(F.col(model) > 0, F.col("deal_value")))
    return F.coalesce(F.sum(F.col(model) * F.col("deal_value")), F.lit(0.0)).cast("double")


def _credit(credits: DataFrame, model: str) -> DataFrame:
    """Conversions and value per channel under one model."""
    return (
        credits.where(F.col(model) > 0)
        .groupBy("channel")
        .agg(F.sum(model).cast("double").alias("conversions"), _value(model).alias("attributed_value"))
    )


def first_touch(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """The first touch in the window gets the whole deal."""
    return _credit(deal_credits(int_crm_sales, int_web_events), "first_touch")


def last_touch(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """The last touch before closing gets the whole deal."""
    return _credit(deal_credits(int_crm_sales, int_web_events), "last_touch")


def linear(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """Each of a deal's n touches gets 1/n of it."""
    return _credit(deal_credits(int_crm_sales, int_web_events), "linear")


def time_decay(
    int_crm_sales: DataFrame, int_web_events: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Touches weighted by 2^(-age in days / half-life), normalised per deal."""
    return _credit(deal_credits(int_crm_sales, int_web_events, half_life_days), "time_decay")


def position_based(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """40% to the first touch, 40% to the last, 20% shared by the middle."""
    return _credit(deal_credits(int_crm_sales, int_web_events), "position_based")


def shapley(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """Shapley values of the game "deals whose channel set is covered".

    Each deal is a unanimity game on its channel set, so its Shapley value
    splits it equally among its distinct channels. Deals without touches
    are left out.
    """
    return _credit(deal_credits(int_crm_sales, int_web_events), "shapley")


def channel_paths(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """Distinct touch paths of conversions, with deal count and value."""
    conv = conversions(int_crm_sales)
    t = touches(int_crm_sales, int_web_events)
    paths = collapsed_path(t, ["deal_id"], "timestamp", "event_id", "channel")
    per_deal = conv.join(paths, "deal_id", "left").select(
        F.coalesce(F.array_join("path", " > "), F.lit("(none)")).alias("path"),
        F.coalesce(F.size("path"), F.lit(0)).alias("path_length"),
        "deal_value",
    )
    return per_deal.groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("n_deals"),
        money_sum("deal_value").alias("total_value"),
        F.first("path_length").cast("int").alias("path_length"),
    )


def cac_last_touch(int_ad_spend: DataFrame, int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """CAC per channel with spend, each buyer counted once by last touch."""
    spend = int_ad_spend.groupBy("channel").agg(exact_sum("spend").alias("total_spend"))
    credits = deal_credits(int_crm_sales, int_web_events)
    credited = credits.where(F.col("channel").isNotNull() & (F.col("last_touch") > 0))
    customers = credited.groupBy("channel").agg(
        F.count_distinct("user_id").cast("long").alias("new_customers"),
        money_sum("deal_value").alias("total_revenue"),
    )
    j = spend.join(customers, "channel", "left")
    n = F.coalesce("new_customers", F.lit(0)).cast("long")
    return j.select(
        "channel",
        "total_spend",
        n.alias("new_customers"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        ratio("total_spend", n, 2, positive=True).alias("cac"),
    )


def compare_models(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """Attributed value per channel under five models side by side, with the spread between them."""
    models = ("first_touch", "last_touch", "linear", "time_decay", "position_based")
    wide = deal_credits(int_crm_sales, int_web_events).groupBy("channel").agg(*[_value(m).alias(m) for m in models])
    return wide.withColumn("spread", F.greatest(*models) - F.least(*models))


# -- Markov chain ----------------------------------------------------------------------------
def journey_steps(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """Journey rows: (journey, timestamp, event_id, channel, end state).

    Converting journeys are each conversion's touches, ending in 'conv';
    every other known user contributes their events' channels, ending in
    'null'.
    """
    conv = conversions(int_crm_sales)
    t = touches(int_crm_sales, int_web_events).select(
        F.concat(F.lit("d:"), F.col("deal_id")).alias("journey"),
        "timestamp",
        "event_id",
        "channel",
        F.lit("conv").alias("end"),
    )
    buyers = conv.select("user_id").distinct()
    others = (
        int_web_events.where(F.col("user_id").isNotNull() & F.col("utm_channel").isNotNull())
        .join(buyers, "user_id", "left_anti")
        .select(
            F.concat(F.lit("u:"), F.col("user_id").cast("string")).alias("journey"),
            F.coalesce("timestamp", F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")).alias("timestamp"),
            "event_id",
            F.col("utm_channel").alias("channel"),
            F.lit("null").alias("end"),
        )
    )
    return t.unionByName(others)


def transition_counts(steps: DataFrame) -> DataFrame:
    """Counts of (from, to) transitions over collapsed journeys.

    Consecutive repeats collapse, so a transition is counted only between
    different states. Steps are split by (journey, day chunk): transitions
    inside a chunk come from ``lag``; those across chunk boundaries, from
    'start' and into the end state come from a per-chunk summary (first and
    last channel), ordered per journey. No journey is gathered in one task.
    """
    t = steps.withColumn("_chunk", time_chunk("timestamp"))
    w = Window.partitionBy("journey", "_chunk").orderBy(F.col("timestamp").asc(), F.col("event_id").asc_nulls_last())
    prev = F.lag("channel").over(w)
    inner = (
        t.withColumn("_prev", prev)
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("channel")))
        .select(F.col("_prev").alias("src"), F.col("channel").alias("dst"))
    )
    key = F.struct(
        F.col("timestamp").alias("t"),
        F.col("event_id").isNull().alias("n"),
        F.col("event_id").alias("i"),
        F.col("channel").alias("c"),
    )
    chunks = t.groupBy("journey", "_chunk").agg(
        F.min(key)["c"].alias("first"), F.max(key)["c"].alias("last"), F.first("end").alias("end")
    )
    wj = Window.partitionBy("journey").orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("last").over(wj)).withColumn(
        "_next", F.lead("_chunk").over(wj)
    )
    entry = chunks.where(
        F.col("_prev_last").isNull() | (F.col("_prev_last") != F.col("first"))
    ).select(F.coalesce("_prev_last", F.lit("start")).alias("src"), F.col("first").alias("dst"))
    exits = chunks.where(F.col("_next").isNull()).select(F.col("last").alias("src"), F.col("end").alias("dst"))
    return inner.unionByName(entry).unionByName(exits).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _conversion_probability(counts: dict, channels: list[str], removed: str | None) -> float:
    """Probability of reaching 'conv' from 'start' by absorbing-chain algebra."""
    states = ["start"] + channels
    idx = {s: i for i, s in enumerate(states)}
    size = len(states)
    q = np.zeros((size, size))
    r = np.zeros(size)
    out = {}
    for (src, dst), n in counts.items():
        out[src] = out.get(src, 0) + n
    for (src, dst), n in counts.items():
        if src not in idx or src == removed:
            continue
        p = n / out[src]
        if dst == "conv":
            r[idx[src]] += p
        elif dst in idx and dst != removed:
            q[idx[src], idx[dst]] += p
    # Transitions into the removed channel go to 'null' (absorbing, no conversion).
    a = np.eye(size) - q
    probs = np.linalg.solve(a, r)
    return float(probs[idx["start"]])


def markov(spark: SparkSession, int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """Removal-effect attribution over a first-order Markov chain of journeys.

    Spark computes the transition counts; the chain itself has one state per
    channel, so solving it (a few small linear systems) happens on the
    driver from that aggregate.
    """
    rows = transition_counts(journey_steps(int_crm_sales, int_web_events)).collect()
    counts = {(r["src"], r["dst"]): r["n"] for r in rows}
    channels = sorted({s for s, _ in counts if s != "start"} | {d for _, d in counts if d not in ("conv", "null")})
    base = _conversion_probability(counts, channels, None)
    effects = {}
    for c in channels:
        pc = _conversion_probability(counts, channels, c)
        effects[c] = 1.0 - pc / base if base > 0 else 0.0
    conv = conversions(int_crm_sales)
    touched = touches(int_crm_sales, int_web_events).select("deal_id").distinct()
    converted = conv.join(touched, "deal_id")
    n_conv = converted.agg(F.count(F.lit(1)).cast("double").alias("n")).scalar()
    value = converted.agg(money_sum("deal_value").alias("v")).scalar()
    total_effect = sum(effects.values())
    eff = spark.createDataFrame(
        [(c, float(e)) for c, e in effects.items()], "channel string, removal_effect double"
    )
    scale = F.when(F.lit(total_effect) > 0, F.col("removal_effect") / F.lit(total_effect)).otherwise(F.lit(0.0))
    return eff.select(
        "channel",
        "removal_effect",
        (n_conv * scale).alias("conversions"),
        (value * scale).alias("attributed_value"),
    )


# -- reference SQL -----------------------------------------------------------------------------
# DuckDB SQL stating what the rule-based models return, over the raw tables.

TOUCHES_SQL = (
    CLEANED_SQL
    + """,
conv AS (SELECT deal_id, user_id, close_date, deal_value FROM int_crm_sales
         WHERE NOT is_open_deal AND user_id IS NOT NULL),
touch AS (
  SELECT c.deal_id, c.deal_value, c.close_date, e.event_id, e.timestamp, e.utm_channel AS channel,
         row_number() OVER (PARTITION BY c.deal_id ORDER BY e.timestamp, e.event_id NULLS LAST) AS pos,
         count(*) OVER (PARTITION BY c.deal_id) AS n
  FROM conv c JOIN int_web_events e
    ON e.user_id = c.user_id AND e.timestamp IS NOT NULL AND e.utm_channel IS NOT NULL
   AND e.timestamp <= c.close_date AND e.timestamp >= c.close_date - INTERVAL 30 DAY),
untouched AS (SELECT deal_id, deal_value FROM conv WHERE deal_id NOT IN (SELECT deal_id FROM touch))"""
)


def _credit_sql(shares: str) -> str:
    return f"""WITH {TOUCHES_SQL},
shares AS ({shares}
           UNION ALL SELECT NULL, 1.0, deal_value FROM untouched)
SELECT channel, CAST(sum(share) AS DOUBLE) AS conversions,
       CAST(coalesce(sum(share * deal_value), 0) AS DOUBLE) AS attributed_value
FROM shares GROUP BY channel"""


FIRST_TOUCH_ATTRIBUTION_SQL = _credit_sql("SELECT channel, 1.0 AS share, deal_value FROM touch WHERE pos = 1")
LAST_TOUCH_ATTRIBUTION_SQL = _credit_sql("SELECT channel, 1.0 AS share, deal_value FROM touch WHERE pos = n")
LINEAR_ATTRIBUTION_SQL = _credit_sql("SELECT channel, 1.0 / n AS share, deal_value FROM touch")
TIME_DECAY_ATTRIBUTION_SQL = _credit_sql(
    """SELECT channel, w / sum(w) OVER (PARTITION BY deal_id) AS share, deal_value FROM (
         SELECT *, pow(2.0, -((epoch_us(close_date) - epoch_us(timestamp)) / 1e6 / 86400.0) / 7.0) AS w
         FROM touch)"""
)
POSITION_BASED_ATTRIBUTION_SQL = _credit_sql(
    """SELECT channel,
              CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5
                   WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / (n - 2) END AS share,
              deal_value FROM touch"""
)
SHAPLEY_ATTRIBUTION_SQL = f"""WITH {TOUCHES_SQL},
p AS (SELECT DISTINCT deal_id, channel, deal_value FROM touch),
k AS (SELECT deal_id, count(*) AS k FROM p GROUP BY deal_id)
SELECT channel, CAST(sum(1.0 / k) AS DOUBLE) AS conversions,
       CAST(coalesce(sum(deal_value / k), 0) AS DOUBLE) AS attributed_value
FROM p JOIN k USING (deal_id) GROUP BY channel"""

USER_CHANNEL_PATHS_SQL = f"""WITH {TOUCHES_SQL},
t AS (SELECT *, lag(channel) OVER (PARTITION BY deal_id ORDER BY pos) AS prev FROM touch),
p AS (SELECT deal_id, string_agg(channel, ' > ' ORDER BY pos) AS path, count(*) AS path_length
      FROM t WHERE prev IS NULL OR prev <> channel GROUP BY deal_id),
d AS (SELECT coalesce(p.path, '(none)') AS path, coalesce(p.path_length, 0) AS path_length, c.deal_value
      FROM conv c LEFT JOIN p USING (deal_id))
SELECT path, count(*) AS n_deals, CAST(coalesce(sum(CAST(deal_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_value,
       CAST(min(path_length) AS INTEGER) AS path_length
FROM d GROUP BY path"""

CAC_LAST_TOUCH_SQL = f"""WITH {TOUCHES_SQL},
lt AS (SELECT t.channel, c.user_id, c.deal_value FROM touch t JOIN conv c USING (deal_id) WHERE pos = n),
s AS (SELECT channel, CAST(sum(CAST(spend AS DECIMAL(28,6))) AS DOUBLE) AS total_spend
      FROM int_ad_spend GROUP BY channel),
k AS (SELECT channel, count(DISTINCT user_id) AS new_customers,
             CAST(coalesce(sum(CAST(deal_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_revenue
      FROM lt GROUP BY channel)
SELECT s.channel, s.total_spend, coalesce(k.new_customers, 0) AS new_customers,
       coalesce(k.total_revenue, 0) AS total_revenue,
       CASE WHEN coalesce(k.new_customers, 0) > 0 THEN round(s.total_spend / k.new_customers, 2) END AS cac
FROM s LEFT JOIN k ON s.channel = k.channel"""

ATTRIBUTION_MODEL_COMPARISON_SQL = f"""WITH m AS (
  SELECT 'first_touch' AS model, * FROM ({FIRST_TOUCH_ATTRIBUTION_SQL})
  UNION ALL SELECT 'last_touch', * FROM ({LAST_TOUCH_ATTRIBUTION_SQL})
  UNION ALL SELECT 'linear', * FROM ({LINEAR_ATTRIBUTION_SQL})
  UNION ALL SELECT 'time_decay', * FROM ({TIME_DECAY_ATTRIBUTION_SQL})
  UNION ALL SELECT 'position_based', * FROM ({POSITION_BASED_ATTRIBUTION_SQL})),
w AS (
  SELECT channel,
         coalesce(sum(attributed_value) FILTER (WHERE model = 'first_touch'), 0) AS first_touch,
         coalesce(sum(attributed_value) FILTER (WHERE model = 'last_touch'), 0) AS last_touch,
         coalesce(sum(attributed_value) FILTER (WHERE model = 'linear'), 0) AS linear,
         coalesce(sum(attributed_value) FILTER (WHERE model = 'time_decay'), 0) AS time_decay,
         coalesce(sum(attributed_value) FILTER (WHERE model = 'position_based'), 0) AS position_based
  FROM m GROUP BY channel)
SELECT *, greatest(first_touch, last_touch, linear, time_decay, position_based)
          - least(first_touch, last_touch, linear, time_decay, position_based) AS spread
FROM w"""
