"""CRM deal reporting: lead sources, reps, lifetime value, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlens.functions.numeric import MONEY, exact_sum, money_sum
from chanlens.plans.cleaning import CLEANED_SQL


def closed_deals(int_crm_sales: DataFrame) -> DataFrame:
    """Closed deals with a known buyer."""
    return int_crm_sales.where(~F.col("is_open_deal") & F.col("user_id").isNotNull())


def deals_by_lead_source(int_crm_sales: DataFrame) -> DataFrame:
    """Open and closed deal counts and values per lead source as stored."""
    return int_crm_sales.groupBy("lead_source", "is_open_deal").agg(
        F.count(F.lit(1)).cast("long").alias("n_deals"),
        F.count_distinct("user_id").cast("long").alias("n_users"),
        money_sum("deal_value").alias("total_value"),
        F.avg("deal_value").alias("avg_value"),
    )


def sales_rep_leaderboard(int_crm_sales: DataFrame, top: int = 10) -> DataFrame:
    """The reps with the most closed deal value; rep names trimmed, lower case."""
    rep = F.lower(F.regexp_replace("sales_rep", r"^\s+|\s+$", ""))
    per_rep = (
        int_crm_sales.where(~F.col("is_open_deal") & F.col("sales_rep").isNotNull())
        .groupBy(rep.alias("sales_rep"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_deals"),
            money_sum("deal_value").alias("closed_value"),
            F.avg("deal_value").alias("avg_deal_value"),
        )
    )
    best = per_rep.orderBy(F.desc("closed_value"), F.asc("sales_rep")).limit(top)
    w = Window.orderBy(F.desc("closed_value"), F.asc("sales_rep"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "sales_rep",
        "n_deals",
        "closed_value",
        "avg_deal_value",
    )


def revenue_reconciliation(web_deals: DataFrame, int_crm_sales: DataFrame) -> DataFrame:
    """Each user's web purchase revenue against their closed CRM deal value.

    ``web_deals`` is the purchase rollup (one row per purchasing user).
    """
    crm = closed_deals(int_crm_sales).groupBy("user_id").agg(
        exact_sum("deal_value").alias("crm_value"),
        F.count(F.lit(1)).cast("long").alias("n_deals"),
    )
    web = web_deals.select("user_id", F.col("deal_value").alias("web_revenue"), F.lit(True).alias("_w"))
    j = web.join(crm.withColumn("_c", F.lit(True)), "user_id", "full")
    diff = (F.col("crm_value").cast(MONEY) - F.col("web_revenue").cast(MONEY)).cast("double")
    status = (
        F.when(F.col("_w") & F.col("_c"), "both").when(F.col("_w"), "web_only").otherwise("crm_only")
    )
    return j.select(
        "user_id",
        "web_revenue",
        "crm_value",
        F.coalesce("n_deals", F.lit(0)).cast("long").alias("n_deals"),
        status.alias("status"),
        diff.alias("difference"),
        (F.abs(diff) <= 0.01).alias("matched"),
    )


def customer_lifetime_value(int_crm_sales: DataFrame, int_web_events: DataFrame) -> DataFrame:
    """Lifetime deal value, deal count and tenure per customer, with the
    channel of the customer's earliest web event."""
    deals = closed_deals(int_crm_sales).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_deals"),
        money_sum("deal_value").alias("lifetime_value"),
        F.min("close_date").alias("first_close"),
        F.max("close_date").alias("last_close"),
    )
    first_touch = (
        int_web_events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(
                F.struct(
                    F.col("timestamp"),
                    F.col("event_id").isNull().alias("_n"),
                    F.col("event_id"),
                    F.col("utm_channel"),
                )
            ).alias("_f")
        )
        .select("user_id", F.col("_f.utm_channel").alias("acquisition_channel"))
    )
    return deals.join(first_touch, "user_id", "left").select(
        "user_id",
        "n_deals",
        "lifetime_value",
        "first_close",
        "last_close",
        F.datediff(F.to_date("last_close"), F.to_date("first_close")).cast("int").alias("tenure_days"),
        "acquisition_channel",
    )


# -- deal versions ------------------------------------------------------------
DEAL_VALUES = ["user_id", "close_date", "deal_value", "sales_rep", "lead_source"]


def deal_history(crm_sales: DataFrame, delivery: DataFrame) -> DataFrame:
    """Every version of each deal with its period of validity.

    Rows without a deal or sync time are left out. Of several rows of one deal and
    sync time, delivered rows win, the last of the last file first; among table rows
    the first by value. A sync that changes no value gives no version. Periods start
    at ``valid_from`` and end where the next version starts; the current version's
    ``valid_to`` is NULL. A deal has a handful of versions, so windows per deal are
    cheap.
    """
    rows = (
        crm_sales.select("deal_id", "synced_at", *DEAL_VALUES)
        .withColumns({"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")})
        .unionByName(delivery.select("deal_id", "synced_at", *DEAL_VALUES, "file_name", "line_no"))
        .where("deal_id IS NOT NULL AND synced_at IS NOT NULL")
    )
    of_sync = Window.partitionBy("deal_id", "synced_at").orderBy(
        F.desc_nulls_last("file_name"), F.desc_nulls_last("line_no"), *map(F.asc_nulls_last, DEAL_VALUES)
    )
    of_deal = Window.partitionBy("deal_id").orderBy("synced_at")
    values = F.struct(*DEAL_VALUES)
    versions = (
        rows.withColumn("_n", F.row_number().over(of_sync))
        .where("_n = 1")
        .withColumn("_same", values.eqNullSafe(F.lag(values).over(of_deal)))
        .where(~F.col("_same"))
    )
    return versions.select(
        "deal_id",
        F.row_number().over(of_deal).alias("version"),
        *DEAL_VALUES,
        F.col("synced_at").alias("valid_from"),
        F.lead("synced_at").over(of_deal).alias("valid_to"),
        F.lead("synced_at").over(of_deal).isNull().alias("is_current"),
    )


def sales_book_by_day(history: DataFrame) -> DataFrame:
    """Open and closed deals and their value at the end of each day on which a version starts.

    Of each deal only the last version of a day counts. Its difference to the one
    before is summed per day, and the days, of which there are few, are added up.
    """
    day, of_deal = F.to_date("valid_from"), Window.partitionBy("deal_id").orderBy("version")
    is_open, value = F.col("close_date").isNull(), F.coalesce(F.col("deal_value").cast(MONEY), F.lit(0).cast(MONEY))
    measures = {
        "open_deals": is_open.cast("long"),
        "open_value": F.when(is_open, value).otherwise(0).cast(MONEY),
        "closed_deals": (~is_open).cast("long"),
        "closed_value": F.when(is_open, 0).otherwise(value).cast(MONEY),
    }
    last_of_day = history.where(F.col("valid_to").isNull() | (F.to_date("valid_to") != day)).select(
        day.alias("day"), "deal_id", "version", *[c.alias(name) for name, c in measures.items()]
    )
    changes = last_of_day.select(
        "day", *[(F.col(m) - F.coalesce(F.lag(m).over(of_deal), F.lit(0))).alias(m) for m in measures]
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = changes.groupBy("day").agg(*[F.sum(m).alias(m) for m in measures])
    return per_day.select(
        "day", *[F.sum(m).over(so_far).cast("double" if "value" in m else "long").alias(m) for m in measures]
    )


# -- reference SQL ------------------------------------------------------------------
# DuckDB SQL stating what the CRM jobs return, over the raw tables.

DEALS_BY_LEAD_SOURCE_SQL = f"""WITH {CLEANED_SQL}
SELECT lead_source, is_open_deal, count(*) AS n_deals, count(DISTINCT user_id) AS n_users,
       CAST(coalesce(sum(CAST(deal_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_value,
       avg(deal_value) AS avg_value
FROM int_crm_sales GROUP BY 1, 2"""

SALES_REP_LEADERBOARD_SQL = f"""WITH {CLEANED_SQL},
r AS (SELECT lower(regexp_replace(sales_rep, '^\\s+|\\s+$', '', 'g')) AS sales_rep, count(*) AS n_deals,
             CAST(coalesce(sum(CAST(deal_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS closed_value,
             avg(deal_value) AS avg_deal_value
      FROM int_crm_sales WHERE NOT is_open_deal AND sales_rep IS NOT NULL GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY closed_value DESC, sales_rep) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, sales_rep, n_deals, closed_value, avg_deal_value
FROM k WHERE rank <= 10"""

REVENUE_RECONCILIATION_SQL = f"""WITH {CLEANED_SQL},
w AS (SELECT user_id, round(CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE), 2) AS deal_value
      FROM int_web_events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT user_id, CAST(sum(CAST(deal_value AS DECIMAL(28,6))) AS DOUBLE) AS crm_value, count(*) AS n_deals
      FROM int_crm_sales WHERE NOT is_open_deal AND user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(w.user_id, c.user_id) AS user_id, w.deal_value AS web_revenue, c.crm_value,
       coalesce(c.n_deals, 0) AS n_deals,
       CASE WHEN w.user_id IS NOT NULL AND c.user_id IS NOT NULL THEN 'both'
            WHEN w.user_id IS NOT NULL THEN 'web_only' ELSE 'crm_only' END AS status,
       CAST(CAST(c.crm_value AS DECIMAL(28,6)) - CAST(w.deal_value AS DECIMAL(28,6)) AS DOUBLE) AS difference,
       abs(CAST(CAST(c.crm_value AS DECIMAL(28,6)) - CAST(w.deal_value AS DECIMAL(28,6)) AS DOUBLE)) <= 0.01
         AS matched
FROM w FULL OUTER JOIN c ON w.user_id = c.user_id"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {CLEANED_SQL},
d AS (SELECT user_id, count(*) AS n_deals,
             CAST(coalesce(sum(CAST(deal_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS lifetime_value,
             min(close_date) AS first_close, max(close_date) AS last_close
      FROM int_crm_sales WHERE NOT is_open_deal AND user_id IS NOT NULL GROUP BY user_id),
f AS (SELECT user_id, utm_channel AS acquisition_channel FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id NULLS LAST) AS rn
        FROM int_web_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1)
SELECT d.user_id, n_deals, lifetime_value, first_close, last_close,
       CAST(CAST(last_close AS DATE) - CAST(first_close AS DATE) AS INTEGER) AS tenure_days,
       acquisition_channel
FROM d LEFT JOIN f USING (user_id)"""
