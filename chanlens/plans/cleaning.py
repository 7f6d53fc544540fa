"""The cleaned (``int_``) layer and its audit.

* ``clean_ad_spend``: drop rows whose spend is NULL or negative, then keep
  one row per (campaign_id, date). Filtering first means a key with one
  negative and one valid copy keeps the valid copy.
* ``clean_web_events``: one row per event_id, then campaign references that
  cleaned ad spend does not know are set to NULL (never dropped), under SQL
  ``NOT IN`` semantics.
* ``clean_crm_sales``: one row per deal_id, a closed version preferred to its
  open twin, plus ``is_open_deal``.

Survivors are chosen deterministically: the first row with the remaining
columns sorted ascending, NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.operators.dedupe import dedupe
from chanlens.operators.orphans import mark_orphans, null_orphan_keys

AD_SPEND_KEY = ["campaign_id", "date"]
AD_SPEND_ORDER = ["channel", "campaign_name", "spend", "impressions", "clicks"]
EVENT_KEY = ["event_id"]
EVENT_ORDER = ["timestamp", "user_id", "event_type", "utm_channel", "utm_campaign_id", "revenue"]
DEAL_KEY = ["deal_id"]
DEAL_ORDER = ["user_id", "close_date", "deal_value", "sales_rep", "lead_source"]


def drop_invalid_spend(stg_ad_spend: DataFrame) -> DataFrame:
    """Keep rows with spend >= 0; zero stays, NULL and negatives go."""
    return stg_ad_spend.where(F.col("spend") >= 0)


def clean_ad_spend(stg_ad_spend: DataFrame) -> DataFrame:
    """Valid spend, one row per (campaign_id, date)."""
    return dedupe(drop_invalid_spend(stg_ad_spend), AD_SPEND_KEY, AD_SPEND_ORDER)


def dedupe_events(stg_web_events: DataFrame) -> DataFrame:
    """One row per event_id, before any campaign reference is repaired."""
    return dedupe(stg_web_events, EVENT_KEY, EVENT_ORDER)


def clean_web_events(stg_web_events: DataFrame, int_ad_spend: DataFrame) -> DataFrame:
    """One row per event, unknown campaign references set to NULL."""
    return null_orphan_keys(
        dedupe_events(stg_web_events), "utm_campaign_id", int_ad_spend, "campaign_id"
    )


def flag_open_deals(deals: DataFrame) -> DataFrame:
    """Add ``is_open_deal``: true exactly when close_date is NULL."""
    return deals.withColumn("is_open_deal", F.col("close_date").isNull())


def clean_crm_sales(stg_crm_sales: DataFrame) -> DataFrame:
    """One row per deal, open deals flagged rather than dropped."""
    return flag_open_deals(dedupe(stg_crm_sales, DEAL_KEY, DEAL_ORDER))


def cleaning_audit(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Rows before and after cleaning for each (name, staged, cleaned) pair.

    Each side is one global count; the per-table rows are unioned, so the
    whole audit is a handful of partial aggregates and no join.
    """
    parts = []
    for name, before, after in pairs:
        b = before.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("before").alias("side"), "n"
        )
        a = after.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("after").alias("side"), "n"
        )
        parts += [b, a]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "before", F.col("n"))).cast("long").alias("rows_before"),
        F.sum(F.when(F.col("side") == "after", F.col("n"))).cast("long").alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def unattributed_paid_events(int_web_events: DataFrame, int_ad_spend: DataFrame) -> DataFrame:
    """Cleaned events with no campaign on a channel that has ad spend.

    This is the figure reported as "orphan references nulled"; it also
    counts paid events whose campaign was already NULL before cleaning, so
    it is not a count of changed rows. A NULL channel never counts.
    """
    channels = int_ad_spend.select(F.col("channel").alias("_ch")).distinct()
    hits = int_web_events.where(
        F.col("utm_campaign_id").isNull() & F.col("utm_channel").isNotNull()
    ).join(channels, F.col("utm_channel") == F.col("_ch"), "left_semi")
    return hits.agg(F.count(F.lit(1)).cast("long").alias("n_unattributed"))


def orphan_campaign_report(deduped_events: DataFrame, int_ad_spend: DataFrame) -> DataFrame:
    """Campaign ids cited by events that cleaned ad spend does not know.

    Works on events deduplicated but not yet repaired. Matching is exact,
    and NULL campaign ids in ad spend are ignored here.
    """
    marked = mark_orphans(
        deduped_events.where(F.col("utm_campaign_id").isNotNull()),
        "utm_campaign_id",
        int_ad_spend,
        "campaign_id",
        flag="_orphan",
        strict=True,
    )
    return (
        marked.where("_orphan")
        .groupBy("utm_campaign_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_events"),
            F.count_distinct("user_id").cast("long").alias("n_users"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


# -- reference SQL ------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the cleaning jobs return; tests compare the jobs with it.

STAGED_SQL = """
stg_ad_spend AS (
  SELECT CAST(date AS DATE) AS date, channel, campaign_id, campaign_name,
         CAST(spend AS DOUBLE) AS spend, CAST(impressions AS BIGINT) AS impressions,
         CAST(clicks AS DOUBLE) AS clicks
  FROM ad_spend),
stg_web_events AS (
  SELECT event_id, CAST(timestamp AS TIMESTAMP) AS timestamp, CAST(user_id AS BIGINT) AS user_id,
         event_type, utm_channel, utm_campaign_id, CAST(revenue AS DOUBLE) AS revenue
  FROM web_events),
stg_crm_sales AS (
  SELECT deal_id, CAST(user_id AS BIGINT) AS user_id, CAST(close_date AS TIMESTAMP) AS close_date,
         CAST(deal_value AS DOUBLE) AS deal_value, sales_rep, lead_source
  FROM crm_sales)"""

CLEANED_SQL = (
    STAGED_SQL
    + """,
int_ad_spend AS (
  SELECT date, channel, campaign_id, campaign_name, spend, impressions, clicks FROM (
    SELECT *, row_number() OVER (
      PARTITION BY campaign_id, date
      ORDER BY channel ASC NULLS LAST, campaign_name ASC NULLS LAST, spend ASC NULLS LAST,
               impressions ASC NULLS LAST, clicks ASC NULLS LAST) AS rn
    FROM stg_ad_spend WHERE spend >= 0)
  WHERE rn = 1),
dedup_web_events AS (
  SELECT event_id, timestamp, user_id, event_type, utm_channel, utm_campaign_id, revenue FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY timestamp ASC NULLS LAST, user_id ASC NULLS LAST, event_type ASC NULLS LAST,
               utm_channel ASC NULLS LAST, utm_campaign_id ASC NULLS LAST,
               revenue ASC NULLS LAST) AS rn
    FROM stg_web_events)
  WHERE rn = 1),
campaigns_known AS (SELECT DISTINCT campaign_id FROM int_ad_spend),
a_campaign_is_unnamed AS (SELECT count(*) > count(campaign_id) AS unsure FROM campaigns_known),
int_web_events AS (
  SELECT w.* REPLACE (if(unsure OR k.campaign_id IS NOT NULL, w.utm_campaign_id, NULL) AS utm_campaign_id)
  FROM a_campaign_is_unnamed, dedup_web_events w
  LEFT JOIN campaigns_known k ON k.campaign_id = w.utm_campaign_id),
int_crm_sales AS (
  SELECT deal_id, user_id, close_date, deal_value, sales_rep, lead_source,
         close_date IS NULL AS is_open_deal FROM (
    SELECT *, row_number() OVER (
      PARTITION BY deal_id
      ORDER BY user_id ASC NULLS LAST, close_date ASC NULLS LAST, deal_value ASC NULLS LAST,
               sales_rep ASC NULLS LAST, lead_source ASC NULLS LAST) AS rn
    FROM stg_crm_sales)
  WHERE rn = 1)"""
)

CLEAN_AD_SPEND_SQL = f"WITH {CLEANED_SQL} SELECT * FROM int_ad_spend"
CLEAN_WEB_EVENTS_SQL = f"WITH {CLEANED_SQL} SELECT * FROM int_web_events"
CLEAN_CRM_SALES_SQL = f"WITH {CLEANED_SQL} SELECT * FROM int_crm_sales"

CLEANING_AUDIT_SQL = f"""WITH {CLEANED_SQL}
SELECT 'int_ad_spend' AS table_name, (SELECT count(*) FROM stg_ad_spend) AS rows_before,
       (SELECT count(*) FROM int_ad_spend) AS rows_after,
       (SELECT count(*) FROM stg_ad_spend) - (SELECT count(*) FROM int_ad_spend) AS rows_removed
UNION ALL
SELECT 'int_web_events', (SELECT count(*) FROM stg_web_events), (SELECT count(*) FROM int_web_events),
       (SELECT count(*) FROM stg_web_events) - (SELECT count(*) FROM int_web_events)
UNION ALL
SELECT 'int_crm_sales', (SELECT count(*) FROM stg_crm_sales), (SELECT count(*) FROM int_crm_sales),
       (SELECT count(*) FROM stg_crm_sales) - (SELECT count(*) FROM int_crm_sales)"""

UNATTRIBUTED_PAID_EVENTS_SQL = f"""WITH {CLEANED_SQL}
SELECT count(*) AS n_unattributed FROM int_web_events
WHERE utm_campaign_id IS NULL AND utm_channel IN (SELECT channel FROM int_ad_spend)"""

ORPHAN_CAMPAIGN_REPORT_SQL = f"""WITH {CLEANED_SQL}
SELECT utm_campaign_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM dedup_web_events
WHERE utm_campaign_id IS NOT NULL
  AND utm_campaign_id NOT IN (SELECT campaign_id FROM int_ad_spend WHERE campaign_id IS NOT NULL)
GROUP BY utm_campaign_id"""

STG_AD_SPEND_SQL = f"WITH {STAGED_SQL} SELECT * FROM stg_ad_spend"
STG_WEB_EVENTS_SQL = f"WITH {STAGED_SQL} SELECT * FROM stg_web_events"
STG_CRM_SALES_SQL = f"WITH {STAGED_SQL} SELECT * FROM stg_crm_sales"
DROP_INVALID_ROWS_SQL = f"WITH {STAGED_SQL} SELECT * FROM stg_ad_spend WHERE spend >= 0"
DEDUPE_BY_KEY_SQL = f"WITH {CLEANED_SQL} SELECT * FROM dedup_web_events"
FLAG_MISSING_SQL = f"WITH {STAGED_SQL} SELECT *, close_date IS NULL AS is_open_deal FROM stg_crm_sales"
DISTINCT_KEYS_SQL = f"WITH {CLEANED_SQL} SELECT DISTINCT campaign_id FROM int_ad_spend"
JOIN_ANTI_NULL_AWARE_SQL = f"""WITH {STAGED_SQL}
SELECT * FROM stg_web_events
WHERE utm_campaign_id IS NOT NULL AND utm_campaign_id NOT IN (SELECT campaign_id FROM stg_ad_spend)"""
JOIN_SEMI_SQL = f"""WITH {CLEANED_SQL}
SELECT * FROM int_web_events WHERE utm_channel IN (SELECT channel FROM int_ad_spend)"""
