"""Table profiling, source freshness and mart reconciliation."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.functions.numeric import MONEY, exact_sum


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of every table.

    Each column is counted per value, then summed up. A task thus holds the
    values of one column only, and a columnar source is read once.
    """
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            per_value = df.groupBy(F.col(f"`{c}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                per_value.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_nulls"),
                    F.count("v").cast("long").alias("n_distinct"),
                ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "n_rows", "n_nulls", "n_distinct")
            )
    return reduce(DataFrame.unionByName, parts)


def source_freshness(
    ad_spend: DataFrame,
    web_events: DataFrame,
    crm_sales: DataFrame,
    as_of: dt.date = dt.date(2026, 4, 1),
) -> DataFrame:
    """Whether each source has yesterday's data as of ``as_of``."""
    latest = [
        ad_spend.agg(F.max("date").alias("latest_day")).select(F.lit("ad_spend").alias("source"), "latest_day"),
        web_events.agg(F.max(F.to_date("timestamp")).alias("latest_day")).select(
            F.lit("web_events").alias("source"), "latest_day"
        ),
        crm_sales.agg(F.max(F.to_date("synced_at")).alias("latest_day")).select(
            F.lit("crm_sales").alias("source"), "latest_day"
        ),
    ]
    lag = F.datediff(F.lit(as_of), F.col("latest_day"))
    return reduce(DataFrame.unionByName, latest).select(
        "source",
        "latest_day",
        lag.cast("int").alias("lag_days"),
        F.coalesce(lag <= 1, F.lit(False)).alias("is_fresh"),
    )


RECONCILED_MEASURES = [
    ("spend", "spend", None),
    ("impressions", "impressions", None),
    ("clicks", "clicks", None),
    ("page_views", "page_view", "count"),
    ("signups", "signup", "count"),
    ("purchases", "purchase", "count"),
    ("revenue", "purchase", "revenue"),
]


def mart_reconciliation(
    int_ad_spend: DataFrame, int_web_events: DataFrame, daily_mart: DataFrame
) -> DataFrame:
    """Check that the daily mart's totals equal the cleaned tables' totals."""
    spend_tot = int_ad_spend.agg(
        exact_sum("spend").alias("spend"),
        F.sum(F.col("impressions").cast(MONEY)).cast("double").alias("impressions"),
        exact_sum("clicks").alias("clicks"),
    )
    ev_tot = int_web_events.agg(
        F.count_if(F.col("event_type") == "page_view").cast("double").alias("page_views"),
        F.count_if(F.col("event_type") == "signup").cast("double").alias("signups"),
        F.count_if(F.col("event_type") == "purchase").cast("double").alias("purchases"),
        exact_sum(F.when(F.col("event_type") == "purchase", F.col("revenue"))).alias("revenue"),
    )
    mart_tot = daily_mart.agg(
        *[exact_sum(m).alias(m) for m, _, _ in RECONCILED_MEASURES]
    )

    def long_form(df: DataFrame, value: str) -> DataFrame:
        structs = [
            F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0.0)).alias(value))
            for m, _, _ in RECONCILED_MEASURES
            if m in df.columns
        ]
        return df.select(F.inline(F.array(*structs)))

    source = long_form(spend_tot, "source_total").unionByName(long_form(ev_tot, "source_total"))
    mart = long_form(mart_tot, "mart_total")
    diff = (F.col("mart_total").cast(MONEY) - F.col("source_total").cast(MONEY)).cast("double")
    return source.join(mart, "measure").select(
        "measure",
        "source_total",
        "mart_total",
        diff.alias("difference"),
        (F.abs(diff) <= 0.000001).alias("matched"),
    )


# -- reference SQL -------------------------------------------------------------------
# DuckDB SQL stating what these jobs return, over the raw tables.


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_nulls, count(DISTINCT \"{c}\") AS n_distinct "
        f"FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


PROFILED_COLUMNS = {
    "ad_spend": ["date", "channel", "campaign_id", "campaign_name", "spend", "impressions", "clicks"],
    "web_events": [
        "event_id", "timestamp", "user_id", "event_type", "utm_channel",
        "utm_campaign_id", "revenue", "page_url", "received_at",
    ],
    "crm_sales": [
        "deal_id", "user_id", "close_date", "deal_value", "sales_rep", "lead_source", "synced_at",
    ],
    "feed_lines": ["line_id", "file_name", "line_no", "line"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, c) for t, c in PROFILED_COLUMNS.items())

SOURCE_FRESHNESS_SQL = """
WITH l AS (
  SELECT 'ad_spend' AS source, max(date) AS latest_day FROM ad_spend
  UNION ALL SELECT 'web_events', max(CAST(timestamp AS DATE)) FROM web_events
  UNION ALL SELECT 'crm_sales', max(CAST(synced_at AS DATE)) FROM crm_sales)
SELECT source, latest_day, CAST(DATE '2026-04-01' - latest_day AS INTEGER) AS lag_days,
       coalesce(DATE '2026-04-01' - latest_day <= 1, false) AS is_fresh
FROM l"""
