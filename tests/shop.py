"""Raw tables of a tiny shop, written by hand, whose reports can be worked out on paper."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from chanlens.session import new_run_folder


def at(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2026, 1, day, hour, minute)


AD_SPEND = [
    (date(2026, 1, 5), "google_ads", "GO-1", "Shoes", 10.0, 1000, 20.0),
    (date(2026, 1, 5), "google_ads", "GO-2", "Hats", 30.0, 1000, 20.0),
    (date(2026, 1, 6), "google_ads", "GO-1", "Shoes", 40.0, 2000, 40.0),
    (date(2026, 1, 6), "tiktok_ads", "TI-1", "Socks", 50.0, 500, 5.0),
    (date(2026, 1, 6), "tiktok_ads", "TI-2", "Refund", -5.0, 100, 1.0),
]
#: event_id, timestamp, user_id, event_type, utm_channel, utm_campaign_id, revenue, page_url, received_at
WEB_EVENTS = [
    ("e1", at(5, 10), 1, "page_view", "google_ads", "GO-1", None, "/a", at(5, 10)),
    ("e2", at(5, 11), 1, "signup", "google_ads", "GO-1", None, "/a", at(5, 11)),
    ("e3", at(5, 12), 1, "purchase", "google_ads", "GO-1", 100.0, "/a", at(5, 12)),
    ("e3", at(5, 12), 1, "purchase", "google_ads", "GO-1", 100.0, "/a", at(5, 12)),
    ("e4", at(6, 9), 2, "page_view", "tiktok_ads", "TI-1", None, "/b", at(6, 9)),
    ("e5", at(6, 10), 4, "page_view", "tiktok_ads", "TI-9999", None, "/b", at(6, 10)),
    ("e6", at(7, 9), 3, "page_view", "organic", None, None, "/c", at(7, 9)),
    ("e7", at(7, 10), 3, "purchase", "organic", None, 20.0, "/c", at(7, 10)),
]
#: deal_id, user_id, close_date, deal_value, sales_rep, lead_source, synced_at
CRM_SALES = [
    ("d1", 1, at(8), 90.0, "rep_001", "inbound", at(8, 18)),
    ("d2", 3, None, 60.0, "rep_002", "partner", at(8, 18)),
]
#: One restated day of ad spend, one late event beside a known one, and one deal that has closed.
FEED_FILES = {
    "ad_spend/dt=2026-01-09/export-01.csv": [
        "date,channel,campaign_id,campaign_name,spend,impressions,clicks",
        "2026-01-06,tiktok_ads,TI-1,Socks,55.0,500,5",
        "2026-01-05,google_ads,GO-1,Shoes,10.0,1000,20",
    ],
    "web_events/dt=2026-01-09/batch-01.jsonl": [
        '{"event_id": "e1", "timestamp": "2026-01-05T10:00:00", "user_id": 1, "event_type": "page_view", '
        '"utm_channel": "google_ads", "utm_campaign_id": "GO-1", "revenue": null}',
        '{"event_id": "e8", "timestamp": "2026-01-07T11:00:00", "user_id": 5, "event_type": "page_view", '
        '"utm_channel": "organic", "utm_campaign_id": "XX-1", "revenue": null}',
    ],
    "crm_sales/export-2026-01-09-01.csv": [
        "deal_id,user_id,close_date,deal_value,sales_rep,lead_source,synced_at",
        "d1,1,2026-01-08 12:00:00,90.0,rep_001,inbound,2026-01-09 18:00:00",
        "d2,3,2026-01-09 12:00:00,70.0,rep_002,partner,2026-01-09 18:00:00",
    ],
}


def write_shop(spark: SparkSession) -> str:
    """Write the raw tables into a new folder and return it."""
    lines = [(name, i, line) for name, of_file in FEED_FILES.items() for i, line in enumerate(of_file, 1)]
    tables = {
        "ad_spend": (
            AD_SPEND,
            "date date, channel string, campaign_id string, campaign_name string, spend double, impressions bigint, "
            "clicks double",
        ),
        "web_events": (
            WEB_EVENTS,
            "event_id string, timestamp timestamp_ntz, user_id bigint, event_type string, utm_channel string, "
            "utm_campaign_id string, revenue double, page_url string, received_at timestamp_ntz",
        ),
        "crm_sales": (
            CRM_SALES,
            "deal_id string, user_id bigint, close_date timestamp_ntz, deal_value double, sales_rep string, "
            "lead_source string, synced_at timestamp_ntz",
        ),
        "feed_lines": (
            [(i, *line) for i, line in enumerate(lines)],
            "line_id bigint, file_name string, line_no bigint, line string",
        ),
    }
    folder = new_run_folder(spark, "shop")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
