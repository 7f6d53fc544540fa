"""Raw source tables and the staging projections over them.

The three sources are exports as delivered: ``ad_spend`` (one row per
campaign and day), ``web_events`` (one row per tracked event, in arrival
order) and ``crm_sales`` (one row per deal version). Staging keeps every
raw row, dirty or repeated, binds columns by name, drops the columns the
marts do not use and fixes the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns and types of each staged table, in order.
STAGING_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stg_ad_spend": [
        ("date", "date"),
        ("channel", "string"),
        ("campaign_id", "string"),
        ("campaign_name", "string"),
        ("spend", "double"),
        ("impressions", "bigint"),
        ("clicks", "double"),
    ],
    "stg_web_events": [
        ("event_id", "string"),
        ("timestamp", "timestamp_ntz"),
        ("user_id", "bigint"),
        ("event_type", "string"),
        ("utm_channel", "string"),
        ("utm_campaign_id", "string"),
        ("revenue", "double"),
    ],
    "stg_crm_sales": [
        ("deal_id", "string"),
        ("user_id", "bigint"),
        ("close_date", "timestamp_ntz"),
        ("deal_value", "double"),
        ("sales_rep", "string"),
        ("lead_source", "string"),
    ],
}

#: Raw source feeding each staged table.
STAGING_SOURCE = {
    "stg_ad_spend": "ad_spend",
    "stg_web_events": "web_events",
    "stg_crm_sales": "crm_sales",
}

#: Extra raw columns some jobs use beyond the staged ones.
RAW_EXTRA_COLUMNS = {
    "web_events": [("page_url", "string"), ("received_at", "timestamp_ntz")],
    "crm_sales": [("synced_at", "timestamp_ntz")],
    "ad_spend": [],
}

#: The four paid channels, spelled as the ad platforms export them.
PAID_CHANNELS = ("google_ads", "facebook_ads", "tiktok_ads", "linkedin_ads")

#: All channels a tracked event can name.
ALL_CHANNELS = PAID_CHANNELS + ("organic", "direct")


def source_path(root: str, name: str) -> str:
    """Location of a raw table: a Parquet folder or file under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table as delivered, every column included."""
    return spark.read.parquet(source_path(root, name))


def typed_projection(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select columns by name with fixed types; extra columns are dropped.

    A missing column is an error, as is a value that does not cast.
    """
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in columns])


def stage(df: DataFrame, table: str) -> DataFrame:
    """Project a raw source onto the staged schema of ``table``."""
    return typed_projection(df, STAGING_COLUMNS[table])


def read_staged(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The staged view of a raw table, computed lazily from the source."""
    return stage(read_source(spark, root, STAGING_SOURCE[table]), table)


def read_raw_typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table with the staged columns plus its extra delivery columns."""
    table = {v: k for k, v in STAGING_SOURCE.items()}[name]
    cols = STAGING_COLUMNS[table] + RAW_EXTRA_COLUMNS[name]
    return typed_projection(read_source(spark, root, name), cols)
