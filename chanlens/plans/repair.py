"""Recover the channel and campaign of web events whose tags are missing or misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chanlens.operators.dedupe import dedupe

CHANNELS = ["google_ads", "facebook_ads", "tiktok_ads", "linkedin_ads", "organic", "direct"]
COPY_ORDER = ["received_at", "utm_channel", "utm_campaign_id", "page_url"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalized(value: Column) -> Column:
    """Without surrounding spaces, tabs and line breaks, and A-Z in lower case; other letters stay."""
    return F.translate(F.trim(value, F.lit(" \t\r\n")), CAPITALS, CAPITALS.lower())


def url_parameter(url: Column, name: str) -> Column:
    """The first parameter of exactly this name, as written; NULL without one."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    piece = F.regexp_extract(F.concat(F.lit("&"), query), f"&({name}(?:=[^&]*)?)(?=&|$)", 1)
    return F.when(piece != "", F.substring(piece, len(name) + 2, 1 << 30))


def repair_attribution(web_events: DataFrame, int_ad_spend: DataFrame) -> DataFrame:
    """Channel and campaign of every event, and whether its column or its URL gave them.

    A tag counts if it names a known channel, or a campaign of cleaned ad spend, up to
    case and surrounding white space; otherwise the landing URL's tag is tried. Of
    several campaigns that match, one spelled exactly the same wins, then the least.
    Events with several copies take their tags from the first one received.
    """
    first = dedupe(web_events.where("event_id IS NOT NULL").select("event_id", *COPY_ORDER), ["event_id"], COPY_ORDER)
    tags = first.select(
        "event_id",
        normalized(F.col("utm_channel")).alias("channel_tag"),
        normalized(url_parameter(F.col("page_url"), "utm_source")).alias("channel_url"),
        F.col("utm_campaign_id").alias("campaign_tag"),
        url_parameter(F.col("page_url"), "utm_campaign").alias("campaign_url"),
    )
    # Spellings of one campaign id, of which there are only as many as ways to write its letters.
    campaigns = (
        int_ad_spend.where("campaign_id IS NOT NULL")
        .groupBy(normalized(F.col("campaign_id")).alias("_key"))
        .agg(F.collect_set("campaign_id").alias("_ids"))
    )
    for tag in ("campaign_tag", "campaign_url"):
        known = campaigns.select(F.col("_key").alias(f"_{tag}"), F.col("_ids").alias(f"_ids_{tag}"))
        same = F.when(F.array_contains(f"_ids_{tag}", F.col(tag)), F.col(tag)).otherwise(F.array_min(f"_ids_{tag}"))
        tags = tags.join(known, normalized(F.col(tag)) == F.col(f"_{tag}"), "left").withColumn(f"found_{tag}", same)
    from_column, from_url = F.col("channel_tag").isin(CHANNELS), F.col("channel_url").isin(CHANNELS)
    return tags.select(
        "event_id",
        F.when(from_column, F.col("channel_tag")).when(from_url, F.col("channel_url")).alias("channel"),
        F.coalesce("found_campaign_tag", "found_campaign_url").alias("campaign_id"),
        F.when(from_column, "column").when(from_url, "url").alias("channel_from"),
        F.when(F.col("found_campaign_tag").isNotNull(), "column")
        .when(F.col("found_campaign_url").isNotNull(), "url")
        .alias("campaign_from"),
    )
