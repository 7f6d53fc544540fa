"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw tables under ``root`` (``ad_spend``, ``web_events``,
``crm_sales``, ``feed_lines``), builds the layers it needs lazily and
returns a DataFrame. Jobs whose purpose is to write (cleaned tables, marts,
exports, loads and merges) write under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Given a
``warehouse`` folder, they keep their tables there: a later run replaces them,
skips delivered files that are already loaded, and finds the tables by name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.functions.numeric import sum_type_revenue
from chanlens.functions.text import concat_key, money_text, percent_text
from chanlens.operators import orphans, ranks
from chanlens.plans import (
    attribution,
    behaviour,
    campaigns,
    cleaning,
    crm,
    erasure,
    loads,
    marts,
    models,
    pipeline,
    profiling,
    quality,
    refresh,
    repair,
    reports,
)
from chanlens.session import new_run_folder, stored
from chanlens.sources import feeds
from chanlens.sources.raw import STAGING_COLUMNS, read_raw_typed, read_source, read_staged
from chanlens.sources.warehouse import Warehouse

log = logging.getLogger("chanlens")


# -- layers --------------------------------------------------------------------
def staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three staged tables, computed from the raw sources."""
    return {
        name: read_staged(spark, root, name)
        for name in ("stg_ad_spend", "stg_web_events", "stg_crm_sales")
    }


def cleaned(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three cleaned tables, computed from the raw sources."""
    return pipeline.cleaned_tables(staged(spark, root))


def int_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ad spend: valid spend, one row per campaign and day (not stored)."""
    return cleaning.clean_ad_spend(read_staged(spark, root, "stg_ad_spend"))


def int_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events: one row per event id, unknown campaigns nulled (not stored)."""
    return cleaning.clean_web_events(
        read_staged(spark, root, "stg_web_events"), int_ad_spend(spark, root)
    )


def int_crm_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned deals: one row per deal id, open deals flagged (not stored)."""
    return cleaning.clean_crm_sales(read_staged(spark, root, "stg_crm_sales"))


def daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """The daily channel performance mart, computed from the raw tables."""
    return marts.channel_performance_daily(int_ad_spend(spark, root), int_web_events(spark, root))


def funnel_mart(spark: SparkSession, root: str) -> DataFrame:
    """The channel funnel mart, computed from the raw tables."""
    return marts.funnel_conversion(int_web_events(spark, root))


def cac_mart(spark: SparkSession, root: str) -> DataFrame:
    """The customer acquisition cost mart, computed from the raw tables."""
    return marts.customer_acquisition_cost(
        int_ad_spend(spark, root), int_web_events(spark, root), int_crm_sales(spark, root)
    )


def _warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    """The warehouse in ``folder``, or a new one for this run."""
    return Warehouse(spark, folder or new_run_folder(spark, "warehouse"))


def _gated_mart(spark: SparkSession, root: str, name: str, warehouse: str | None) -> DataFrame:
    """Write one mart and publish it if the quality gate passes; its rows either way.

    The cleaned tables are stored once, as both the mart and the gate read them.
    """
    wh = _warehouse(spark, warehouse)
    tables = {table: stored(df, table) for table, df in cleaned(spark, root).items()}
    path = wh.stage_table(pipeline.mart_tables(tables)[name], name)
    try:
        quality.gate(quality.run_checks(tables, quality.gate_checks()))
    except quality.GateFailedError as failure:
        log.warning("%s is not published: %s", name, failure)
    else:
        wh.commit({name: path})
    return wh.staged(path)


# -- load and clean --------------------------------------------------------------
def load_staging(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stage the three sources as typed tables and report their row counts."""
    a, e, c = pipeline.read_raw(spark, root)
    return pipeline.load_staging(spark, a, e, c, _warehouse(spark, warehouse).root)


def clean_ad_spend(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write int_ad_spend: valid spend, one row per campaign and day."""
    return _warehouse(spark, warehouse).replace(int_ad_spend(spark, root), "int_ad_spend")


def clean_web_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write int_web_events: one row per event, unknown campaigns nulled.

    Logs the count of unattributed paid events of the written table.
    """
    written = _warehouse(spark, warehouse).replace(int_web_events(spark, root), "int_web_events")
    n = cleaning.unattributed_paid_events(written, int_ad_spend(spark, root)).first()["n_unattributed"]
    log.info("int_web_events written; unattributed paid events: %d", n)
    return written


def clean_crm_sales(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write int_crm_sales: one row per deal, open deals flagged."""
    return _warehouse(spark, warehouse).replace(int_crm_sales(spark, root), "int_crm_sales")


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, after and removed for each cleaned table."""
    stg = staged(spark, root)
    cl = pipeline.cleaned_tables(stg)
    return cleaning.cleaning_audit(
        [
            ("int_ad_spend", stg["stg_ad_spend"], cl["int_ad_spend"]),
            ("int_web_events", stg["stg_web_events"], cl["int_web_events"]),
            ("int_crm_sales", stg["stg_crm_sales"], cl["int_crm_sales"]),
        ]
    )


def unattributed_paid_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events with no campaign on a channel that has ad spend."""
    return cleaning.unattributed_paid_events(int_web_events(spark, root), int_ad_spend(spark, root))


def orphan_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Campaign ids cited by events that cleaned ad spend does not know."""
    events = cleaning.dedupe_events(read_staged(spark, root, "stg_web_events"))
    return cleaning.orphan_campaign_report(events, int_ad_spend(spark, root))


def purchases_to_deals(spark: SparkSession, root: str) -> DataFrame:
    """One deal-like record per purchasing user, from cleaned events."""
    return marts.purchases_to_deals(int_web_events(spark, root))


# -- marts -----------------------------------------------------------------------
def mart_channel_performance_daily(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Daily spend, traffic, conversions, revenue and ROAS per channel."""
    return _gated_mart(spark, root, "mart_channel_performance_daily", warehouse)


def mart_funnel_conversion(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Page view to signup to purchase conversion per channel."""
    return _gated_mart(spark, root, "mart_funnel_conversion", warehouse)


def mart_customer_acquisition_cost(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Spend, customers with closed deals, their value and CAC per channel."""
    return _gated_mart(spark, root, "mart_customer_acquisition_cost", warehouse)


# -- reports ---------------------------------------------------------------------
def report_spend_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total spend against total revenue for each paid channel."""
    return reports.spend_vs_revenue(daily_mart(spark, root))


def report_overall_roas(spark: SparkSession, root: str) -> DataFrame:
    """Overall ROAS (ratio of sums) per paid channel, best first."""
    return reports.overall_roas(daily_mart(spark, root))


def report_cac_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The CAC mart ranked by cost per customer, cheapest first."""
    return reports.cac_ranking(cac_mart(spark, root))


def report_funnel_percent(spark: SparkSession, root: str) -> DataFrame:
    """The funnel mart as percentages, largest traffic first."""
    return reports.funnel_percent(funnel_mart(spark, root))


def channel_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    """Spend, revenue and ROAS by week and channel, by channel, in total."""
    return reports.channel_rollup(daily_mart(spark, root))


def channel_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period delivery, cost and conversion ratios per channel."""
    return reports.channel_kpis(daily_mart(spark, root))


def rolling_7day_roas(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day spend, revenue and ROAS per channel and day."""
    return reports.rolling_roas(daily_mart(spark, root), 7)


# -- quality -----------------------------------------------------------------------
def staging_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The seven warning-level checks on the staged tables, after saving their summary."""
    folder = new_run_folder(spark, "dq_reports")
    quality.run_checks(staged(spark, root), quality.staging_checks()).write.parquet(f"{folder}/staging_results")
    results = spark.read.parquet(f"{folder}/staging_results")
    pipeline.save_summary(spark, quality.summarize(results, "staging"), f"{folder}/staging")
    return results


def gate_results(spark: SparkSession, root: str) -> DataFrame:
    """The five blocking checks on the cleaned tables."""
    return quality.run_checks(cleaned(spark, root), quality.gate_checks())


def _suite_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Both suite summaries, saved as JSON documents and read back."""
    folder = new_run_folder(spark, "dq_reports")
    s = pipeline.save_summary(
        spark, quality.summarize(staging_quality_checks(spark, root), "staging"), f"{folder}/staging"
    )
    g = pipeline.save_summary(
        spark, quality.summarize(gate_results(spark, root), "gate"), f"{folder}/gate"
    )
    return s.unionByName(g)


def quality_gate(spark: SparkSession, root: str, block: bool = True) -> DataFrame:
    """The gate's five results, after saving the gate summary.

    The summary is written before anything is decided. The job then raises
    ``GateFailedError`` when a check is fatal; with ``block=False`` it returns
    the results all the same, so that the verdict can be inspected.
    """
    folder = new_run_folder(spark, "dq_reports")
    results_path = f"{folder}/gate_results"
    gate_results(spark, root).write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    pipeline.save_summary(spark, quality.summarize(results, "gate"), f"{folder}/gate")
    if block:
        quality.gate(results)
    return results


def dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """Both suite summaries, saved as JSON documents and read back."""
    return _suite_summaries(spark, root)


def dq_check_details(spark: SparkSession, root: str) -> DataFrame:
    """The detail text of every check in both suites."""
    s = staging_quality_checks(spark, root).select(F.lit("staging").alias("stage"), "ordinal", "detail")
    g = gate_results(spark, root).select(F.lit("gate").alias("stage"), "ordinal", "detail")
    return s.unionByName(g)


def report_dq_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed checks on raw data against cleaned data."""
    summaries = _suite_summaries(spark, root)
    return quality.before_after(
        summaries.where("stage = 'staging'"), summaries.where("stage = 'gate'")
    )


# -- the batch run -----------------------------------------------------------------
def elt_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the whole batch and publish its nine tables; their row counts."""
    a, e, c = pipeline.read_raw(spark, root)
    return pipeline.elt_run(spark, a, e, c, _warehouse(spark, warehouse).root).row_counts


def elt_run_from_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the whole batch from delivered CSV and JSON Lines files; the CAC mart.

    Rejected lines go to a quarantine. A fatal gate check fails the run, and
    the tables published before stay.
    """
    wh = _warehouse(spark, warehouse)
    a, e, c = (_parse_and_keep(spark, root, source) for source in loads.ALL_SOURCES)
    pipeline.elt_run(spark, a, e, c, wh.root)
    return wh.read("mart_customer_acquisition_cost")


def register_layers(spark: SparkSession, root: str) -> list[str]:
    """Register the staged, cleaned and mart tables as views by their names."""
    a, e, c = pipeline.read_raw(spark, root)
    layers = pipeline.build_layers(a, e, c)
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    return sorted(layers)


DEFAULT_ANALYST_SQL = """
SELECT m.channel, m.total_spend, m.new_customers, m.cac,
       f.page_views, f.signups, f.purchases,
       (SELECT count(*) FROM int_web_events e WHERE e.utm_channel = m.channel) AS cleaned_events
FROM mart_customer_acquisition_cost m
LEFT JOIN mart_funnel_conversion f ON f.channel = m.channel
"""


def warehouse_sql(
    spark: SparkSession, root: str, query: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Answer ad hoc SQL over the staged, cleaned and mart tables by name.

    With a ``warehouse`` folder, these are the tables last published there.
    Otherwise the nine tables are registered as views over their lazy plans, so
    the query is optimised together with the layers it reads.
    """
    if warehouse:
        Warehouse(spark, warehouse).register_views()
    else:
        register_layers(spark, root)
    return spark.sql(query or DEFAULT_ANALYST_SQL)


# -- behaviour -----------------------------------------------------------------------
def raw_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw web events with their delivery columns, typed."""
    return read_raw_typed(spark, root, "web_events")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct active users and events per day and channel."""
    return behaviour.daily_active_users(int_web_events(spark, root))


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per day and channel."""
    return behaviour.approx_distinct_users_daily(int_web_events(spark, root))


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per campaign and per channel."""
    return behaviour.approx_campaign_reach(int_web_events(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase revenue."""
    return behaviour.approx_revenue_quantiles(int_web_events(spark, root))


def heavy_hitter_users(spark: SparkSession, root: str) -> DataFrame:
    """The twenty users with the most events and their share."""
    return behaviour.heavy_hitter_users(int_web_events(spark, root))


def bot_traffic_flags(spark: SparkSession, root: str) -> DataFrame:
    """Users whose busiest day has too many events for a person."""
    return behaviour.bot_traffic_flags(int_web_events(spark, root))


def event_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly events, users, page views, purchases and revenue."""
    return behaviour.event_volume_by_hour(int_web_events(spark, root))


def cohort_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention by the week users were first seen."""
    return behaviour.cohort_retention_weekly(int_web_events(spark, root))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """First visit to first purchase, bucketed, by first channel."""
    return behaviour.time_to_purchase(int_web_events(spark, root))


def user_funnel_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Users who viewed, then signed up, then purchased, in time order."""
    return behaviour.user_funnel_ordered(int_web_events(spark, root))


def new_vs_returning_purchasers(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchasers split into first-time and returning buyers."""
    return behaviour.new_vs_returning_purchasers(int_web_events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late raw events arrive, per event day."""
    return behaviour.late_arrival_report(raw_web_events(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once and whether copies differ."""
    return behaviour.duplicate_delivery_report(raw_web_events(spark, root))


def top_landing_pages(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most visited landing paths."""
    return behaviour.top_landing_pages(raw_web_events(spark, root))


def sessionize_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user, split at more than 30 minutes of inactivity."""
    return behaviour.sessionize_web_events(int_web_events(spark, root))


def session_metrics_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, bounce rate, depth, duration and conversion by entry channel."""
    return behaviour.session_metrics_by_channel(sessionize_web_events(spark, root))


# -- CRM ---------------------------------------------------------------------------------
def deals_by_lead_source(spark: SparkSession, root: str) -> DataFrame:
    """Open and closed deal counts and values by lead source."""
    return crm.deals_by_lead_source(int_crm_sales(spark, root))


def sales_rep_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The ten reps with the most closed deal value."""
    return crm.sales_rep_leaderboard(int_crm_sales(spark, root))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each user's web purchase revenue against their closed deal value."""
    return crm.revenue_reconciliation(purchases_to_deals(spark, root), int_crm_sales(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime deal value, deal count and tenure per customer."""
    return crm.customer_lifetime_value(int_crm_sales(spark, root), int_web_events(spark, root))


# -- campaigns ------------------------------------------------------------------------------
def campaign_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One descriptive row per campaign."""
    return campaigns.campaign_catalog(int_ad_spend(spark, root))


def campaign_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend, delivery, traffic, conversions and ratios per campaign."""
    return campaigns.campaign_performance_daily(int_ad_spend(spark, root), int_web_events(spark, root))


def funnel_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Page view to signup to purchase conversion per campaign."""
    return campaigns.funnel_by_campaign(int_web_events(spark, root))


def top_campaigns_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten campaigns with the most purchase revenue per channel."""
    return campaigns.top_campaigns_by_revenue(int_web_events(spark, root), int_ad_spend(spark, root))


def spend_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Channel days whose spend departs sharply from the prior two weeks."""
    return campaigns.spend_anomalies(int_ad_spend(spark, root))


# -- profiling -------------------------------------------------------------------------------
def campaign_daily_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Campaign days whose spend departs sharply from the prior two weeks."""
    return campaigns.campaign_daily_anomalies(int_ad_spend(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Purchasing users graded by recency, frequency and revenue."""
    return behaviour.customer_rfm_scores(marts.purchases_to_deals(int_web_events(spark, root)))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where visitors go from each page, and where they leave."""
    return behaviour.page_flow(raw_web_events(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the raw tables."""
    names = ("ad_spend", "web_events", "crm_sales", "feed_lines")
    return profiling.column_profile({n: read_source(spark, root, n) for n in names})


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each source has yesterday's data as of 2026-04-01."""
    return profiling.source_freshness(
        read_source(spark, root, "ad_spend"),
        read_source(spark, root, "web_events"),
        read_source(spark, root, "crm_sales"),
    )


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart's totals against the cleaned tables' totals."""
    a, e = int_ad_spend(spark, root), int_web_events(spark, root)
    return profiling.mart_reconciliation(a, e, marts.channel_performance_daily(a, e))


# -- attribution -----------------------------------------------------------------------------
def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Closed deal value credited to the first touch in 30 days."""
    return attribution.first_touch(int_crm_sales(spark, root), int_web_events(spark, root))


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Closed deal value credited to the last touch before closing."""
    return attribution.last_touch(int_crm_sales(spark, root), int_web_events(spark, root))


def linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Closed deal value split equally across touches."""
    return attribution.linear(int_crm_sales(spark, root), int_web_events(spark, root))


def time_decay_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Closed deal value split by a seven-day half-life decay."""
    return attribution.time_decay(int_crm_sales(spark, root), int_web_events(spark, root))


def position_based_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Closed deal value split 40-20-40 by touch position."""
    return attribution.position_based(int_crm_sales(spark, root), int_web_events(spark, root))


def shapley_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Conversions and value attributed by Shapley value over channels."""
    return attribution.shapley(int_crm_sales(spark, root), int_web_events(spark, root))


def markov_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Conversions and value attributed by Markov removal effect."""
    return attribution.markov(spark, int_crm_sales(spark, root), int_web_events(spark, root))


def user_channel_paths(spark: SparkSession, root: str) -> DataFrame:
    """Buyers' channel paths with their deal counts and value."""
    return attribution.channel_paths(int_crm_sales(spark, root), int_web_events(spark, root))


def cac_last_touch(spark: SparkSession, root: str) -> DataFrame:
    """CAC per channel with spend, each buyer counted once by last touch."""
    return attribution.cac_last_touch(
        int_ad_spend(spark, root), int_crm_sales(spark, root), int_web_events(spark, root)
    )


def attribution_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Attributed value per channel under five models, with the spread."""
    return attribution.compare_models(int_crm_sales(spark, root), int_web_events(spark, root))


# -- raw feeds, loads and merges ------------------------------------------------------------
def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw delivery lines."""
    return read_source(spark, root, "feed_lines")


def _parse_and_keep(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Parse one source's delivered files; write loaded rows and quarantine."""
    folder = new_run_folder(spark, f"load_{source}")
    parsed_path = f"{folder}/parsed"
    feeds.parse_source(feed_lines(spark, root), source).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    feeds.quarantined(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return feeds.accepted(parsed)


def load_ad_spend_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed ad spend rows from the delivered CSV files; bad lines quarantined."""
    return _parse_and_keep(spark, root, "ad_spend")


def load_web_events_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Typed web events from the delivered JSON Lines; bad lines quarantined."""
    return _parse_and_keep(spark, root, "web_events")


def load_crm_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed CRM deal rows from the delivered CSV files; bad lines quarantined."""
    return _parse_and_keep(spark, root, "crm_sales")


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: line counts, repeats, header drift, rejected lines."""
    return feeds.file_audit(feed_lines(spark, root))


def _initial_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Starting ad spend, event and deal tables for a delivery load."""
    deals = read_raw_typed(spark, root, "crm_sales").select(*loads.DEAL_COLUMNS)
    return {"ad_spend": int_ad_spend(spark, root), "events": int_web_events(spark, root), "deals": deals}


def _delivery(spark: SparkSession, root: str, sources: tuple[str, ...], warehouse: str | None) -> Warehouse:
    """Run a ledgered delivery load of the given sources."""
    wh = _warehouse(spark, warehouse)
    loads.load_delivery(spark, wh, feed_lines(spark, root), _initial_tables(spark, root), sources=sources)
    return wh


def ad_spend_delivery_merge(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cleaned ad spend with the delivered ad spend upserted by campaign and day."""
    return _delivery(spark, root, ("ad_spend",), warehouse).read(loads.DeliveryTables().ad_spend)


def incremental_event_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cleaned events with the delivered events appended once per event_id."""
    return _delivery(spark, root, ("web_events",), warehouse).read(loads.DeliveryTables().events)


def crm_deal_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One current version of every deal from the table and the delivery."""
    return _delivery(spark, root, ("crm_sales",), warehouse).read(loads.DeliveryTables().deals)


def load_feed_delivery(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every delivered file once and report each file's status."""
    wh = _warehouse(spark, warehouse)
    return loads.load_delivery(spark, wh, feed_lines(spark, root), _initial_tables(spark, root))


def _started(spark: SparkSession, root: str, warehouse: str | None) -> Warehouse:
    """A warehouse that holds the cleaned tables and the daily mart."""
    wh = _warehouse(spark, warehouse)
    refresh.start(wh, int_ad_spend(spark, root), int_web_events(spark, root))
    return wh


def refresh_daily_mart(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The stored daily mart after the delivery; only days that the delivery changes are rewritten."""
    return refresh.apply_delivery(_started(spark, root, warehouse), feed_lines(spark, root))


def mart_restatements(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Figures of the stored daily mart that the latest delivery changed, old and new."""
    wh = _started(spark, root, warehouse)
    refresh.apply_delivery(wh, feed_lines(spark, root))
    *_, before, after = [None, *wh.states(refresh.LATEST)]
    return refresh.restatements(after if before is None else before, after)


def crm_deal_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each CRM deal with its period of validity."""
    delivered = feeds.accepted(feeds.parse_source(feed_lines(spark, root), "crm_sales"))
    return crm.deal_history(read_raw_typed(spark, root, "crm_sales"), delivered)


def sales_book_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Open and closed deals and their value as known at the end of each day."""
    return crm.sales_book_by_day(stored(crm_deal_history(spark, root), "deal_history"))


def repair_event_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Channel and campaign of every event, recovered from misspelt tags and landing URLs."""
    return repair.repair_attribution(read_raw_typed(spark, root, "web_events"), int_ad_spend(spark, root))


def erase_user_data(
    spark: SparkSession, root: str, user_ids: tuple[int, ...] = (7,), warehouse: str | None = None
) -> DataFrame:
    """Erase users from the stored staged and cleaned tables, and count what remains."""
    wh = _warehouse(spark, warehouse)
    spend = int_ad_spend(spark, root)
    if not set(erasure.TABLES) <= wh.published().keys():
        layers = {**staged(spark, root), **cleaned(spark, root)}
        wh.commit({name: wh.stage_table(layers[name], name) for name in erasure.TABLES})
    return erasure.erase_users(wh, spend, user_ids)


# -- exports -------------------------------------------------------------------------------
def export_ad_spend_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned ad spend as headered CSV and read it back by header name."""
    path = f"{new_run_folder(spark, 'export')}/ad_spend_csv"
    loads.write_csv(int_ad_spend(spark, root), path)
    return loads.read_csv_by_header(spark, path, STAGING_COLUMNS["stg_ad_spend"])


def export_web_events_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned events as strict JSON Lines and read them back."""
    path = f"{new_run_folder(spark, 'export')}/web_events_jsonl"
    loads.write_jsonl(int_web_events(spark, root), path)
    schema = ", ".join(f"`{n}` {t}" for n, t in STAGING_COLUMNS["stg_web_events"])
    return loads.read_jsonl(spark, path, schema)


# -- predictive jobs ---------------------------------------------------------------------------
def purchase_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Each user's chance to purchase after the cutoff, from behaviour before it.

    Also reports the area under the ROC curve against the realised labels,
    written under the work folder and printed. The cleaned tables are stored
    once, as features, labels and the report all read them.
    """
    events = stored(int_web_events(spark, root), "int_web_events")
    deals = stored(int_crm_sales(spark, root), "int_crm_sales")
    folder = new_run_folder(spark, "propensity")
    scores_path = f"{folder}/scores"
    models.purchase_propensity(events, deals).write.mode("overwrite").parquet(scores_path)
    scores = spark.read.parquet(scores_path)
    auc = models.roc_auc(scores, models.purchase_labels(events, models.PROPENSITY_CUTOFF, None))
    spark.createDataFrame([(auc,)], "area_under_roc double").write.mode("overwrite").json(f"{folder}/report")
    print(f"purchase_propensity_model: area under ROC = {auc:.4f}")
    return scores


def deal_close_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance and expected value of each open deal closing within 30 days."""
    deals = read_raw_typed(spark, root, "crm_sales")
    as_of = deals.agg(F.max("synced_at")).first()[0]
    return models.deal_close_forecast(deals, int_web_events(spark, root), as_of)


def channel_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchase revenue per channel for the week after the history."""
    return models.channel_revenue_forecast(daily_mart(spark, root))


def marketing_mix_model(spark: SparkSession, root: str) -> DataFrame:
    """Channel response to adstocked spend and incremental return."""
    return models.marketing_mix_model(daily_mart(spark, root))


def budget_reallocation(spark: SparkSession, root: str) -> DataFrame:
    """The paid budget split that maximises modelled revenue."""
    return models.budget_reallocation(marketing_mix_model(spark, root))


# -- single-operator jobs ---------------------------------------------------------------------
# Each runs one building block of the pipeline over the whole tables, so it
# can be inspected, timed and tested on its own.
def stg_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    """Staged ad spend: every raw row, seven columns, fixed types."""
    return read_staged(spark, root, "stg_ad_spend")


def stg_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged web events: every raw row, seven columns, fixed types."""
    return read_staged(spark, root, "stg_web_events")


def stg_crm_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staged CRM deals: every raw row, six columns, fixed types."""
    return read_staged(spark, root, "stg_crm_sales")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staged ad spend written as headered CSV, then scanned binding by name."""
    path = f"{new_run_folder(spark, 'csv')}/stg_ad_spend"
    loads.write_csv(stg_ad_spend(spark, root), path)
    return loads.read_csv_by_header(spark, path, STAGING_COLUMNS["stg_ad_spend"])


def jsonl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staged web events written as JSON Lines, then scanned with a schema."""
    path = f"{new_run_folder(spark, 'jsonl')}/stg_web_events"
    loads.write_jsonl(stg_web_events(spark, root), path)
    schema = ", ".join(f"`{n}` {t}" for n, t in STAGING_COLUMNS["stg_web_events"])
    return loads.read_jsonl(spark, path, schema)


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored table twice under one name; readers see the newest."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.replace(stg_crm_sales(spark, root).limit(0), "stg_crm_sales")
    wh.replace(stg_crm_sales(spark, root), "stg_crm_sales")
    return wh.read("stg_crm_sales")


def dq_report_json(spark: SparkSession, root: str) -> DataFrame:
    """Both suite summaries saved as JSON documents and read back."""
    return dq_summary(spark, root)


def drop_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged ad spend rows with spend >= 0 (NULL and negatives dropped)."""
    return cleaning.drop_invalid_spend(stg_ad_spend(spark, root))


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Staged web events, one whole row per event_id."""
    return cleaning.dedupe_events(stg_web_events(spark, root))


def null_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staged events with campaign ids unknown to cleaned ad spend set to NULL."""
    return orphans.null_orphan_keys(stg_web_events(spark, root), "utm_campaign_id", int_ad_spend(spark, root), "campaign_id")


def flag_missing(spark: SparkSession, root: str) -> DataFrame:
    """Staged deals with ``is_open_deal`` marking a NULL close date."""
    return cleaning.flag_open_deals(stg_crm_sales(spark, root))


def filter_paid_channels(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart rows of the four paid channels, spelled exactly."""
    return reports.filter_channels(daily_mart(spark, root))


def join_full_outer(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend aligned with daily events on (date, channel), both sides kept."""
    return daily_mart(spark, root)


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Closed deals joined to their buyers' purchases per channel.

    One row per (user, channel): the buyer's purchase count there and the
    value of their closed deals; pairing each deal with each purchase would
    multiply rows, so the pairs are represented by the count.
    """
    return marts.deal_purchase_pairs(int_web_events(spark, root), int_crm_sales(spark, root))


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Channels with spend, left-joined to their customers (zero when none)."""
    return cac_mart(spark, root)


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events whose channel appears in cleaned ad spend."""
    ads = int_ad_spend(spark, root).select(F.col("channel").alias("_ch")).distinct()
    events = int_web_events(spark, root)
    return events.join(ads, events["utm_channel"] == ads["_ch"], "left_semi")


def join_anti_null_aware(spark: SparkSession, root: str) -> DataFrame:
    """Staged events whose campaign id is NOT IN staged ad spend's ids."""
    marked = orphans.mark_orphans(stg_web_events(spark, root), "utm_campaign_id", stg_ad_spend(spark, root), "campaign_id")
    return marked.where("_orphan").drop("_orphan")


def agg_grouped_sum(spark: SparkSession, root: str) -> DataFrame:
    """Spend, impressions and clicks summed per (date, channel)."""
    return marts.daily_spend(int_ad_spend(spark, root))


def agg_conditional_count(spark: SparkSession, root: str) -> DataFrame:
    """Page views, signups, purchases and purchase revenue per (day, channel)."""
    return marts.daily_events(int_web_events(spark, root))


def agg_conditional_sum(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue per channel; 0 where a channel has no purchases."""
    return int_web_events(spark, root).groupBy(F.col("utm_channel").alias("channel")).agg(
        sum_type_revenue("event_type", "revenue").alias("revenue")
    )


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per channel, and in total (channel NULL)."""
    ev = int_web_events(spark, root)
    per_channel = ev.groupBy(F.col("utm_channel").alias("channel"), F.lit("channel").alias("level")).agg(
        F.count_distinct("user_id").cast("long").alias("users")
    )
    total = ev.agg(F.count_distinct("user_id").cast("long").alias("users")).select(
        F.lit(None).cast("string").alias("channel"), F.lit("total").alias("level"), "users"
    )
    return per_channel.unionByName(total)


def agg_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every staged, cleaned and mart table."""
    a, e, c = pipeline.read_raw(spark, root)
    return pipeline.row_counts(pipeline.build_layers(a, e, c))


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct campaign ids of cleaned ad spend."""
    return int_ad_spend(spark, root).select("campaign_id").distinct()


def check_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of event_id on the staged events."""
    return quality.run_checks(staged(spark, root), [quality.Uniqueness("stg_web_events", "event_id")])


def check_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of clicks on staged ad spend, threshold 2%."""
    return quality.run_checks(staged(spark, root), [quality.Completeness("stg_ad_spend", "clicks", 0.02)])


def check_value_range(spark: SparkSession, root: str) -> DataFrame:
    """Spend at least 0 on staged ad spend."""
    return quality.run_checks(staged(spark, root), [quality.ValueRange("stg_ad_spend", "spend", min_value=0)])


def check_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Staged events' campaign ids against staged ad spend, NOT IN semantics."""
    check = quality.ReferentialIntegrity("stg_web_events", "utm_campaign_id", "stg_ad_spend", "campaign_id")
    return quality.run_checks(staged(spark, root), [check])


def check_severity(spark: SparkSession, root: str) -> DataFrame:
    """The staging suite evaluated at both severities; fatal only for 'fail'."""
    warn = quality.run_checks(staged(spark, root), quality.staging_checks())
    fail = quality.run_checks(
        staged(spark, root), [quality.with_severity(c, "fail") for c in quality.staging_checks()]
    )
    return warn.unionByName(fail)


def dq_staging_suite(spark: SparkSession, root: str) -> DataFrame:
    """The seven warning-level checks on the staged tables."""
    return staging_quality_checks(spark, root)


def dq_gate_suite(spark: SparkSession, root: str) -> DataFrame:
    """The five blocking checks on the cleaned tables."""
    return gate_results(spark, root)


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    """Save the gate summary, then report whether publication may proceed.

    One row: the stage, the number of fatal checks and ``publish``, true
    only when there are none. ``quality.gate`` raises on the same verdict.
    """
    results = quality_gate(spark, root, block=False)
    return results.agg(F.count_if("fatal").cast("long").alias("fatal_failures")).select(
        F.lit("gate").alias("stage"), "fatal_failures", (F.col("fatal_failures") == 0).alias("publish")
    )


def elt_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch into a fresh warehouse; the tables' row counts."""
    return elt_run(spark, root)


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart in (date, channel) order, NULLs last, with its position."""
    daily = daily_mart(spark, root)
    order = [F.asc_nulls_last("date"), F.asc_nulls_last("channel")]
    order += [F.asc_nulls_last(c) for c in daily.columns if c not in ("date", "channel")]
    return ranks.with_running_count(daily, order, "position")


def fn_casts(spark: SparkSession, root: str) -> DataFrame:
    """Raw ad spend cast strictly to the staged types, by column name."""
    return stg_ad_spend(spark, root)


def fn_day_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events counted per calendar day of their timestamp."""
    return int_web_events(spark, root).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("events")
    )


def fn_safe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Guarded ratios per channel: ROAS (positive spend) and conversion rates."""
    return channel_kpis(spark, root)


def fn_null_handling(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart measures with missing sides defaulted to 0."""
    return daily_mart(spark, root)


def fn_concat_key(spark: SparkSession, root: str) -> DataFrame:
    """Staged ad spend with its composite key, NULL when a part is NULL."""
    return stg_ad_spend(spark, root).withColumn("campaign_day_key", concat_key("campaign_id", "date"))


def fn_format_values(spark: SparkSession, root: str) -> DataFrame:
    """CAC per channel with money and rates formatted for a report."""
    cac = cac_mart(spark, root)
    funnel = funnel_mart(spark, root).select("channel", "signup_to_purchase_rate")
    return cac.join(funnel, "channel", "left").select(
        "channel",
        money_text("total_spend").alias("total_spend_text"),
        money_text("cac").alias("cac_text"),
        percent_text("signup_to_purchase_rate").alias("signup_to_purchase_text"),
    )


# -- reference SQL for the single-operator jobs ------------------------------------------------
_MART_COLUMNS = "spend, impressions, clicks, page_views, signups, purchases, revenue, roas"


FN_CONCAT_KEY_SQL = f"""WITH {cleaning.STAGED_SQL}
SELECT *, campaign_id || CAST(date AS VARCHAR) AS campaign_day_key FROM stg_ad_spend"""


def _single_check_sql(suite_sql: str, ordinal: int, severity: str) -> str:
    fatal = "NOT passed" if severity == "fail" else "false"
    return f"""SELECT 1 AS ordinal, check_name, table_name, passed, '{severity}' AS severity, n_violations,
       detail, {fatal} AS fatal
FROM ({suite_sql}) WHERE ordinal = {ordinal}"""


CHECK_UNIQUENESS_SQL = _single_check_sql(quality.STAGING_QUALITY_CHECKS_SQL, 4, "fail")
CHECK_COMPLETENESS_SQL = _single_check_sql(quality.STAGING_QUALITY_CHECKS_SQL, 2, "warn")
CHECK_VALUE_RANGE_SQL = _single_check_sql(quality.STAGING_QUALITY_CHECKS_SQL, 3, "fail")
CHECK_REFERENTIAL_INTEGRITY_SQL = _single_check_sql(quality.STAGING_QUALITY_CHECKS_SQL, 5, "warn")

CHECK_SEVERITY_SQL = f"""SELECT * FROM ({quality.STAGING_QUALITY_CHECKS_SQL})
UNION ALL
SELECT ordinal, check_name, table_name, passed, 'fail', n_violations, detail, NOT passed
FROM ({quality.STAGING_QUALITY_CHECKS_SQL})"""

DQ_GATE_SQL = f"""SELECT 'gate' AS stage, count(*) FILTER (WHERE fatal) AS fatal_failures,
       count(*) FILTER (WHERE fatal) = 0 AS publish
FROM ({quality.GATE_RESULTS_SQL})"""
