"""The batch ELT run: load, warn, clean, build marts, gate, publish.

``build_layers`` composes the lazy plans for every table from three raw
DataFrames. ``elt_run`` materialises them into a warehouse: staged tables
first (read back, so the checks and the cleaning scan Parquet, not the
source again), then the cleaned layer, then the marts. Both DQ summaries
are saved before the gate decides. Only when the gate passes are all nine
tables published in one catalog commit; on a failure the last good tables
stay visible and the run raises.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.plans import cleaning, marts, quality
from chanlens.sources.raw import read_source, stage
from chanlens.sources.warehouse import Warehouse, new_version

#: Tables keyed by a ``date`` column, which ``elt_run`` can write partitioned
#: by date so that readers filtering on dates scan only matching folders.
DATE_KEYED = ("stg_ad_spend", "int_ad_spend", "mart_channel_performance_daily")

STAGED = ["stg_ad_spend", "stg_web_events", "stg_crm_sales"]
CLEANED = ["int_ad_spend", "int_web_events", "int_crm_sales"]
MARTS = [
    "mart_channel_performance_daily",
    "mart_funnel_conversion",
    "mart_customer_acquisition_cost",
]
ALL_TABLES = STAGED + CLEANED + MARTS

log = logging.getLogger("chanlens")

SUMMARY_SCHEMA = (
    "stage string, total_checks bigint, passed bigint, failed bigint, fatal_failures bigint, "
    "details array<struct<check:string,table:string,passed:boolean,severity:string,"
    "n_violations:bigint,detail:string>>"
)


def staged_tables(ad_spend: DataFrame, web_events: DataFrame, crm_sales: DataFrame) -> dict:
    """The three staged tables: every raw row, typed, extra columns dropped."""
    return {
        "stg_ad_spend": stage(ad_spend, "stg_ad_spend"),
        "stg_web_events": stage(web_events, "stg_web_events"),
        "stg_crm_sales": stage(crm_sales, "stg_crm_sales"),
    }


def cleaned_tables(stg: dict) -> dict:
    """The cleaned layer, built from staged tables."""
    int_ad_spend = cleaning.clean_ad_spend(stg["stg_ad_spend"])
    return {
        "int_ad_spend": int_ad_spend,
        "int_web_events": cleaning.clean_web_events(stg["stg_web_events"], int_ad_spend),
        "int_crm_sales": cleaning.clean_crm_sales(stg["stg_crm_sales"]),
    }


def mart_tables(cleaned: dict) -> dict:
    """The three marts, built from the cleaned layer."""
    a, e, c = cleaned["int_ad_spend"], cleaned["int_web_events"], cleaned["int_crm_sales"]
    return {
        "mart_channel_performance_daily": marts.channel_performance_daily(a, e),
        "mart_funnel_conversion": marts.funnel_conversion(e),
        "mart_customer_acquisition_cost": marts.customer_acquisition_cost(a, e, c),
    }


def build_layers(ad_spend: DataFrame, web_events: DataFrame, crm_sales: DataFrame) -> dict:
    """Lazy plans for all nine tables from the raw sources."""
    stg = staged_tables(ad_spend, web_events, crm_sales)
    cleaned = cleaned_tables(stg)
    return {**stg, **cleaned, **mart_tables(cleaned)}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count; one global count each."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def read_raw(spark: SparkSession, raw_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw sources under ``raw_root``."""
    return (
        read_source(spark, raw_root, "ad_spend"),
        read_source(spark, raw_root, "web_events"),
        read_source(spark, raw_root, "crm_sales"),
    )


def save_summary(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Save a one-row suite summary as one JSON document; read it back."""
    summary.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


@dataclass
class RunResult:
    """What a run wrote: row counts, report paths and the catalog commit."""

    row_counts: DataFrame
    staging_report: str
    gate_report: str
    commit: str | None


def elt_run(
    spark: SparkSession,
    ad_spend: DataFrame,
    web_events: DataFrame,
    crm_sales: DataFrame,
    root: str,
    partition_by_date: tuple[str, ...] = (),
) -> RunResult:
    """Run the whole batch into the warehouse at ``root``.

    Raises ``GateFailedError`` after saving both DQ reports when a blocking
    check fails; nothing of this run is then published. Tables named in
    ``partition_by_date`` (see ``DATE_KEYED``) are written partitioned by
    date, one file per day, which pays off once a day's rows fill a file.
    """
    wh = Warehouse(spark, root)
    version = new_version()
    paths: dict[str, str] = {}
    tables: dict[str, DataFrame] = {}

    def materialise(name: str, df: DataFrame) -> DataFrame:
        parts = ["date"] if name in partition_by_date else None
        data = df.repartition("date") if parts else df
        paths[name] = wh.stage_table(data, name, version, partition_by=parts)
        tables[name] = spark.read.parquet(paths[name]).select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in df.schema.fields]
        )
        return tables[name]

    stg = staged_tables(ad_spend, web_events, crm_sales)
    for name in STAGED:
        materialise(name, stg[name])
    staging_results = quality.run_checks(tables, quality.staging_checks())
    staging_report = f"{root}/reports/{version}/dq_staging"
    save_summary(spark, quality.summarize(staging_results, "staging"), staging_report)

    cleaned = cleaned_tables({n: tables[n] for n in STAGED})
    materialise("int_ad_spend", cleaned["int_ad_spend"])
    materialise(
        "int_web_events",
        cleaning.clean_web_events(tables["stg_web_events"], tables["int_ad_spend"]),
    )
    materialise("int_crm_sales", cleaned["int_crm_sales"])
    audit = cleaning.cleaning_audit(
        [(c, tables[s], tables[c]) for s, c in zip(STAGED, CLEANED)]
    ).collect()
    for row in audit:
        log.info("%s: %d rows before, %d after, %d removed", *row)
    unattributed = cleaning.unattributed_paid_events(tables["int_web_events"], tables["int_ad_spend"]).first()[0]
    log.info("unattributed paid events: %d", unattributed)
    built = mart_tables({n: tables[n] for n in CLEANED})

    # The gate runs before the marts are published: the verdict is the same,
    # and a failure leaves the last good marts in place.
    gate_results = quality.run_checks(tables, quality.gate_checks())
    gate_report = f"{root}/reports/{version}/dq_gate"
    gate_summary = save_summary(spark, quality.summarize(gate_results, "gate"), gate_report)
    fatal = gate_summary.first()["fatal_failures"]
    if fatal:
        raise quality.GateFailedError(
            f"quality gate failed: {fatal} fatal check(s); reports saved under {root}/reports/{version}"
        )
    for name in MARTS:
        materialise(name, built[name])
    commit = wh.commit(paths)
    return RunResult(row_counts({n: tables[n] for n in ALL_TABLES}), staging_report, gate_report, commit)


def load_staging(
    spark: SparkSession, ad_spend: DataFrame, web_events: DataFrame, crm_sales: DataFrame, root: str
) -> DataFrame:
    """Replace the three staged tables and report their row counts."""
    wh = Warehouse(spark, root)
    stg = staged_tables(ad_spend, web_events, crm_sales)
    version = new_version()
    paths = {name: wh.stage_table(stg[name], name, version) for name in STAGED}
    wh.commit(paths)
    parts = [
        spark.read.parquet(paths[name])
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in STAGED
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- reference SQL --------------------------------------------------------------------
# DuckDB SQL stating the staged row counts, over the raw tables.
LOAD_STAGING_SQL = """
SELECT 'stg_ad_spend' AS table_name, count(*) AS row_count FROM ad_spend
UNION ALL SELECT 'stg_web_events', count(*) FROM web_events
UNION ALL SELECT 'stg_crm_sales', count(*) FROM crm_sales"""
