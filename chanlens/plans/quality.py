"""Data-quality checks, suites, summaries and the publication gate.

A check is a small immutable description. A suite evaluates many checks
with as few scans as possible: the checks that read the same table share
one aggregate, and each check becomes one row of a results DataFrame with
``ordinal, check_name, table_name, passed, severity, n_violations, detail,
fatal``. ``fatal`` means the check failed with severity ``fail``.

Check kinds:

* ``Uniqueness``: violations = rows minus distinct non-NULL keys, so keys
  1, 1, 1 give 2 and every NULL key counts. The key may be an expression.
* ``Completeness``: violations = NULLs; passes when NULLs / rows is at most
  the threshold (an empty table has rate 0).
* ``ValueRange``: values strictly outside optional bounds; NULL never
  violates and no bounds means a pass.
* ``ReferentialIntegrity``: child rows whose key has no parent, under SQL
  ``NOT IN`` (one NULL parent key hides every orphan) unless ``strict``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlens.functions.text import percent_text
from chanlens.operators.orphans import mark_orphans
from chanlens.plans.cleaning import CLEANED_SQL

RESULT_COLUMNS = [
    "ordinal",
    "check_name",
    "table_name",
    "passed",
    "severity",
    "n_violations",
    "detail",
    "fatal",
]


class GateFailedError(RuntimeError):
    """Raised when a blocking check fails; nothing downstream may publish."""


@dataclass(frozen=True)
class Uniqueness:
    table: str
    key: str  # a column name or SQL expression, e.g. "campaign_id || date"
    severity: str = "fail"

    @property
    def name(self) -> str:
        return f"uniqueness({self.key})"


@dataclass(frozen=True)
class Completeness:
    table: str
    column: str
    max_null_rate: float = 0.0
    severity: str = "warn"

    @property
    def name(self) -> str:
        return f"completeness({self.column})"


@dataclass(frozen=True)
class ValueRange:
    table: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    severity: str = "fail"

    @property
    def name(self) -> str:
        return f"value_range({self.column})"


@dataclass(frozen=True)
class ReferentialIntegrity:
    table: str
    column: str
    parent_table: str
    parent_column: str
    severity: str = "warn"
    allow_null: bool = True
    strict: bool = False

    @property
    def name(self) -> str:
        return (
            f"referential_integrity({self.table}.{self.column} -> "
            f"{self.parent_table}.{self.parent_column})"
        )


Check = Uniqueness | Completeness | ValueRange | ReferentialIntegrity


def _key_expr(key: str) -> Column:
    # "a || b" concatenates text, NULL when any part is NULL; dates render
    # as yyyy-MM-dd.
    parts = [p.strip() for p in key.split("||")]
    if len(parts) == 1:
        return F.expr(parts[0])
    return F.concat(*[F.expr(p).cast("string") for p in parts])


def _range_violation(check: ValueRange) -> Column:
    c = F.col(check.column)
    cond = F.lit(False)
    if check.min_value is not None:
        cond = cond | (c < F.lit(check.min_value))
    if check.max_value is not None:
        cond = cond | (c > F.lit(check.max_value))
    return F.count_if(cond)


def _row(ordinal: int, check: Check, passed: Column, n: Column, detail: Column) -> Column:
    return F.struct(
        F.lit(ordinal).cast("int").alias("ordinal"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.table).alias("table_name"),
        passed.alias("passed"),
        F.lit(check.severity).alias("severity"),
        n.cast("long").alias("n_violations"),
        detail.alias("detail"),
        (~passed & F.lit(check.severity == "fail")).alias("fatal"),
    )


def _table_results(df: DataFrame, checks: list[tuple[int, Check]]) -> DataFrame:
    """Evaluate the checks on one table with one fused aggregate."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, check) in enumerate(checks):
        if isinstance(check, Uniqueness):
            aggs.append(F.count_distinct(_key_expr(check.key)).alias(f"_m{i}"))
        elif isinstance(check, Completeness):
            aggs.append(F.count_if(F.col(check.column).isNull()).alias(f"_m{i}"))
        elif isinstance(check, ValueRange):
            aggs.append(_range_violation(check).alias(f"_m{i}"))
    stats = df.agg(*aggs)
    rows = F.col("_rows").cast("long")
    structs = []
    for i, (ordinal, check) in enumerate(checks):
        m = F.col(f"_m{i}").cast("long")
        if isinstance(check, Uniqueness):
            n = rows - m
            passed = n == 0
            detail = F.when(passed, F.lit("no duplicates")).otherwise(
                F.format_string(f"%d duplicate {check.key} value(s) out of %d rows", n, rows)
            )
        elif isinstance(check, Completeness):
            n = m
            rate = F.when(rows > 0, n / rows).otherwise(F.lit(0.0))
            passed = rate <= F.lit(float(check.max_null_rate))
            detail = F.concat(
                n.cast("string"),
                F.lit("/"),
                rows.cast("string"),
                F.lit(" nulls ("),
                percent_text(rate),
                F.lit("), threshold "),
                percent_text(F.lit(float(check.max_null_rate))),
            )
        else:
            n = m
            passed = n == 0
            bounds = f"[{check.min_value}, {check.max_value}]"
            detail = F.when(passed, F.lit("all values in range")).otherwise(
                F.concat(n.cast("string"), F.lit(f" row(s) outside {bounds}"))
            )
        structs.append(_row(ordinal, check, passed, n, detail))
    return stats.select(F.inline(F.array(*structs)))


def _integrity_results(
    child: DataFrame, parent: DataFrame, ordinal: int, check: ReferentialIntegrity
) -> DataFrame:
    marked = mark_orphans(
        child.select(check.column),
        check.column,
        parent.select(check.parent_column),
        check.parent_column,
        flag="_orphan",
        allow_null=check.allow_null,
        strict=check.strict,
    )
    stats = marked.agg(F.count_if("_orphan").cast("long").alias("_n"))
    n = F.col("_n")
    passed = n == 0
    detail = F.when(passed, F.lit("all references resolve")).otherwise(
        F.concat(
            n.cast("string"),
            F.lit(
                f" orphan reference(s) with no matching {check.parent_table}.{check.parent_column}"
            ),
        )
    )
    return stats.select(F.inline(F.array(_row(ordinal, check, passed, n, detail))))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` (numbered from 1 in list order) on named tables.

    Returns a lazy DataFrame of results; checks on the same table share one
    scan and one aggregate.
    """
    by_table: dict[str, list[tuple[int, Check]]] = {}
    parts: list[DataFrame] = []
    for ordinal, check in enumerate(checks, start=1):
        if isinstance(check, ReferentialIntegrity):
            parts.append(
                _integrity_results(
                    tables[check.table], tables[check.parent_table], ordinal, check
                )
            )
        else:
            by_table.setdefault(check.table, []).append((ordinal, check))
    for table, items in by_table.items():
        parts.append(_table_results(tables[table], items))
    return reduce(DataFrame.unionByName, parts).select(*RESULT_COLUMNS)


def with_severity(check: Check, severity: str) -> Check:
    """The same check with another severity."""
    return replace(check, severity=severity)


def staging_checks() -> list[Check]:
    """Seven warning-level checks on the staged raw tables."""
    return [
        Uniqueness("stg_ad_spend", "campaign_id || date", severity="warn"),
        Completeness("stg_ad_spend", "clicks", max_null_rate=0.02, severity="warn"),
        ValueRange("stg_ad_spend", "spend", min_value=0, severity="warn"),
        Uniqueness("stg_web_events", "event_id", severity="warn"),
        ReferentialIntegrity(
            "stg_web_events", "utm_campaign_id", "stg_ad_spend", "campaign_id", severity="warn"
        ),
        Uniqueness("stg_crm_sales", "deal_id", severity="warn"),
        Completeness("stg_crm_sales", "close_date", max_null_rate=0.0, severity="warn"),
    ]


def gate_checks() -> list[Check]:
    """Five blocking checks on the cleaned tables."""
    return [
        Uniqueness("int_ad_spend", "campaign_id || date", severity="fail"),
        Uniqueness("int_web_events", "event_id", severity="fail"),
        Uniqueness("int_crm_sales", "deal_id", severity="fail"),
        ReferentialIntegrity(
            "int_web_events", "utm_campaign_id", "int_ad_spend", "campaign_id", severity="fail"
        ),
        ValueRange("int_ad_spend", "spend", min_value=0, severity="fail"),
    ]


DETAIL_FIELDS = ["check", "table", "passed", "severity", "n_violations", "detail"]


def summarize(results: DataFrame, stage: str) -> DataFrame:
    """One record per suite: counts and every check in ordinal order."""
    detail = F.struct(
        F.col("ordinal"),
        F.struct(
            F.col("check_name").alias("check"),
            F.col("table_name").alias("table"),
            F.col("passed"),
            F.col("severity"),
            F.col("n_violations"),
            F.col("detail"),
        ).alias("d"),
    )
    return results.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).cast("long").alias("total_checks"),
        F.count_if("passed").cast("long").alias("passed"),
        F.count_if(~F.col("passed")).cast("long").alias("failed"),
        F.count_if("fatal").cast("long").alias("fatal_failures"),
        F.transform(F.sort_array(F.collect_list(detail)), lambda x: x["d"]).alias("details"),
    )


def before_after(staging_summary: DataFrame, gate_summary: DataFrame) -> DataFrame:
    """Passed, failed and total checks for the raw and cleaned stages."""
    return staging_summary.unionByName(gate_summary).select(
        "stage",
        "passed",
        "failed",
        F.col("total_checks").alias("total"),
    )


def gate(results: DataFrame) -> int:
    """Raise ``GateFailedError`` when any result is fatal; else return 0.

    Collects one count, not the results.
    """
    fatal = results.agg(F.count_if("fatal").alias("n")).first()["n"]
    if fatal:
        raise GateFailedError(f"quality gate failed: {fatal} fatal check(s)")
    return 0


# -- reference SQL ------------------------------------------------------------------------
# DuckDB SQL stating the results of both suites, over the raw tables.


def _suite_sql(prefix: str, severity: str) -> str:
    ad, ev, cr = f"{prefix}_ad_spend", f"{prefix}_web_events", f"{prefix}_crm_sales"
    fatal = "true" if severity == "fail" else "false"

    def uniq(ordinal: int, table: str, key: str, expr: str) -> str:
        return f"""SELECT {ordinal} AS ordinal, 'uniqueness({key})' AS check_name, '{table}' AS table_name,
               count(*) - count(DISTINCT {expr}) AS n_violations,
               CASE WHEN count(*) - count(DISTINCT {expr}) = 0 THEN 'no duplicates'
                    ELSE (count(*) - count(DISTINCT {expr})) || ' duplicate {key} value(s) out of '
                         || count(*) || ' rows' END AS detail,
               count(*) - count(DISTINCT {expr}) = 0 AS passed
        FROM {table}"""

    def complete(ordinal: int, table: str, col: str, threshold: float) -> str:
        rate = f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE {col} IS NULL) / count(*) END"
        return f"""SELECT {ordinal}, 'completeness({col})', '{table}',
               count(*) FILTER (WHERE {col} IS NULL),
               (count(*) FILTER (WHERE {col} IS NULL)) || '/' || count(*) || ' nulls ('
                 || printf('%.1f', ({rate}) * 100) || '%), threshold ' || printf('%.1f', {threshold} * 100) || '%',
               ({rate}) <= {threshold}
        FROM {table}"""

    def spend_range(ordinal: int) -> str:
        return f"""SELECT {ordinal}, 'value_range(spend)', '{ad}', count(*) FILTER (WHERE spend < 0),
               CASE WHEN count(*) FILTER (WHERE spend < 0) = 0 THEN 'all values in range'
                    ELSE count(*) FILTER (WHERE spend < 0) || ' row(s) outside [0, None]' END,
               count(*) FILTER (WHERE spend < 0) = 0
        FROM {ad}"""

    def refs(ordinal: int) -> str:
        n = (
            f"(SELECT count(*) FROM {ev} WHERE utm_campaign_id IS NOT NULL "
            f"AND utm_campaign_id NOT IN (SELECT DISTINCT campaign_id FROM {ad}))"
        )
        return f"""SELECT {ordinal}, 'referential_integrity({ev}.utm_campaign_id -> {ad}.campaign_id)', '{ev}',
               {n}, CASE WHEN {n} = 0 THEN 'all references resolve'
                         ELSE {n} || ' orphan reference(s) with no matching {ad}.campaign_id' END,
               {n} = 0"""

    key = "campaign_id || date"
    key_expr = "campaign_id || CAST(date AS VARCHAR)"
    if prefix == "stg":
        parts = [
            uniq(1, ad, key, key_expr),
            complete(2, ad, "clicks", 0.02),
            spend_range(3),
            uniq(4, ev, "event_id", "event_id"),
            refs(5),
            uniq(6, cr, "deal_id", "deal_id"),
            complete(7, cr, "close_date", 0.0),
        ]
    else:
        parts = [
            uniq(1, ad, key, key_expr),
            uniq(2, ev, "event_id", "event_id"),
            uniq(3, cr, "deal_id", "deal_id"),
            refs(4),
            spend_range(5),
        ]
    union = "\nUNION ALL\n".join(parts)
    return f"""r AS ({union}),
{prefix}_results AS (
  SELECT CAST(ordinal AS INTEGER) AS ordinal, check_name, table_name, passed, '{severity}' AS severity,
         CAST(n_violations AS BIGINT) AS n_violations, detail, (NOT passed) AND {fatal} AS fatal
  FROM r)"""


STAGING_QUALITY_CHECKS_SQL = f"WITH {CLEANED_SQL}, {_suite_sql('stg', 'warn')} SELECT * FROM stg_results"

GATE_RESULTS_SQL = f"WITH {CLEANED_SQL}, {_suite_sql('int', 'fail')} SELECT * FROM int_results"

DQ_CHECK_DETAILS_SQL = f"""WITH {CLEANED_SQL}, {_suite_sql('stg', 'warn')}
SELECT 'staging' AS stage, ordinal, detail FROM stg_results
UNION ALL
SELECT 'gate', ordinal, detail FROM ({GATE_RESULTS_SQL})"""

REPORT_DQ_BEFORE_AFTER_SQL = f"""
SELECT 'staging' AS stage, count(*) FILTER (WHERE passed) AS passed, count(*) FILTER (WHERE NOT passed) AS failed,
       count(*) AS total
FROM ({STAGING_QUALITY_CHECKS_SQL})
UNION ALL
SELECT 'gate', count(*) FILTER (WHERE passed), count(*) FILTER (WHERE NOT passed), count(*)
FROM ({GATE_RESULTS_SQL})"""


def _summary_sql(stage: str, results_sql: str) -> str:
    return f"""SELECT '{stage}' AS stage, count(*) AS total_checks, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE NOT passed) AS failed, count(*) FILTER (WHERE fatal) AS fatal_failures,
       list({{'check': check_name, 'table': table_name, 'passed': passed, 'severity': severity,
              'n_violations': n_violations, 'detail': detail}} ORDER BY ordinal) AS details
FROM ({results_sql})"""


DQ_SUMMARY_SQL = (
    _summary_sql("staging", STAGING_QUALITY_CHECKS_SQL) + "\nUNION ALL\n" + _summary_sql("gate", GATE_RESULTS_SQL)
)
