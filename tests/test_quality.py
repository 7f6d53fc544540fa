"""Data-quality checks on small tables, including NULL and empty cases."""

from __future__ import annotations

import pytest

from chanlens.plans import quality
from chanlens.plans.quality import Completeness, ReferentialIntegrity, Uniqueness, ValueRange


def run(spark, tables: dict, check):
    dfs = {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}
    return quality.run_checks(dfs, [check]).first().asDict()


def ints(values, name="id"):
    return ([(v,) for v in values], f"{name} int")


def spend_days(*keys):
    """Campaign days; the date is text, as keys are compared as text."""
    return {"spend": (list(keys), "campaign_id string, date string")}


@pytest.mark.parametrize(
    "keys, surplus",
    [
        ([("GO", "05"), ("GO", "06"), ("TI", "05")], 0),
        ([("GO", "05"), ("GO", "05"), ("GO", "05"), ("TI", "05")], 2),
        ([("GO", "05"), ("GO", None), (None, "05")], 2),
        ([], 0),
    ],
)
def test_campaign_days_are_unique(spark, keys, surplus):
    found = run(spark, spend_days(*keys), Uniqueness("spend", "campaign_id || date"))
    assert (found["n_violations"], found["passed"]) == (surplus, not surplus)
    text = f"{surplus} duplicate campaign_id || date value(s) out of {len(keys)} rows" if surplus else "no duplicates"
    assert found["detail"] == text


@pytest.mark.parametrize("nulls, rows, passed", [(1, 50, True), (2, 50, False), (0, 50, True), (50, 50, False), (0, 0, True)])
def test_two_percent_of_clicks_may_be_missing(spark, nulls, rows, passed):
    clicks = ints([None] * nulls + [3] * (rows - nulls), "clicks")
    found = run(spark, {"spend": clicks}, Completeness("spend", "clicks", 0.02))
    assert (found["n_violations"], found["passed"]) == (nulls, passed)
    assert found["detail"] == f"{nulls}/{rows} nulls ({nulls / max(rows, 1):.1%}), threshold 2.0%"


def test_only_values_beyond_the_limits_violate(spark):
    spend = ([(v,) for v in (-0.01, 0.0, None, 7.5, 9.0, 9.01)], "amount double")
    below = run(spark, {"spend": spend}, ValueRange("spend", "amount", 0))
    assert (below["n_violations"], below["detail"]) == (1, "1 row(s) outside [0, None]")
    assert run(spark, {"spend": spend}, ValueRange("spend", "amount", 0, 9))["n_violations"] == 2


def test_each_event_of_an_unknown_campaign_counts(spark):
    tables = {
        "spend": ([("GO-1",), ("GO-1",), ("TI-1",)], "campaign_id string"),
        "events": ([("GO-1",), ("GO-9",), ("go-1",), ("GO-9",), (None,)], "campaign string"),
    }
    found = run(spark, tables, ReferentialIntegrity("events", "campaign", "spend", "campaign_id"))
    assert (found["table_name"], found["n_violations"], found["passed"]) == ("events", 3, False)
    assert found["detail"] == "3 orphan reference(s) with no matching spend.campaign_id"


@pytest.mark.parametrize(
    "parent, child, allow_null, expected, expected_strict",
    [
        (["A", None], ["A", "C"], True, 0, 1),
        (["A"], [None], False, 0, 1),
        ([], ["A", None], True, 1, 1),
        ([], ["A", None], False, 2, 2),
    ],
)
def test_referential_integrity_not_in_semantics(spark, parent, child, allow_null, expected, expected_strict):
    tables = {
        "p": ([(v,) for v in parent], "id string"),
        "c": ([(v,) for v in child], "fk string"),
    }
    base = ReferentialIntegrity("c", "fk", "p", "id", allow_null=allow_null)
    strict = ReferentialIntegrity("c", "fk", "p", "id", allow_null=allow_null, strict=True)
    assert run(spark, tables, base)["n_violations"] == expected
    assert run(spark, tables, strict)["n_violations"] == expected_strict


def test_empty_tables_pass_every_check(spark):
    tables = {"t": ([], "id int"), "p": ([], "id int")}
    for check in [
        Uniqueness("t", "id"),
        Completeness("t", "id"),
        ValueRange("t", "id", 0),
        ReferentialIntegrity("t", "id", "p", "id"),
    ]:
        r = run(spark, tables, check)
        assert (r["passed"], r["n_violations"]) == (True, 0), check


def test_fatal_depends_on_severity(spark):
    t = {"t": ints([1, 1])}
    assert run(spark, t, Uniqueness("t", "id", severity="fail"))["fatal"] is True
    assert run(spark, t, Uniqueness("t", "id", severity="warn"))["fatal"] is False


def test_suite_fuses_checks_and_keeps_order(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0)], "id int, v double")
    checks = [Uniqueness("t", "id"), Completeness("t", "v", 0.6), ValueRange("t", "v", 0, 1)]
    rows = quality.run_checks({"t": df}, checks).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == [1, 2, 3]
    assert [r["passed"] for r in rows] == [False, True, False]


def test_summary_and_gate(spark):
    df = spark.createDataFrame([(1,), (1,)], "id int")
    results = quality.run_checks({"t": df}, [Uniqueness("t", "id"), ValueRange("t", "id", 0)])
    s = quality.summarize(results, "gate").first()
    assert (s["total_checks"], s["passed"], s["failed"], s["fatal_failures"]) == (2, 1, 1, 1)
    assert [d["check"] for d in s["details"]] == ["uniqueness(id)", "value_range(id)"]
    with pytest.raises(quality.GateFailedError):
        quality.gate(results)


def test_percent_text_rounds_half_to_even(spark):
    from pyspark.sql import functions as F

    from chanlens.functions.text import percent_text

    row = spark.range(1).select(
        percent_text(F.lit(0.0625)).alias("a"), percent_text(F.lit(0.02)).alias("b")
    ).first()
    assert (row["a"], row["b"]) == (f"{0.0625:.1%}", f"{0.02:.1%}")
