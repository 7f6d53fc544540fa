"""Jobs run twice on one warehouse; scores and page moves against plain loops."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chanlens import jobs
from chanlens.operators import ranks
from chanlens.plans import behaviour
from chanlens.session import new_run_folder
from chanlens.sources.warehouse import Warehouse

HALF_HOUR = dt.timedelta(minutes=30)


@pytest.fixture
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_cleaned_table_is_replaced_in_a_lasting_warehouse(spark, small):
    folder = new_run_folder(spark, "warehouse")
    first = jobs.clean_crm_sales(spark, small, folder)
    old = Warehouse(spark, folder).published()["int_crm_sales"]
    again = jobs.clean_crm_sales(spark, small, folder)
    assert Warehouse(spark, folder).published()["int_crm_sales"] != old
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_second_delivery_run_skips_loaded_files(spark, small):
    folder = new_run_folder(spark, "warehouse")
    assert {r["status"] for r in jobs.load_feed_delivery(spark, small, folder).collect()} == {"loaded"}
    events = Warehouse(spark, folder).read("web_events_current").count()
    assert {r["status"] for r in jobs.load_feed_delivery(spark, small, folder).collect()} == {"skipped"}
    assert Warehouse(spark, folder).read("web_events_current").count() == events


def test_mart_is_published_only_after_the_gate(spark, data_root):
    """The cleaned events of ``odd`` break the gate: the rows come back, the old mart stays."""
    folder = new_run_folder(spark, "warehouse")
    wh = Warehouse(spark, folder)
    wh.replace(spark.range(1), "mart_funnel_conversion")
    assert jobs.mart_funnel_conversion(spark, f"{data_root}/odd", folder).count() > 1
    assert wh.read("mart_funnel_conversion").columns == ["id"]


def test_batch_from_files_publishes_all_tables(spark, small):
    folder = new_run_folder(spark, "warehouse")
    first = sorted(jobs.elt_run_from_files(spark, small, folder).collect())
    assert len(Warehouse(spark, folder).published()) == 9
    assert sorted(jobs.elt_run_from_files(spark, small, folder).collect()) == first


def test_running_count_over_ranges(spark):
    rows = [(i * 7919 % 1000, i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "x int, n int")
    found = {r["x"]: r["upto"] for r in ranks.with_running_count(df, [F.asc("x")], "upto", "n").collect()}
    total = 0
    for x, n in sorted(rows):
        total += n
        assert found[x] == total


@pytest.mark.parametrize("values", [[5.0, None, None, 1.0, 1.0, 1.0, 9.0, -2.0, 3.0, 3.0, 8.0], [None, None], [4.0], []])
def test_grades_count_lower_values(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    found = {r["i"]: r["g"] for r in df.select("i", ranks.grade(df, "v").alias("g")).collect()}
    key = [(v is not None, v or 0.0) for v in values]
    assert found == {i: 1 + 5 * sum(o < k for o in key) // len(key) for i, k in enumerate(key)}


def test_rfm_scores_keep_every_user(spark, small):
    users = jobs.purchases_to_deals(spark, small)
    scores = behaviour.customer_rfm_scores(users)
    assert scores.count() == users.count() == scores.select("user_id").distinct().count()
    assert scores.where("least(r_score, f_score, m_score) < 1 OR greatest(r_score, f_score, m_score) > 5").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_flow_follows_each_visitor(spark, data_root, folder):
    events = jobs.raw_web_events(spark, f"{data_root}/{folder}")
    views = events.where("event_type = 'page_view'").select(
        "user_id", "timestamp", "event_id", behaviour.landing_path("page_url").alias("path")
    )
    visits = defaultdict(list)
    for user, *view in {tuple(r) for r in views.dropna().collect()}:
        visits[user].append(tuple(view))
    moves = Counter()
    for seen in visits.values():
        seen.sort()
        for here, after in zip(seen, [*seen[1:], None]):
            moves[here[2], after[2] if after and after[0] - here[0] <= HALF_HOUR else None] += 1
    found = behaviour.page_flow(events).collect()
    assert {(r["from_path"], r["to_path"]): r["transitions"] for r in found} == moves
    total = Counter()
    for r in found:
        total[r["from_path"]] += r["share"]
    assert all(abs(share - 1) < 1e-9 for share in total.values())
