"""Deal versions, the sales book and recovered event tags, against rows written by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chanlens import jobs
from chanlens.plans import crm, repair

DEAL = "deal_id string, user_id bigint, close_date timestamp_ntz, deal_value double, sales_rep string, lead_source string"
TABLE = f"{DEAL}, synced_at timestamp_ntz"
DELIVERY = f"{TABLE}, file_name string, line_no bigint"


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 1, day, hour)


def version(deal: str, value: float | None, synced: datetime | None, closed: datetime | None = None) -> tuple:
    return deal, 1, closed, value, "rep", None, synced


@pytest.fixture(scope="module")
def history(spark):
    table = [
        version("a", 10.0, at(1)),
        version("a", 10.0, at(1)),
        version("a", 10.0, at(2)),  # nothing changed
        version("a", 12.0, at(3, 9)),
        version("a", 10.0, at(3, 20), at(3)),
        version("b", 9.0, at(2)),
        version("b", 5.0, at(2)),  # the least value of one sync stays
        version("c", None, at(4)),
        version("d", 1.0, None),
        version(None, 1.0, at(1)),
    ]
    delivered = [
        (*version("b", 7.0, at(5)), "file-1", 9),
        (*version("b", 8.0, at(5)), "file-2", 1),  # the last file wins
        (*version("c", 3.0, at(4)), "file-1", 1),  # and delivered rows win over the table
    ]
    return crm.deal_history(spark.createDataFrame(table, TABLE), spark.createDataFrame(delivered, DELIVERY)).cache()


def test_periods_of_validity(history):
    found = {(r["deal_id"], r["version"]): (r["deal_value"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history.collect()}
    assert found == {
        ("a", 1): (10.0, at(1), at(3, 9), False),
        ("a", 2): (12.0, at(3, 9), at(3, 20), False),
        ("a", 3): (10.0, at(3, 20), None, True),
        ("b", 1): (5.0, at(2), at(5), False),
        ("b", 2): (8.0, at(5), None, True),
        ("c", 1): (3.0, at(4), None, True),
    }


def test_book_at_the_end_of_each_day(history):
    assert sorted(tuple(r) for r in crm.sales_book_by_day(history).collect()) == [
        (date(2026, 1, 1), 1, 10.0, 0, 0.0),
        (date(2026, 1, 2), 2, 15.0, 0, 0.0),
        (date(2026, 1, 3), 1, 5.0, 1, 10.0),
        (date(2026, 1, 4), 2, 8.0, 1, 10.0),
        (date(2026, 1, 5), 2, 11.0, 1, 10.0),
    ]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_current_versions_equal_the_deal_table(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    columns = ["deal_id", *crm.DEAL_VALUES]
    current = jobs.crm_deal_history(spark, root).where("is_current").select(columns)
    deals = jobs.crm_deal_upsert(spark, root).where("deal_id IS NOT NULL AND synced_at IS NOT NULL").select(columns)
    assert current.exceptAll(deals).isEmpty() and deals.exceptAll(current).isEmpty()


CAMPAIGNS = ["GO-1", "go-1", "TI-7", None]
#: Column tags, landing URL, and the channel, campaign and their places that must be found.
TAGS = [
    ("google_ads", "GO-1", None, "google_ads", "GO-1", "column", "column"),
    (" Google_Ads\n", "go-1", None, "google_ads", "go-1", "column", "column"),
    (None, "Go-1 ", None, None, "GO-1", None, "column"),
    ("email", "XX-1", "/p?utm_source=Direct&utm_campaign=ti-7", "direct", "TI-7", "url", "url"),
    ("organic", None, "/p?utm_source=direct&utm_campaign=TI-7#x", "organic", "TI-7", "column", "url"),
    (None, None, "/p?a=1&utm_source=bad&utm_source=direct", None, None, None, None),
    (None, None, "/p#?utm_source=direct", None, None, None, None),
    (None, None, "/p?xutm_source=direct&UTM_SOURCE=direct&utm_source", None, None, None, None),
    (None, None, "/p?q=?utm_source=direct&utm_campaign=TI%2D7", None, None, None, None),
    ("", "", "", None, None, None, None),
]


def test_tags_by_order_of_precedence(spark):
    rows = [(f"e{i}", at(2), *tags[:3]) for i, tags in enumerate(TAGS)]
    # The copy that arrived first counts, whatever a later one says.
    rows += [("e0", at(3), "direct", "TI-7", None), (None, at(1), "direct", None, None)]
    schema = "event_id string, received_at timestamp_ntz, utm_channel string, utm_campaign_id string, page_url string"
    spend = spark.createDataFrame([(c,) for c in CAMPAIGNS], "campaign_id string")
    found = repair.repair_attribution(spark.createDataFrame(rows, schema), spend).collect()
    assert {tuple(r) for r in found} == {(f"e{i}", *tags[3:]) for i, tags in enumerate(TAGS)}
    assert len(found) == len(TAGS)


def test_every_event_once(spark, data_root):
    root = f"{data_root}/odd"
    found = jobs.repair_event_attribution(spark, root)
    ids = jobs.raw_web_events(spark, root).where("event_id IS NOT NULL").agg(F.count_distinct("event_id")).first()[0]
    assert found.count() == found.select("event_id").distinct().count() == ids
