"""The stored daily mart and its refresh after a delivery."""

from __future__ import annotations

from datetime import date

import pytest

from chanlens import jobs
from chanlens.session import new_run_folder
from shop import write_shop


@pytest.fixture(scope="module")
def shop(spark) -> str:
    return write_shop(spark)


def test_restatements_list_changed_figures(spark, shop):
    folder = new_run_folder(spark, "warehouse")
    expected = {
        (date(2026, 1, 6), "tiktok_ads", "spend", 50.0, 55.0, 5.0),
        (date(2026, 1, 7), "organic", "page_views", 1.0, 2.0, 1.0),
    }
    for _ in range(2):
        assert {tuple(r) for r in jobs.mart_restatements(spark, shop, folder).collect()} == expected
