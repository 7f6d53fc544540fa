"""Users erased from stored tables, in the tiny shop."""

from __future__ import annotations

from chanlens import jobs
from chanlens.session import new_run_folder
from chanlens.sources.warehouse import Warehouse
from shop import write_shop


def test_no_file_of_the_run_holds_an_erased_user(spark):
    shop, folder = write_shop(spark), new_run_folder(spark, "warehouse")
    found = {tuple(row) for row in jobs.erase_user_data(spark, shop, (1, 99), folder).collect()}
    assert found == {
        ("stg_web_events", 8, 4, 3),
        ("stg_crm_sales", 2, 1, 1),
        ("int_web_events", 7, 4, 3),
        ("int_crm_sales", 2, 1, 1),
    }
    files = spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/tables")
    assert files.where("user_id = 1").isEmpty() and not files.isEmpty()


def test_erasing_again_changes_no_row(spark, caplog):
    shop, folder = write_shop(spark), new_run_folder(spark, "warehouse")
    jobs.erase_user_data(spark, shop, (1,), folder)
    old = Warehouse(spark, folder).published()["int_web_events"]
    again = {row["table_name"]: row for row in jobs.erase_user_data(spark, shop, (1,), folder).collect()}
    assert all(row["rows_before"] == row["rows_after"] for row in again.values())
    assert old in caplog.text, "a folder of an earlier run stays, and is named"
