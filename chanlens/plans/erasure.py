"""Erase users from every stored table that holds user data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from chanlens.plans import cleaning
from chanlens.sources.warehouse import Warehouse

TABLES = ("stg_web_events", "stg_crm_sales", "int_web_events", "int_crm_sales")

log = logging.getLogger("chanlens")


def erase_users(warehouse: Warehouse, int_ad_spend: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Rows before and after, and users after, of each table without the given users.

    Staged rows of the users go, and the cleaned tables are built again from the rest,
    so an event or deal whose other copy names someone else survives through that
    copy. All four tables are replaced in one commit; a run that stops before it
    changes nothing, and the next one starts over. Erasing the same users again
    changes no row.

    Old states that this run wrote are removed. Those of earlier runs are logged, as
    only the warehouse's owner may remove them; until then they hold the users.
    """
    before = {name: warehouse.read(name).count() for name in TABLES}
    paths = {}
    for name in ("stg_web_events", "stg_crm_sales"):
        rest = warehouse.read(name).where(F.col("user_id").isNull() | ~F.col("user_id").isin(list(user_ids)))
        paths[name] = warehouse.stage_table(rest, name)
    events, deals = (warehouse.staged(path) for path in paths.values())
    paths["int_web_events"] = warehouse.stage_table(cleaning.clean_web_events(events, int_ad_spend), "int_web_events")
    paths["int_crm_sales"] = warehouse.stage_table(cleaning.clean_crm_sales(deals), "int_crm_sales")
    warehouse.commit(paths)
    for name in TABLES:
        for folder in warehouse.drop_old_states(name):
            log.warning("erased users remain in %s, which an earlier run wrote; remove it", folder)

    counts = [
        warehouse.staged(paths[name]).agg(
            F.lit(name).alias("table_name"),
            F.lit(before[name]).cast("long").alias("rows_before"),
            F.count(F.lit(1)).alias("rows_after"),
            F.count_distinct("user_id").alias("users_after"),
        )
        for name in TABLES
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])
