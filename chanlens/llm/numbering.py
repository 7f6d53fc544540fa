"""Gapless row numbers inside groups of any size.

A plain ``row_number`` sorts a whole group in one task. Here a group is cut
into blocks by a hash, rows are numbered inside their block, and each block's
offset comes from a running sum over block counts, so a group that holds a
third of the table is still numbered by many tasks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Least rows aimed at per block.
BLOCK_ROWS = 4096


def blocks_for(rows: int) -> int:
    """Number of hash blocks for a table of ``rows`` rows.

    In large tables both the blocks and the rows in each grow with the root of
    ``rows``, so neither a block nor the list of blocks outgrows a task.
    """
    return max(1, -(-rows // max(BLOCK_ROWS, isqrt(rows))))


def number_rows(
    df: DataFrame,
    groups: list[str],
    order: Column,
    rows: int,
    out: str,
    band: Column | None = None,
    within: list[Column] | None = None,
) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... in each group, without gaps.

    ``order`` is a long hash that fixes the (pseudo-random) order. With
    ``band``, an int, rows of a lower band come first. ``within`` replaces
    the order inside a block. Null group values form one group. ``df`` is read
    twice, so pass a saved table; rows that tie completely are equal anyway.
    """
    keys = [f"_g{i}" for i in range(len(groups))]
    marked = df.select(
        "*",
        *[
            F.struct(F.col(g).isNull().alias("n"), F.col(g).alias("v")).alias(k)
            for g, k in zip(groups, keys)
        ],
        (band if band is not None else F.lit(0)).cast("int").alias("_band"),
        order.alias("_order"),
    ).withColumn("_block", F.pmod("_order", F.lit(blocks_for(rows))).cast("int"))
    counts = marked.groupBy(*keys, "_band", "_block").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(*keys).orderBy("_band", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_band", "_block", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*keys, "_band", "_block").orderBy(*(within or []), "_order")
    return (
        marked.withColumn("_in_block", F.row_number().over(inside))
        .join(offsets, [*keys, "_band", "_block"])
        .withColumn(out, F.col("_offset") + F.col("_in_block") - 1)
        .drop(*keys, "_band", "_order", "_block", "_in_block", "_offset")
    )
