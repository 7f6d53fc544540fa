"""Ordered sequences within groups, without one task per group.

A journey (the channels a buyer touched, in time order) is a sequence per
group. ``lag`` over a window partitioned by the group would send a whole
group - say, a monitoring account's touches - to one task. Here the window
is partitioned by (group, time chunk); the value that precedes the first
row of a chunk comes from a small per-chunk summary, which a second window
orders per group. The summary has one row per (group, chunk), so it stays
small whatever the group's size.

Rows are ordered by ``ts`` then ``tie`` ascending with NULL ``tie`` last;
``ts`` must be non-NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlens.functions.timefn import micros_between

CHUNK_SECONDS = 86_400


def time_chunk(ts: Column | str, chunk_seconds: int = CHUNK_SECONDS) -> Column:
    """Index of the fixed-length time chunk a timestamp falls in."""
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(micros_between(epoch, t) / (chunk_seconds * 1_000_000))


def _order_key(ts: str, tie: str) -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(tie).isNull().alias("n"), F.col(tie).alias("i"))


def with_previous(
    df: DataFrame,
    group: list[str],
    ts: str,
    tie: str,
    value: str,
    prev: str = "prev",
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add ``prev``: the ``value`` of the row before, in group order (NULL first)."""
    chunked = df.withColumn("_chunk", time_chunk(ts, chunk_seconds))
    w = Window.partitionBy(*group, "_chunk").orderBy(
        F.col(ts).asc(), F.col(tie).asc_nulls_last()
    )
    local = chunked.withColumn("_lag", F.lag(value).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    key = _order_key(ts, tie)
    summary = local.groupBy(*group, "_chunk").agg(
        F.max(F.struct(key.alias("k"), F.col(value).alias("v"))).alias("_last")
    )
    wg = Window.partitionBy(*group).orderBy("_chunk")
    summary = summary.select(
        *group, "_chunk", F.lag(F.col("_last.v")).over(wg).alias("_carry")
    )
    joined = local.join(summary, [*group, "_chunk"])
    return joined.withColumn(
        prev, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))
    ).drop("_chunk", "_lag", "_first", "_carry")


def collapsed_path(
    df: DataFrame,
    group: list[str],
    ts: str,
    tie: str,
    value: str,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """One row per group: ``path`` is the ordered values with consecutive
    repeats collapsed, as an array.

    Each (group, chunk) collects its own ordered values and collapses them;
    the per-chunk arrays are then concatenated in chunk order and collapsed
    again across chunk boundaries.
    """
    key = _order_key(ts, tie)
    per_chunk = (
        df.withColumn("_chunk", time_chunk(ts, chunk_seconds))
        .groupBy(*group, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col(value).alias("v")))).alias("_s"))
        .select(*group, "_chunk", F.transform("_s", lambda s: s["v"]).alias("_v"))
        .select(*group, "_chunk", _collapse("_v").alias("_a"))
    )
    per_group = per_chunk.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_a").alias("a")))).alias("_parts")
    )
    joined = per_group.select(*group, F.flatten(F.transform("_parts", lambda p: p["a"])).alias("_v"))
    return joined.select(*group, _collapse("_v").alias("path"))


def _collapse(array: str) -> Column:
    """Drop every element equal to the element before it.

    Takes the name of a computed column: an expression would be computed anew
    for each element, so time would grow with the square of the length.
    """
    return F.filter(array, lambda x, i: (i == 0) | (x != F.element_at(array, i)))
