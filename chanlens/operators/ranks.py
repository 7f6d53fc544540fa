"""Positions in a total order, without one task that sorts everything.

A window without a partition ranks the whole table in one task. Here the rows
are dealt into ranges of the order first; each range is counted and ranked by
itself, and only one count per range is added up in a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlens.session import stored


def with_running_count(df: DataFrame, order: list[Column], out: str, count: str | None = None) -> DataFrame:
    """Add ``out``: the rows up to and including each one, in ``order``.

    With ``count``, the sum of that column instead. The order must tell all
    rows apart but those that are equal throughout.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    n = F.col(count) if count else F.lit(1)
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum(n).alias("_n"))
        .select("_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"))
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(offsets, "_range")
        .withColumn(out, (F.sum(n).over(inside) + F.col("_lower")).cast("long"))
        .drop("_range", "_lower")
    )


def grade(df: DataFrame, column: str, grades: int = 5) -> Column:
    """A grade from 1 to ``grades`` by the share of rows with a lower value.

    NULL is lower than every value, and equal values get equal grades. Only
    the values that separate the grades are read back, one fewer than grades.
    """
    rows = df.count()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    running = with_running_count(counts, [F.asc_nulls_first(column)], "_upto", "_n")
    result = F.lit(1)
    needed = [-(-k * rows // grades) for k in range(1, grades)]
    holds = [(F.col("_upto") >= m) & (F.col("_upto") - F.col("_n") < m) for m in needed]
    edges = running.agg(
        *[F.max(F.when(h, F.struct(F.col(column).alias("v")))).alias(f"e{i}") for i, h in enumerate(holds)]
    ).first()
    for edge in edges:
        if edge is not None:
            above = F.col(column).isNotNull() if edge["v"] is None else F.col(column) > F.lit(edge["v"])
            result = result + F.coalesce(above, F.lit(False)).cast("int")
    return result.cast("int")
