"""Keep one whole row per key.

The survivor of each key is the first row when the ordering columns are
sorted ascending with NULLs last, in the given priority. NULL key values
form a group of their own.

The dedupe is an aggregation, not a window: ``min`` over a struct that
leads with the ordering columns picks the survivor. Spark computes it as a
partial aggregate inside each input partition before the shuffle, so a key
holding a large share of all rows (a NULL id, a bot's events) is reduced to
one row per partition before it moves, instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_struct(order_by: Sequence[str], carry: Sequence[str]) -> Column:
    # Each ordering column contributes (is NULL, value): false sorts before
    # true, so non-NULL values come first and NULLs last.
    fields: list[Column] = []
    for i, name in enumerate(order_by):
        fields.append(F.col(f"`{name}`").isNull().alias(f"n{i}"))
        fields.append(F.col(f"`{name}`").alias(f"v{i}"))
    for name in carry:
        fields.append(F.col(f"`{name}`").alias(f"c_{name}"))
    return F.struct(*fields)


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``; the first by ``order_by`` ascending, NULLs last.

    ``order_by`` defaults to every non-key column in table order. Columns
    outside ``keys`` and ``order_by`` are carried along from the survivor.
    The result keeps the input's columns and order.
    """
    columns = df.columns
    keys = list(keys)
    if order_by is None:
        order_by = [c for c in columns if c not in keys]
    order_by = list(order_by)
    carry = [c for c in columns if c not in keys and c not in order_by]
    best = F.min(_sort_struct(order_by, carry)).alias("_best")
    grouped = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(best)
    out = []
    for name in columns:
        if name in keys:
            out.append(F.col(f"`{name}`"))
        elif name in order_by:
            out.append(F.col(f"_best.v{order_by.index(name)}").alias(name))
        else:
            out.append(F.col(f"_best.c_{name}").alias(name))
    return grouped.select(*out)
