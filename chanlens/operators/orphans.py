"""Foreign keys without a parent, under SQL ``NOT IN`` semantics.

``x NOT IN (parent keys)`` is three-valued: when the parent holds a NULL key
the test is never true, so no child counts as an orphan. ``strict=True``
ignores NULL parent keys instead, which is usually what an analyst means.

The parent's distinct keys are joined to the child by an ordinary equi-join.
Adaptive execution broadcasts them when their measured size is under the
broadcast threshold and otherwise shuffles both sides; a child key that is
very common (the NULL campaign of unpaid traffic) is split across tasks by
the skew-join handling. The "parent has a NULL" and "parent is empty" flags
are scalar subqueries: one-row aggregates evaluated once, never a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parent_has_null(parent: DataFrame, pk: str) -> Column:
    """Scalar subquery: true when some parent row has a NULL key."""
    return parent.agg((F.count_if(F.col(pk).isNull()) > 0).alias("has_null")).scalar()


def parent_is_empty(parent: DataFrame) -> Column:
    """Scalar subquery: true when the parent has no rows."""
    return parent.agg((F.count(F.lit(1)) == 0).alias("empty")).scalar()


def distinct_parent_keys(parent: DataFrame, pk: str, alias: str = "_pk") -> DataFrame:
    """Distinct non-NULL parent keys, with a marker column for matches."""
    return (
        parent.select(F.col(pk).alias(alias))
        .where(F.col(alias).isNotNull())
        .distinct()
        .withColumn("_matched", F.lit(True))
    )


def mark_orphans(
    child: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    flag: str = "_orphan",
    allow_null: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Add a boolean ``flag`` telling whether each child row is an orphan.

    A non-NULL key is an orphan when no parent row has it (and, unless
    ``strict``, the parent has no NULL key). With ``allow_null=False`` a NULL
    child key is an orphan too: under ``NOT IN`` only when the parent is
    empty, with ``strict`` always.
    """
    keys = distinct_parent_keys(parent, pk)
    joined = child.join(keys, child[fk] == keys["_pk"], "left")
    missing = F.col(fk).isNotNull() & F.col("_matched").isNull()
    if not strict:
        missing = missing & ~parent_has_null(parent, pk)
    if not allow_null:
        null_orphan = F.col(fk).isNull() & (F.lit(True) if strict else parent_is_empty(parent))
        missing = missing | null_orphan
    return joined.withColumn(flag, missing).drop("_pk", "_matched")


def null_orphan_keys(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, strict: bool = False
) -> DataFrame:
    """Set ``fk`` to NULL where it has no parent; never drops a row."""
    cols = child.columns
    marked = mark_orphans(child, fk, parent, pk, flag="_orphan", strict=strict)
    out: list[Column] = [
        F.when(F.col("_orphan"), F.lit(None).cast(child.schema[fk].dataType))
        .otherwise(F.col(fk))
        .alias(fk)
        if c == fk
        else F.col(f"`{c}`")
        for c in cols
    ]
    return marked.select(*out)
