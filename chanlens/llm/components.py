"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .store import saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node of an edge.

    ``edges`` has long columns ``a`` and ``b``. Each round hangs every node's
    greater neighbours on its least one, then does the same for the lesser ones,
    until all hang on their component's least node. The rounds needed grow with
    the logarithm of the graph's size, and no node's neighbours are gathered.
    """
    links = saved(_downward(edges.select("a", "b")), "components")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = _downward(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        lower = hung.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(
            _downward(
                hung.join(lower, "a")
                .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            ),
            "components",
        )
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    """Changes whenever the links do."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
