"""Intermediate tables in the shared work folder.

A saved table cuts lineage: a lost executor costs a re-read, not the work
before it, and both readers of the table see the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chanlens.session import new_run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def thinned(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all of a smaller table."""
    rows = df.count()
    if rows <= most:
        return df
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000_007)) < int(most / rows * 1_000_000_007))
