"""Compare a Spark job's result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

RAW_TABLES = ("ad_spend", "web_events", "crm_sales", "feed_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with the raw tables under ``root`` registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "**", "*.parquet")
        if os.path.exists(path) or "*" in path:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(spark_rows: list[tuple], oracle_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both are equal as multisets (floats to 6 places), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"column counts differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > max(1e-6, rel * max(abs(u), abs(v))):
                    return f"value differs: {x} vs {y}"
            elif isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if abs(float(u) - float(v)) > 1e-6:
                    return f"value differs: {x} vs {y}"
            elif u != v:
                return f"value differs: {x} vs {y}"
    return None


def compare(spark_df, root: str, sql: str) -> str | None:
    """Compare a DataFrame with the SQL's result, columns by name."""
    cols, rows = duckdb_rows(root, sql)
    missing = [c for c in spark_df.columns if c not in cols]
    if missing or len(cols) != len(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs oracle {cols}"
    idx = [cols.index(c) for c in spark_df.columns]
    oracle = [tuple(r[i] for i in idx) for r in rows]
    return same_rows([tuple(r) for r in spark_df.collect()], oracle)
