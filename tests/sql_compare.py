"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["event_log", "feed_frames", "api_requests", "languages"]


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        # A struct: compare as a mapping of field name to value, like DuckDB's dicts.
        return ("struct", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        items = tuple(sorted((k, _norm(x)) for k, x in v.items()))
        return ("struct", items) if _is_struct(v) else items
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


_STRUCT_FIELDS = {"rank", "name", "score", "is_bot"}


def _is_struct(d: dict) -> bool:
    """DuckDB returns both maps and structs as dicts; structs here have known field names."""
    return bool(d) and set(d) <= _STRUCT_FIELDS


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in tuple(r)) for r in df.collect())


def rows_of_sql(con, sql):
    return Counter(tuple(_norm(x) for x in tuple(r)) for r in con.execute(sql).fetchall())


def diff(df, con, sql, limit=5):
    """Rows only in Spark and rows only in DuckDB (empty lists when they agree)."""
    a, b = rows_of_spark(df), rows_of_sql(con, sql)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b, sum(a.values()), sum(b.values())
