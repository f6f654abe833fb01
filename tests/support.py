"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = (
    "talks", "details", "images", "related_videos", "tags",
    "tag_requests", "watch_next_requests", "stored_talks",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def normalize(value, float_digits: int = 9):
    """Turn Spark rows, DuckDB dicts and lists into comparable plain tuples."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v, float_digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, float_digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, float_digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, float_digits)
    if isinstance(value, Decimal):
        return round(float(value), float_digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [normalize(r) for r in rows]


def spark_rows(df):
    return [normalize(r) for r in df.collect()]


def assert_same_rows(actual, expected, label: str = ""):
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
            f"missing (first 5): {missing}\nunexpected (first 5): {extra}")
