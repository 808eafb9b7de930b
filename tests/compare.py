"""Multiset comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["papers", "citations", "labeled_pairs", "candidate_pairs"]


def _canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        # nine significant digits, and nothing below 1e-6: summation order differs between engines
        value = round(value, 6) + 0.0
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_canon(float(v)) for v in value.toArray())
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = canon_rows(actual), canon_rows(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected\n missing: {missing}\n unexpected: {extra}"
    )
