"""Comparison helpers shared by the tests."""

from collections import Counter

import duckdb

TABLES = (
    "list_sources",
    "link_polls",
    "listing_pages",
    "version_state",
    "landed_workbooks",
    "sheet_rows",
    "part",
    "events",
    "pages",
)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def multiset(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_same(got, expected):
    a, b = multiset(got), multiset(expected)
    assert a == b, f"only in result: {list((a - b).items())[:5]}; only expected: {list((b - a).items())[:5]}"
