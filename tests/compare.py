"""Order-insensitive comparison of query results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from alertlens.sources.tables import table_path

TABLES = ("alert_feed", "asset_inventory", "analyst_roster", "burst_plan")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(v, digits: int = 9):
    """A hashable, engine-neutral form of one value; floats to ``digits`` significant digits."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x, digits) for x in v))
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return canon(float(v), digits)
    except ImportError:
        pass
    return ("str", str(v))


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(canon(v, digits) for v in r) for r in rows)


def assert_same_rows(df, root: str, sql: str, digits: int = 9):
    """The DataFrame and the statement return the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(root, sql)
    assert list(df.columns) == names, (list(df.columns), names)
    got = as_multiset([tuple(r) for r in df.collect()], digits)
    want = as_multiset(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
