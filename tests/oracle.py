"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("student_days", "student_record_legacy", "student_deliveries", "circuits", "run_state", "customer", "nation")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, *, columns=None):
    """Same columns (names) and the same multiset of rows."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    if columns is None:
        columns = df.columns
    assert names == list(columns), (names, columns)
    got = rows_of_spark(df.select(*names))
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
