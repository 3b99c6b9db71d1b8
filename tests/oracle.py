"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def canon(value, digits: int = 6):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return canon(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    return [canon(r) for r in duck(root).sql(sql).fetchall()]


def rows_of_df(df) -> list[tuple]:
    return [canon(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str) -> None:
    got, want = Counter(rows_of_df(df)), Counter(rows_of_sql(root, sql))
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
