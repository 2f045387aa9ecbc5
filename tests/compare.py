"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

from boxtally.sources.tables import TABLE_NAMES


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v, "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(normalize(r) for r in df.collect())


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(normalize(tuple(r)) for r in cur.fetchall())


def diff(got: collections.Counter, want: collections.Counter, limit: int = 5) -> str:
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"extra in spark: {extra}\nmissing in spark: {missing}"
