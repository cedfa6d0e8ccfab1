"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def duck_views(tables_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), float_digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, float_digits=6):
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql, float_digits=6):
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql, float_digits=6):
    got = rows_of_spark(spark_df, float_digits)
    want = rows_of_duck(con, sql, float_digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")
    return sum(got.values())
