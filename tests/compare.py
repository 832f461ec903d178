"""Helpers to compare a Spark result with a reference SQL result run in DuckDB."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_visit_action", "user_info", "product_info", "city_info", "ad_click_log",
          "tbstock", "tbstockdetail", "tbdate", "socket_lines", "access_log", "name_blacklist",
          "landing_log", "referrer_channel"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir, sql, ordered=False):
    cols, expected = duck(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(norm(v) for v in r) for r in rows_of(df)]
    exp = [tuple(norm(v) for v in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, (
            f"{len(got)} vs {len(exp)} rows; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}")
