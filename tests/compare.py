"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "hotel_weather_raw", "weather_raw", "departments", "employees", "customers", "products",
    "product_updates", "shop_orders", "payments", "store_sales", "app_logs", "orders_xml", "new_hires",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.12g}")
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Sums of doubles depend on the order of addition; compare to 12 significant
        # digits and 9 decimal places so that, for example, 0 and 6e-17 agree.
        v = round(v, 9)
        return int(v) if v.is_integer() and abs(v) < 2**53 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, sql: str, con, ordered: bool = False) -> None:
    got_rows = spark_df.collect()
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = [tuple(norm(x) for x in r) for r in got_rows]
    want = [tuple(norm(x) for x in r) for r in want_rows]
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
