"""Shared test helpers: table folders, DuckDB runs of the restating SQL and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "film_people", "film_titles", "title_ratings", "title_credits", "page_views", "retail_lines",
    "post_feed", "account_txns", "settlement_txns", "staff_salaries", "shop_products", "shop_orders",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, folder: str, **params) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for k, v in params.items():
        sql = sql.replace("{" + k + "}", str(v))
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, (int, float)) else f"{x:.6e}") for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, expected_rows, rel: float = 1e-9, ordered: bool = False) -> None:
    got = [tuple(_norm(x) for x in r) for r in spark_rows]
    want = [tuple(_norm(x) for x in r) for r in expected_rows]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, rel), f"row {i} differs:\n got  {g}\n want {w}"


def assert_matches_sql(df, sql: str, folder: str, rel: float = 1e-9, ordered: bool = False, **params) -> None:
    assert_same_rows(df.collect(), duck_rows(sql, folder, **params), rel=rel, ordered=ordered)
