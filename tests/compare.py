"""Comparison of a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

PROJECT_TABLES = ("tickers", "daily_prices", "bar_files", "portfolio_holdings", "risk_metrics", "volatility_forecasts")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base_dir}/{name}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(records, columns, digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in t))


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, rows([r.asDict(recursive=True) for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, columns, digits: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows(recs, columns, digits)


def assert_same(df, con, sql: str, digits: int = 6) -> int:
    cols, got = spark_rows(df, digits)
    exp = duck_rows(con, sql, cols, digits)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
