"""Compare a Spark job's rows with those of its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "roads", "probes", "map_elements", "road_messages", "traffic_requests", "route_responses",
    "weather_responses", "flow_responses", "api_calls", "app_log_records", "task_log_lines",
    "documents", "pages", "traffic_history", "weather_history",
)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "tolist") and not hasattr(v, "item") or type(v).__name__ == "ndarray":
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def mismatch(spark_df, sql: str, tables_dir: str, float_tol: float = 1e-6) -> str | None:
    """None when both give the same rows (as multisets), else a short description."""
    got = spark_df.toPandas()
    exp = duck(sql, tables_dir)
    cols = list(got.columns)
    missing = [c for c in cols if c not in exp.columns]
    if missing:
        return f"reference lacks columns {missing}"
    a, b = rows(got, cols), rows(exp, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = []
    for x, y in zip(a, b):
        if not _same(x, y, float_tol):
            bad.append((x, y))
    if bad:
        return f"{len(bad)} rows differ, first: spark={bad[0][0]} reference={bad[0][1]}"
    return None


def _same(x, y, tol) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (int, float)):
            if abs(u - v) > tol * max(1.0, abs(v)):
                return False
        elif u != v:
            return False
    return True
