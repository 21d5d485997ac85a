"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "kline_bars", "trade_history", "kline_feed", "trade_feed", "predict_requests",
    "prediction_log", "direction_log", "asset_map",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if v is None:
        return ("null",)
    return ("s", str(v))


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    out = []
    for x in row:
        if isinstance(x, tuple) and len(x) == 2 and x[0] == "f":
            out.append(("f", round(x[1], 6)))
        else:
            out.append(x)
    return repr(out)


def compare(spark_rows, duck_rows, rel=1e-9) -> tuple[bool, str]:
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not close(x, y, rel):
            return False, f"row {i}: {x} != {y}"
    return True, "ok"
