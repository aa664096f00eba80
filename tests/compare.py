"""Compare a Spark DataFrame with rows from DuckDB as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

SOURCE_TABLES = ("psi_readings", "pm25_readings", "psi_staged", "pm25_staged", "landed_files", "fetch_log", "sites")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ at row {i}: {x} vs {y}"
        for j, (p, q) in enumerate(zip(x, y)):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-7, abs_tol=1e-9), f"row {i} col {j}: {x} vs {y}"
            else:
                assert p == q, f"row {i} col {j}: {p!r} vs {q!r}\n spark {x}\n sql   {y}"
