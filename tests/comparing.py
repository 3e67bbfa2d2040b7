"""Result comparison shared by the tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from tessera.sources.tables import TABLE_NAMES, table_path


def duck(root: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over the tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                        if os.path.isdir(path) else
                        f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list, want: list) -> None:
    """Assert two row multisets are equal (order-free, floats and decimals within tolerance)."""
    g = sorted((_norm(tuple(r)) for r in got), key=_key)
    w = sorted((_norm(tuple(r)) for r in want), key=_key)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"rows differ:\n  got  {a}\n  want {b}"
