"""Comparing a Spark result with a DuckDB result of the same SQL over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb

TABLES = ("place_lists", "deal_listings", "merchant_directory", "address_details",
          "search_lines", "entity_requests")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols: bool):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, json_cols) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), json_cols)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, json_cols)) for k, x in v.items()))
    if json_cols and isinstance(v, str) and v[:1] in "[{":
        try:
            return ("json", _norm(json.loads(v), json_cols))
        except ValueError:
            return v
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], True) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c], True) for c in columns))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, tol=1e-6):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        assert _close(x, y, tol), (x, y)


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    return x == y
