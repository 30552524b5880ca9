"""Compare a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from offerlens.sources.tables import RAW_TABLES, table_path


def duck_rows(data_dir: str, sql: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables registered as views."""
    con = duckdb.connect()
    for name in tables:
        path = table_path(data_dir, name)
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6, tables=RAW_TABLES) -> None:
    """The Spark DataFrame holds the same columns and rows as the SQL result."""
    cols, expected = duck_rows(data_dir, sql, tables)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=10 ** -digits * 2), (g, w)
            else:
                assert a == b, (g, w)
