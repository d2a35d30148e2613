"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listing_lines", "bonus_prices", "bonus_prices_later", "upload_events")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, drop: tuple[str, ...] = (), digits: int = 9) -> None:
    cols, expected = duck_rows(data_dir, sql)
    keep = [c for c in cols if c not in drop]
    assert [c for c in spark_df.columns if c not in drop] == keep, (spark_df.columns, cols)
    idx = [cols.index(c) for c in keep]
    got = normalized([tuple(r[c] for c in keep) for r in spark_df.collect()], digits)
    exp = normalized([tuple(row[i] for i in idx) for row in expected], digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
