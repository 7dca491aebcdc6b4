"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if hasattr(v, "tolist"):
            return _norm(v.tolist())
    except Exception:
        pass
    return v


def rows(result: tuple[list[str], list[tuple]], columns: list[str]) -> list[tuple]:
    names, data = result
    assert sorted(names) == sorted(columns), f"columns {names} != {columns}"
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i]) for i in idx) for r in data]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, tables_dir: str, sql: str) -> int:
    cols, got = spark_rows(df)
    want = rows(duck(tables_dir, sql), cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\nduckdb: {w}"
    return len(got)
