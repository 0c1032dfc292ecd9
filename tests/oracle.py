"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 9,
                     abs_tol: float = 1e-9) -> None:
    got_cols = spark_df.columns
    exp_cols, exp = duck(sql, data_dir)
    assert [c.lower() for c in exp_cols] == [c.lower() for c in got_cols], (exp_cols, got_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(exp), (len(got), len(exp))
    g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in exp), key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=10 ** (1 - digits), abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
