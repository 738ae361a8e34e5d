"""Compare Spark results with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 6) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    s = Counter(tuple(norm(v, digits) for v in r) for r in srows)
    d = Counter(tuple(norm(v, digits) for v in r) for r in drows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"spark-only {only_s} duckdb-only {only_d}"
    return len(srows)
