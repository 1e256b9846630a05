"""Compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("trip_records", "trip_records_legacy", "trip_feed", "trip_feed_published", "taxi_zones")


# Spark type names and the DuckDB types the reference SQL must produce.
DUCK_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


def _connect(data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_result(sql: str, data_dir: str) -> pd.DataFrame:
    return _connect(data_dir).execute(sql).df()


def duck_types(sql: str, data_dir: str) -> list[str]:
    return [str(t) for t in _connect(data_dir).sql(sql).types]


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df: DataFrame, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Equal column types and multiset of rows, floats within ``rel``; returns the row count."""
    wrong = [
        (name, dtype, d)
        for (name, dtype), d in zip(df.dtypes, duck_types(sql, data_dir))
        if DUCK_TYPES.get(dtype, dtype) != d
    ]
    assert not wrong, f"types differ: {wrong}"
    got = df.toPandas()
    want = duck_result(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got), key=_key)
    w = sorted(rows_of(want), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
    return len(g)
