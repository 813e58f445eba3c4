"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating, decimal.Decimal)):
        return float(value)
    if isinstance(value, np.bool_):
        return bool(value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    pdf = pd.DataFrame([r.asDict() for r in sdf.collect()], columns=cols) if cols else pd.DataFrame()
    return cols, rows_of(pdf, cols)


def assert_same(sdf, sql: str, data_dir: str) -> None:
    """The Spark DataFrame holds the same multiset of rows as ``sql`` on DuckDB."""
    cols, got = spark_rows(sdf)
    con = duck(data_dir)
    want_df = con.execute(sql).fetchdf()
    assert list(want_df.columns) == cols, f"columns differ: {cols} vs {list(want_df.columns)}"
    want = rows_of(want_df, cols)
    missing = list((Counter(want) - Counter(got)).elements())
    extra = list((Counter(got) - Counter(want)).elements())
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {missing[:5]}; extra {extra[:5]}"
    )
