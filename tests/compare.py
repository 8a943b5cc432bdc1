"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return round(f, digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df, digits: int = 6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, con, sql: str, digits: int = 6, check_columns: bool = True):
    scols, srows = rows_of_spark(df, digits)
    dcols, drows = rows_of_duck(con, sql, digits)
    if check_columns:
        assert list(scols) == list(dcols), (scols, dcols)
    assert len(srows) == len(drows), f"row count {len(srows)} != {len(drows)}"
    srows = sorted(srows, key=_key)
    drows = sorted(drows, key=_key)
    for a, b in zip(srows, drows):
        assert a == b, f"\nspark : {a}\nduckdb: {b}"
