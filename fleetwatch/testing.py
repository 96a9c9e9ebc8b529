"""Result comparison helpers: canonical row multisets for checking a job against reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from typing import Any

import numpy as np
import pandas as pd


def canon(v: Any, digits: int = 6) -> Any:
    """A hashable, engine-neutral form of a result value."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, canon(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x, digits) for x in v)
    if v is pd.NA:
        return None
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    rows = Counter(tuple(canon(r[c]) for c in cols) for r in df.collect())
    return cols, rows


def duckdb_rows(con, sql: str, cols: list[str]) -> Counter:
    con.execute("SET TimeZone = 'UTC'")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return Counter(tuple(canon(r[i]) for i in idx) for r in data)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in job ({sum((a - b).values())}): {only_a}\nonly in reference ({sum((b - a).values())}): {only_b}"
