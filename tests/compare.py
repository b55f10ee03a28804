"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime.combine(v, _dt.time())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm_value(x) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm_value(x) for x in list(v))
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        vals = []
        for x in rec:
            if x is pd.NaT:
                vals.append(None)
                continue
            try:
                if x is not None and not isinstance(x, (list, tuple, str, bytes)) and pd.isna(x):
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            vals.append(_norm_value(x))
        out.append(tuple(vals))
    return out


def _key(row):
    def k(v):
        if isinstance(v, float):
            v = float(f"{v:.6g}")
        return (v is None, str(type(v)), v if v is not None else 0)
    return tuple(k(v) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``)."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from DuckDB"
    for a, b in zip(g, w):
        assert _same(a, b), f"\nspark:  {a}\nduckdb: {b}"
    return len(g)
