"""Comparing a Spark result with an expected pandas frame, key by key, with a tolerance for floating point."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["track_points", "track_csv_lines", "weather_hourly", "rides", "bikes", "packs", "ocv_curves", "scenarios"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v
    if isinstance(v, np.generic):
        return v.item()
    return v


def _norm_frame(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-6, abs_tol=1e-6, big=None):
    """Same key set, and per key equal values; floats within tolerance. ``big`` maps a column to a magnitude above
    which two values of the same sign count as equal."""
    actual, expected = _norm_frame(actual), _norm_frame(expected)
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys).reset_index(drop=True)
    e = expected[actual.columns].sort_values(keys).reset_index(drop=True)
    dup = a.duplicated(keys)
    assert not dup.any(), a[dup].head()
    problems = []
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                if not (x is None and y is None):
                    problems.append((c, i, x, y))
                continue
            if isinstance(x, float) or isinstance(y, float):
                x, y = float(x), float(y)
                if big and c in big and abs(x) > big[c] and abs(y) > big[c] and (x > 0) == (y > 0):
                    continue
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    problems.append((c, i, x, y))
            elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                if pd.Timestamp(x) != pd.Timestamp(y):
                    problems.append((c, i, x, y))
            elif x != y:
                problems.append((c, i, x, y))
        if len(problems) > 20:
            break
    if problems:
        rows = [dict(column=c, row=a.iloc[i][keys].to_dict(), actual=x, expected=y) for c, i, x, y in problems[:10]]
        raise AssertionError(f"{len(problems)} mismatches, first: {rows}")
