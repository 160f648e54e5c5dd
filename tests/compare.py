"""Order-insensitive comparison of query results with a tolerance for doubles."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["actions", "games", "boxscores", "rosters", "teams"]


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    return (2, str(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel=1e-6):
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref_df.columns), (cols, list(ref_df.columns))
    left, right = rows(spark_df, cols), rows(ref_df, cols)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert same(x, y, rel), f"row {i}: {x} != {y}"
