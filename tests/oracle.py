"""Compare a Spark result with a DuckDB result of the same statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("futures_ticks", "option_ticks", "dump_lines", "landing_files", "store_manifest", "contract_specs")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def records(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, duck_df: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(duck_df.columns), (got.columns, duck_df.columns)
    assert len(got) == len(duck_df), f"row count {len(got)} != {len(duck_df)}"
    g = sorted(records(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    d = sorted(records(duck_df, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    bad = []
    for rg, rd in zip(g, d):
        if not all(_close(x, y, rel) for x, y in zip(rg, rd)):
            bad.append((rg, rd))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
