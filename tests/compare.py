"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("card_transactions", "scenario_requests", "price_responses", "category_codes", "series_buckets")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        out = v.tolist()
        return tuple(out) if isinstance(out, list) else out
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "year") and not hasattr(b, "hour") and hasattr(a, "hour"):
        return a.date() == b
    if hasattr(b, "date") and hasattr(a, "year") and not hasattr(a, "hour") and hasattr(b, "hour"):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Multiset equality of two results, column by column by name, floats within tolerance."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a = sorted(_rows(got, columns), key=_key)
    b = sorted(_rows(expected, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_same(x, y, rel, abs_tol) for x, y in zip(ra, rb)), f"rows differ:\n spark {ra}\n reference {rb}"
