"""Run a DuckDB statement over the source tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["listings_a", "listings_b", "calendar_days", "guest_reviews", "date_rows", "host_updates",
          "listing_updates"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is None and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
        return v.date()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    return v


def row_multiset(df: pd.DataFrame) -> Counter:
    df = df.astype(object).where(df.notna(), None)
    return Counter(repr(tuple(_norm(x) for x in r)) for r in df.itertuples(index=False))


def assert_same_rows(spark_df, oracle_df: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(oracle_df.columns)
    a, b = row_multiset(got), row_multiset(oracle_df)
    assert a == b, f"only in Spark: {list((a - b).items())[:3]}; only in SQL: {list((b - a).items())[:3]}"
