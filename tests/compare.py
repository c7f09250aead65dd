"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("truck_feed", "traffic_feed", "packet_drops"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _canon(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if value.time() == dt.time(0):
            # pandas turns DATE into midnight timestamps; compare both as dates.
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if hasattr(value, "item"):
        return _canon(value.item())
    if isinstance(value, list):
        return tuple(_canon(v) for v in value)
    if isinstance(value, tuple) and not hasattr(value, "asDict"):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for row in df[columns].itertuples(index=False, name=None):
        out[tuple(_canon(v) for v in row)] += 1
    return out


def spark_rows(sdf, columns: list[str]) -> Counter:
    out = Counter()
    for row in sdf.select(*columns).collect():
        out[tuple(_canon(v) for v in row)] += 1
    return out


def assert_same(sdf, duck_df: pd.DataFrame) -> None:
    columns = list(sdf.columns)
    assert sorted(columns) == sorted(duck_df.columns), (columns, list(duck_df.columns))
    left, right = spark_rows(sdf, columns), rows_of(duck_df, columns)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(left.values())} vs {sum(right.values())} rows; "
        f"spark only {list(only_spark.items())[:3]}; duckdb only {list(only_duck.items())[:3]}"
    )
