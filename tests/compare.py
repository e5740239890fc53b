"""Order-free comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def rows_of(records, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in records)


def spark_rows(df, places: int = 9) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], places)


def duckdb_rows(sql: str, root: str, tables: list[str], places: int = 9) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return rows_of(out, places)


def assert_same(spark_counter: Counter, duck_counter: Counter) -> None:
    only_spark = spark_counter - duck_counter
    only_duck = duck_counter - spark_counter
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}")
