"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ["raw_sales", "raw_articles", "raw_customers", "raw_sales_channels", "landed_lines"]


def _normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_normal(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, data_dir: str) -> Counter:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_normal(v) for v in row) for row in rows)


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
