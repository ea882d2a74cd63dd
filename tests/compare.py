"""Order-insensitive comparison of a Spark DataFrame with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "raw_customers",
    "raw_customers_keyed",
    "country_mapping",
    "city_mapping",
    "operator_mapping",
    "plan_type_mapping",
    "device_brand_mapping",
    "status_mapping",
    "city_country_mapping",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duckdb(con, sql)
    assert scols == dcols
    only_spark = list((srows - drows).elements())[:5]
    only_duck = list((drows - srows).elements())[:5]
    assert not only_spark and not only_duck, f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
