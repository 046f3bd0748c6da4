"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same raw tables."""

import decimal
import math
import os

import duckdb


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def assert_same(df, folder: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in set(d_rows)][:5]
        only_d = [r for r in d_rows if r not in set(s_rows)][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}")
