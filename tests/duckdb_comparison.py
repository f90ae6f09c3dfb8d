"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["tree_responses", "listing_responses", "categories", "varnames", "tagset_files",
          "extract_receipts", "status_polls", "download_responses", "extract_lines"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    left = spark_rows(df)
    right = duck_rows(con, sql, df.columns)
    if left != right:
        only_l = [r for r in left if r not in right][:5]
        only_r = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{len(left)} Spark rows vs {len(right)} reference rows\n"
            f"only in Spark: {only_l}\nonly in reference: {only_r}")
