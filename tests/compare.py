"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

INPUT_TABLES = ["staged_matches", "staged_innings", "staged_overs", "staged_deliveries",
                "staged_wickets", "name_fixes", "match_files"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    got = normalized(spark_df.collect())
    want = normalized(duckdb_rows(folder, sql))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    assert got == want
