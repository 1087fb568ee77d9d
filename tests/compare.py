"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "name_lines", "number_lines", "base_ids", "change_requests", "merge_rows", "upsert_rows", "commit_lines",
    "generate_requests", "part", "orders", "lineitem", "documents",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_bag(df, sql: str, data_dir: str) -> None:
    con = duck(data_dir)
    try:
        expected = con.execute(sql).fetchall()
    finally:
        con.close()
    got = spark_rows(df)
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        only_got = list((b_got - b_exp).items())[:5]
        only_exp = list((b_exp - b_got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(expected)}\n only spark: {only_got}\n only duckdb: {only_exp}"
        )
