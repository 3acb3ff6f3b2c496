"""Comparing a Spark result with a DuckDB statement of it, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, expected: list[tuple], columns: list[str] | None = None) -> None:
    got = normalized(df.collect())
    want = normalized(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got, {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
