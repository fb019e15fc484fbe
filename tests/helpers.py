"""Shared helpers: small made-up line tables and multiset comparison with DuckDB."""

from __future__ import annotations

import collections
import datetime
import math
import os

import pytest

import duckdb
from pyspark.sql import DataFrame, SparkSession

from market_breadth.schemas import PRICE_LINES

TABLES = ("price_lines", "daily_quotes", "symbol_count_lines", "daily_count_lines", "month_count_lines")
ARRIVAL = datetime.datetime(2010, 1, 1, 12, 0, 0)


def lines_df(spark: SparkSession, files: dict[str, list[str]], arrivals: dict[str, datetime.datetime] | None = None) -> DataFrame:
    """A lines table from {file name: [line, ...]}, numbered from 1 in each file."""
    rows = [
        (name, i + 1, line, (arrivals or {}).get(name, ARRIVAL))
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, PRICE_LINES)


def normalise(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def tables_dir(data_root: str, name: str) -> str:
    """A folder of stored tables under the test data root; skips the test when it is absent."""
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables under {data_root}")
    return folder
