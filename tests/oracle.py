"""Compare a DataFrame with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(f.name).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(cols).collect()), key=_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = list(rel.columns)
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return names, rows


def assert_matches(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for g, e in zip(got, expected):
        assert g == e, f"row {g} != {e}"
    return len(got)
