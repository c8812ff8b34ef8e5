"""Row comparison between Spark results and DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return Decimal(repr(round(v, 6))).normalize()
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v).normalize()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = spark_rows(df)
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    if actual != expected:
        missing = [r for r in expected if r not in actual][:5]
        extra = [r for r in actual if r not in expected][:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
