"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "match_files", "playoff_numbers", "abandoned_fixtures", "name_aliases",
    "excluded_sources", "venue_city_fixes", "date_fixes",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = canonical(s_rows), canonical(d_rows)
    if left != right:
        only_spark = [r for r in left if r not in right][:5]
        only_duck = [r for r in right if r not in left][:5]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; spark only {only_spark}; duckdb only {only_duck}")
