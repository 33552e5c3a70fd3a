"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["flight_lines", "airport_lines", "zone_polygons", "store_objects", "ingest_requests"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("num", "nan")
        return ("num", float(f"{f:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null", "")
    return ("str", v)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalise(rel.fetchall())


def assert_same(spark_df, con, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = sql_rows(con, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} rows from Spark, {len(d_rows)} from SQL"
    diffs = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:2]}"
