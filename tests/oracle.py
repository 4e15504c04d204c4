"""Compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb

TABLES = ["complaint_records", "case_records", "case_inserts", "case_updates",
          "case_deletes", "questions", "responses", "documents"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (2, tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return (2, tuple(_norm(x) for x in v.asDict().values()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return (1, v)


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
