"""Helpers that compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("listing_records", "listing_csv", "topic_messages", "offset_commits",
          "observation_records", "series_responses", "mart_publications")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}"))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("l", tuple(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    got = spark_rows(spark_df)
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
               [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
        for a, b in zip(g, w):
            assert a == b, f"{a} != {b}"
