"""Run a DuckDB statement over the Parquet tables of a folder."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("user_messages", "response_batches", "stream_progress")


def run(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    ra = sorted((tuple(norm(x) for x in r) for r in a), key=key)
    rb = sorted((tuple(norm(x) for x in r) for r in b), key=key)
    return ra == rb
