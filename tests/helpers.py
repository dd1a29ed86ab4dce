"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in r) for r in out), key=repr)


TABLES = ["products", "movements", "dead_letters", "catalogue_feed", "movement_feed"]
