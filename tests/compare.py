"""Helpers that compare a job's rows with its SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("ballots", "voters", "localities", "history_base", "history_extra", "ballots_prior", "cycles", "ballot_issues")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view of its Parquet file."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def assert_same_rows(got, want, digits: int = 9) -> None:
    g, w = normalise(got, digits), normalise(want, digits)
    if g != w:
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; missing {missing}; unexpected {extra}")
