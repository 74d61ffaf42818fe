"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(sql: str, tables_dir: str, tables: list[str]) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same_rows(df, sql: str, tables_dir: str, tables: list[str]) -> None:
    cols, expected = rows_of_duckdb(sql, tables_dir, tables)
    assert df.columns == cols
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
