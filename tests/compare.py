"""Helpers that run a DuckDB statement over the input tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "list_releases",
    "sheet_layouts",
    "asc_sheet_rows",
    "anweb_sheet_rows",
    "hcpcs_codes",
    "asc_hcpcs_target",
    "code_dim_main",
    "code_dim_mirror",
    "load_runs",
    "lineitem",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, oracle_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(oracle_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={sum(a.values())} oracle={sum(b.values())}\nonly spark: {only_a}\nonly oracle: {only_b}"
