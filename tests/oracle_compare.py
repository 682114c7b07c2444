"""Comparing a Spark result with the DuckDB oracle over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("retail_lines", "load_manifest", "customer_lookups", "code_watchlist", "country_aliases",
          "code_categories")


def run_oracle(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, float(v))
                 if isinstance(v, (int, float)) else (3, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def compare(spark_rows, spark_cols, oracle_cols, oracle_rows, tol: float = 0.011) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in oracle_cols]:
        problems.append(f"columns differ: {spark_cols} vs {oracle_cols}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"row differs: {x} vs {y}")
            if len(problems) > 5:
                break
    return problems
