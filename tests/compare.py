"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RAW_TABLES = ("registre_etab", "registre_soins", "registre_equip", "ref_communes")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, digits: int = 6, show: int = 5) -> str:
    """'' when equal, else a short description of the difference."""
    a, b = spark_rows(spark_df, digits), duck_rows(con, sql, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")


def ordered_diff(spark_df, con, sql: str, digits: int = 6) -> str:
    """'' when both return the same rows in the same order."""
    a = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    b = [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]
    if a == b:
        return ""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return f"first difference at row {i}: spark {x} duckdb {y}"
    return f"spark {len(a)} rows, duckdb {len(b)} rows"
