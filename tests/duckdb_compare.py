"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("crime", "victim", "covid_19", "patient", "crime_report", "case_outcome")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def canon(value):
    """A hashable, order-free comparable form of a value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return value
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def compare(df, folder: str, sql: str) -> str | None:
    """None when equal as multisets (floats to 9 significant digits), else a message."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(folder, sql)
    if sorted(s_names) != sorted(d_names):
        return f"columns differ: spark {s_names} duckdb {d_names}"
    order = [d_names.index(n) for n in s_names]
    s = sorted((tuple(canon(v) for v in r) for r in s_rows), key=_sort_key)
    d = sorted((tuple(canon(r[i]) for i in order) for r in d_rows), key=_sort_key)
    if s == d:
        return None
    only_s = [r for r in s if r not in set(d)][:5]
    only_d = [r for r in d if r not in set(s)][:5]
    return f"rows differ: spark {len(s)} duckdb {len(d)}; spark only {only_s}; duckdb only {only_d}"
