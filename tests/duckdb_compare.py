"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["engine_log", "log_archive", "balance_history", "order_history", "user_deal_history"]
TABLES += [f"{t}_overlap" for t in TABLES[2:]]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns: list[str], timestamp_cols: set[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    assert names == columns, (names, columns)
    sel = ", ".join(f'epoch_us("{c}")' if c in timestamp_cols else f'"{c}"' for c in names)
    return [tuple(r) for r in con.sql(f"SELECT {sel} FROM ({sql})").fetchall()]


def assert_same(df: DataFrame, folder: str, sql: str, float_tol: float = 1e-9):
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    got = spark_rows(df)
    want = duck_rows(duck(folder), sql, df.columns, ts)
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    w = Counter(tuple(_norm(v) for v in r) for r in want)
    if g != w:
        only_g = list((g - w).items())[:5]
        only_w = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} spark rows vs {len(want)} duckdb rows\nspark only: {only_g}\nduckdb only: {only_w}")
    return len(got)
