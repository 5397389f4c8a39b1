"""Deduplication of ledger table rows.

Ledger tables hold rows appended twice with a new ``id``. Both helpers are
aggregations, so Spark combines copies map-side before the shuffle: a row
copied millions of times still sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def content_columns(df: DataFrame, id_col: str = "id") -> list[str]:
    return [c for c in df.columns if c != id_col]


def distinct_content(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per group of rows equal in every column but ``id``; the smallest id stays."""
    cols = content_columns(df, id_col)
    return df.groupBy(*cols).agg(F.min(id_col).alias(id_col)).select(id_col, *cols)


def first_by_id(df: DataFrame, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """One row per key: the values of its row with the smallest id."""
    cols = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*cols), F.col(id_col)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


DEAL_REQUIRED = ["deal_id", "market", "time", "price", "amount"]


def one_row_per_deal(deals: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deals of the user_deal_history table, each deal_id once with its smallest-id row.

    ``columns`` names the values the caller needs; only those (and the columns
    that decide usability) are carried into the pick, so the scan reads no more.
    """
    usable = deals.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in DEAL_REQUIRED)))
    if columns is not None:
        usable = usable.select("id", *dict.fromkeys([*DEAL_REQUIRED, *columns]))
    return first_by_id(usable, ["deal_id"])
