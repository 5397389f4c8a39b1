"""Exact order statistics per group, without gathering a group in one task.

Distinct values are counted, then ranked by running totals over ranges of values, so a
group with very many values spans many ranges. Values are compared as they are, so
decimals keep every digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordered import in_ranges, running


def _ranked(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each distinct non-null ``value`` of a group with ``up_to``, how many are no larger, and ``n``, how many there are."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies"))
    ranged = in_ranges(counts, keys, [value], "ranks")
    sizes = ranged.groupBy(*keys).agg(F.sum("copies").alias("n"))
    return running(ranged, keys, [value], {"up_to": ("sum", "copies")}).join(sizes, list(keys))


def _smallest(value: str, rank: str):
    return F.min(F.when(F.col("up_to") >= F.expr(rank), F.col(value)))


def nearest_rank(rows: DataFrame, keys: Sequence[str], value: str, percent: int) -> DataFrame:
    """(keys, threshold): the ceil(percent / 100 * n)-th smallest of the n non-null values of each group; keys are never null."""
    return _ranked(rows, keys, value).groupBy(*keys).agg(_smallest(value, f"(n * {percent} + 99) div 100").alias("threshold"))


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, median): the middle value of each group, or the mean of the middle two, as a double; keys are never null."""
    low, high = (_smallest(value, rank).cast("double") for rank in ("(n + 1) div 2", "n div 2 + 1"))
    return _ranked(rows, keys, value).groupBy(*keys).agg(((low + high) / 2).alias("median"))
