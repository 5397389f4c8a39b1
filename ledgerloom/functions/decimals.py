"""Exact decimal arithmetic on ``decimal(38,18)`` money.

Adding two ``decimal(38,18)`` values gives ``decimal(38,17)`` in Spark, which
rounds away the 18th digit. Whole and fractional parts are narrower, so each adds
up exactly, however large the terms are.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,18)"


def _parts(x: Column) -> tuple[Column, Column]:
    """Whole and fractional part, both with the sign of ``x``."""
    whole = F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("decimal(21,0)")
    return whole, (x % F.lit(1)).cast("decimal(19,18)")


def signed_sum(*terms: tuple[int, Column]) -> Column:
    """sum(sign * x) as decimal(38,18), exact to the last digit; null if it does not fit."""
    parts = [tuple(p if sign > 0 else -p for p in _parts(x)) for sign, x in terms]
    wholes, fractions = (reduce(add, p) for p in zip(*parts))
    carried = wholes + F.floor(fractions)  # now the fraction is not negative
    fraction = (fractions - F.floor(fractions)).cast("decimal(19,18)")
    # below zero, the digits of the fraction count towards zero
    borrow = (carried < 0) & (fraction > 0)
    whole = F.when(borrow, carried + 1).otherwise(carried).cast("decimal(25,0)")
    digits = F.when(borrow, F.lit(1).cast("decimal(19,18)") - fraction).otherwise(fraction).cast("decimal(19,18)")
    sign = F.when(carried < 0, "-").otherwise("")
    text = F.concat(sign, F.abs(whole).cast("string"), F.substring(digits.cast("string"), 2, 19))
    return text.try_cast(MONEY)
