"""Conversion of one trimmed tuple value to its ledger type.

Every conversion returns null for an unquoted ``NULL`` (any letter case) and
for text that does not fit the type; ``fits`` tells the two apart, which is
what makes a statement a ``bad_field`` reject. Money and ids are cast straight
from text, never through a double, so decimals stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import patterns as P


def is_null_token(x: Column) -> Column:
    return (F.length(x) == 4) & (F.lower(x) == F.lit("null"))


def is_integer_text(x: Column) -> Column:
    """Only digits and signs; with a successful cast this is exactly ``[+-]?\\d+``."""
    return x.rlike(P.INTEGER_CHARS)


def is_quoted(x: Column) -> Column:
    """One whole quoted literal."""
    return x.rlike(P.QUOTED)


def unquote(x: Column) -> Column:
    """A quoted literal without its quotes, with \\' \\" \\\\ and '' decoded; other text as is."""
    inner = F.substr(x, F.lit(2), F.length(x) - 2)
    escaped = (F.instr(inner, "\\") > 0) | (F.instr(inner, "''") > 0)
    decoded = F.when(escaped, F.regexp_replace(inner, F.lit(P.UNESCAPE), F.lit("$1$2"))).otherwise(inner)
    return F.when(is_quoted(x), decoded).otherwise(x)


def without_number_quotes(x: Column) -> Column:
    """A quoted value of a number field as if it had no quotes; quoted NULL and quoted blanks keep theirs, so they still fail."""
    inner = F.btrim(unquote(x), F.lit(P.TRIM_CHARS))
    return F.when(is_quoted(x) & ~is_null_token(inner) & (inner != ""), inner).otherwise(x)


def as_string(x: Column) -> Column:
    return F.when(~is_null_token(x), unquote(x))


def as_detail(x: Column) -> Column:
    """The JSON-like detail: from the first "{" to the last "}" of the unquoted value."""
    return F.get(F.regexp_extract_all(as_string(x), F.lit(P.BRACES), 1), 0)


def as_double(x: Column) -> Column:
    """A decimal number, with or without exponent; names such as NaN and suffixes such as 1.5d are no SQL numbers."""
    return F.when(x.rlike(P.DECIMAL_CHARS), x.try_cast("double"))


def as_int(x: Column) -> Column:
    return F.when(is_integer_text(x), x.try_cast("int"))


def as_money(x: Column) -> Column:
    return F.when(~is_null_token(x), x.try_cast("decimal(38,18)"))


def as_big_id(x: Column) -> Column:
    return F.when(is_integer_text(x), x.try_cast("decimal(38,0)"))


CONVERT = {
    "double": as_double,
    "int": as_int,
    "string": as_string,
    "detail": as_detail,
    "money": as_money,
    "bigid": as_big_id,
}


def convert(kind: str, x: Column) -> Column:
    return CONVERT[kind](x)


def fits(kind: str, x: Column, converted: Column) -> Column:
    """True when the value is NULL or converts; plain strings always fit."""
    if kind == "string":
        return F.lit(True)
    return is_null_token(x) | converted.isNotNull()
