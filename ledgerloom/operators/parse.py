"""Typed ledger rows and statement rejects from tokenized statements.

A routed statement becomes a ledger row when it has one closed VALUES tuple,
at least the ledger's number of values, and every non-NULL value fits its
type. Otherwise it is a reject with the first reason that applies:

- ``no_tuple``: no single closed tuple (two tuples, an unclosed quote);
- ``arity``: fewer values than the ledger needs;
- ``bad_field``: a value fails its type (quoted number, 32-bit overflow, money
  at or above 10^20, fractional id, detail without braces).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import ledgers as L
from ledgerloom.functions import values as V
from ledgerloom.ledgers import LAST, Ledger

NO_TUPLE, ARITY, BAD_FIELD = "no_tuple", "arity", "bad_field"


#: Versions of the rules by which statements are parsed. From ``QUOTED_NUMBERS`` on, number fields may stand in quotes.
STRICT, QUOTED_NUMBERS = 1, 2
NEWEST_RULES = QUOTED_NUMBERS
#: Reasons that each version can turn into rows.
MENDS = {QUOTED_NUMBERS: [BAD_FIELD]}


def apply_rules(tokenized: DataFrame, rules: int) -> DataFrame:
    """Tokenized statements with ``fields`` as this version of the rules reads them."""
    if rules < QUOTED_NUMBERS:
        return tokenized
    numbers = F.lit(None)
    for ledger in L.LEDGERS:
        places = F.array(*[F.lit(f.pos) for f in ledger.fields if f.kind not in ("string", "detail")])
        numbers = F.when(F.col("ledger") == ledger.name, places).otherwise(numbers)
    read = F.transform("fields", lambda x, i: F.when(F.array_contains(F.col("_numbers"), i), V.without_number_quotes(x)).otherwise(x))
    return tokenized.withColumn("_numbers", numbers).withColumn("fields", read).drop("_numbers")


def _value(fields: Column, pos: int) -> Column:
    if pos == LAST:
        return F.try_element_at(fields, F.lit(-1))
    return F.get(fields, pos)


def _typed(ledger: Ledger, fields: Column) -> list[Column]:
    return [V.convert(f.kind, _value(fields, f.pos)).alias(f.name) for f in ledger.fields]


def _fits_all(ledger: Ledger, fields: Column) -> Column:
    ok = F.lit(True)
    for f in ledger.fields:
        if f.kind == "string":
            continue
        x = _value(fields, f.pos)
        ok = ok & V.fits(f.kind, x, V.convert(f.kind, x))
    return ok


def reject_reason(ledger: Ledger, tuple_col: Column, fields: Column, fits: Column) -> Column:
    return (
        F.when(tuple_col.isNull(), F.lit(NO_TUPLE))
        .when(F.size(fields) < ledger.arity, F.lit(ARITY))
        .when(~fits, F.lit(BAD_FIELD))
    )


def statement_reason(tokenized: DataFrame) -> Column:
    """Reject reason (null when the statement parses) for any ledger, in one pass."""
    tuple_col, fields = F.col("tuple"), F.col("fields")
    reason = None
    for ledger in L.LEDGERS:
        r = reject_reason(ledger, tuple_col, fields, _fits_all(ledger, fields))
        reason = (F.when(F.col("ledger") == ledger.name, r)) if reason is None else reason.when(
            F.col("ledger") == ledger.name, r
        )
    return reason


def parse_ledger(tokenized: DataFrame, ledger: Ledger, keep: Sequence[str]) -> DataFrame:
    """Typed rows of one ledger plus ``reason`` (null for rows that parse).

    Values are converted once; the reason is derived from the converted values
    in a second projection. The single-row inline is a generator, which Catalyst
    does not push filters through, so a later filter on ``reason`` does not
    re-run the conversions below it.
    """
    mine = tokenized.where(F.col("ledger") == ledger.name)
    fields = F.col("fields")
    raw = [_value(fields, f.pos).alias(f"_raw_{f.name}") for f in ledger.fields if f.kind != "string"]
    typed = mine.select(*keep, "tuple", F.size(fields).alias("_n"), *_typed(ledger, fields), *raw)
    fits = F.lit(True)
    for f in ledger.fields:
        if f.kind == "string":
            continue
        fits = fits & (V.is_null_token(F.col(f"_raw_{f.name}")) | F.col(f.name).isNotNull())
    reason = (
        F.when(F.col("tuple").isNull(), F.lit(NO_TUPLE))
        .when(F.col("_n") < ledger.arity, F.lit(ARITY))
        .when(~fits, F.lit(BAD_FIELD))
    )
    row = F.struct(*[F.col(c) for c in ledger.columns], reason.alias("reason"))
    return typed.select(*keep, F.inline(F.array(row)))


def ledger_rows(tokenized: DataFrame, ledger: Ledger, keep: Sequence[str] = ()) -> DataFrame:
    """Rows that parse, in sink order: a null ``id`` then the ledger columns."""
    parsed = parse_ledger(tokenized, ledger, keep)
    return parsed.where(F.col("reason").isNull()).select(
        *keep, F.lit(None).cast(L.BIG_ID).alias("id"), *ledger.columns
    )


def rejects(tokenized: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Routed statements of any ledger that give no row, with their reason."""
    reason = F.struct(statement_reason(tokenized).alias("reason"))
    return tokenized.select(*keep, "ledger", F.inline(F.array(reason))).where(F.col("reason").isNotNull())


def parse_all(tokenized: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every routed statement typed for its own ledger, with its reject reason, in one pass.

    Each row carries one struct column per ledger (null unless the statement
    routes there) and ``reason``. A statement's values are gathered by kind and
    each kind is converted by one expression for all ledgers. One expression per
    column would give a method too long for the JVM to compile. The reason is
    derived from the converted values in the next projection, behind a generator.
    """
    of_kind = {kind: [[f for f in ledger.fields if f.kind == kind] for ledger in L.LEDGERS] for kind in V.CONVERT}

    def own(choices: Sequence[Column]) -> Column:
        """The choice for the statement's ledger."""
        chosen = F.when(F.col("ledger") == L.LEDGERS[0].name, choices[0])
        for ledger, choice in zip(L.LEDGERS[1:], choices[1:]):
            chosen = chosen.when(F.col("ledger") == ledger.name, choice)
        return chosen

    def converted(kind: str) -> Column:
        raw = own([F.array(*[_value(F.col("fields"), f.pos) for f in fields]).cast("array<string>") for fields in of_kind[kind]])
        return F.transform(raw, lambda x: F.struct(x.alias("raw"), V.convert(kind, x).alias("value"))).alias(f"_{kind}")

    step = tokenized.select(*keep, "ledger", "tuple", F.size("fields").alias("_n"), *[converted(kind) for kind in V.CONVERT])
    fits = F.lit(True)
    for kind in V.CONVERT:
        if kind != "string":
            fits = fits & F.forall(f"_{kind}", lambda v: v["value"].isNotNull() | V.is_null_token(v["raw"]))
    reason = (
        F.when(F.col("tuple").isNull(), F.lit(NO_TUPLE))
        .when(F.col("_n") < own([F.lit(ledger.arity) for ledger in L.LEDGERS]), F.lit(ARITY))
        .when(~fits, F.lit(BAD_FIELD))
    )
    outputs = []
    for i, ledger in enumerate(L.LEDGERS):
        values = [F.get(f"_{f.kind}", of_kind[f.kind][i].index(f))["value"].alias(f.name) for f in ledger.fields]
        outputs.append(F.when(F.col("ledger") == ledger.name, F.struct(*values)).alias(ledger.name))
    row = F.struct(F.when(F.col("ledger").isNotNull(), reason).alias("reason"), *outputs)
    return step.select(*keep, "ledger", F.inline(F.array(row)))


def rows_of(parsed: DataFrame, ledger: Ledger, keep: Sequence[str] = ()) -> DataFrame:
    """One ledger's rows from ``parse_all`` output, in sink order with a null ``id``."""
    mine = parsed.where((F.col("ledger") == ledger.name) & F.col("reason").isNull())
    return mine.select(*keep, F.lit(None).cast(L.BIG_ID).alias("id"), *[F.col(f"{ledger.name}.{c}").alias(c) for c in ledger.columns])
