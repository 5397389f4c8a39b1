"""The three ledgers: one declarative field table each.

A log statement's VALUES tuple is read by position. Each field names its
ledger column, its value kind and its position in the tuple (``LAST`` is the
final value, whatever the arity). The tables drive extraction, the reject rules,
the sink column lists and the table schemas, so they are the one place that
says how a statement becomes a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LAST = -1

MONEY = T.DecimalType(38, 18)
BIG_ID = T.DecimalType(38, 0)

# Spark type of each value kind.
KIND_TYPES = {
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "detail": T.StringType(),
    "money": MONEY,
    "bigid": BIG_ID,
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    pos: int


@dataclass(frozen=True)
class Ledger:
    name: str
    arity: int
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def record_schema(self) -> T.StructType:
        """Columns of a parsed row: a null ``id`` first, then the fields."""
        return T.StructType(
            [T.StructField("id", BIG_ID)]
            + [T.StructField(f.name, KIND_TYPES[f.kind]) for f in self.fields]
        )

    def table_schema(self) -> T.StructType:
        """Columns of the database table: a database-assigned ``id bigint`` first."""
        return T.StructType(
            [T.StructField("id", T.LongType())]
            + [T.StructField(f.name, KIND_TYPES[f.kind]) for f in self.fields]
        )


BALANCE = Ledger(
    "balance_history",
    8,
    (
        Field("time", "double", 0),
        Field("user_id", "int", 1),
        Field("asset", "string", 2),
        Field("business", "string", 3),
        Field("change", "money", 4),
        Field("balance", "money", 5),
        Field("detail", "detail", 6),
        Field("btype", "string", LAST),
    ),
)

# Value 0 of an order statement is the order's own id; the ledger drops it.
ORDER = Ledger(
    "order_history",
    16,
    (
        Field("create_time", "double", 1),
        Field("finish_time", "double", 2),
        Field("user_id", "int", 3),
        Field("market", "string", 4),
        Field("source", "string", 5),
        Field("t", "int", 6),
        Field("side", "int", 7),
        Field("price", "money", 8),
        Field("amount", "money", 9),
        Field("taker_fee", "money", 10),
        Field("maker_fee", "money", 11),
        Field("deal_stock", "money", 12),
        Field("deal_money", "money", 13),
        Field("deal_fee", "money", 14),
        Field("platform", "string", 15),
    ),
)

DEAL = Ledger(
    "user_deal_history",
    17,
    (
        Field("time", "double", 0),
        Field("user_id", "int", 1),
        Field("deal_user_id", "int", 2),
        Field("market", "string", 3),
        Field("deal_id", "bigid", 4),
        Field("order_id", "bigid", 5),
        Field("deal_order_id", "bigid", 6),
        Field("side", "int", 7),
        Field("role", "int", 8),
        Field("price", "money", 9),
        Field("amount", "money", 10),
        Field("deal", "money", 11),
        Field("fee", "money", 12),
        Field("deal_fee", "money", 13),
        Field("platform", "string", 14),
        Field("stock", "string", 15),
        Field("deal_stock", "string", 16),
    ),
)

LEDGERS = (BALANCE, ORDER, DEAL)
BY_NAME = {ledger.name: ledger for ledger in LEDGERS}

# Column that carries each ledger's engine time.
ENGINE_TIME = {"balance_history": "time", "order_history": "finish_time", "user_deal_history": "time"}
