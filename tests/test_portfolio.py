"""Daily account values against SQL over the given tables, and by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom import ledgers as L
from ledgerloom.plans import portfolio
from tests.duckdb_compare import assert_same

DAY = 86400.0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_values_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(portfolio.portfolio_value_daily(spark, path), path, portfolio.PORTFOLIO_VALUE_DAILY_SQL) > 0


def _rows(spark, ledger, rows):
    schema = ledger.table_schema()
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_prices_of_days_without_balances_count_on_the_next(spark):
    def balance(id, day, user, asset, btype, amount):
        return {"id": id, "time": day * DAY + id, "user_id": user, "asset": asset, "btype": btype, "balance": Decimal(amount)}

    def deal(id, day, price, stock="BTC", money="USDT"):
        return {"id": id, "time": day * DAY + id, "stock": stock, "deal_stock": money, "price": Decimal(price)}

    balances = _rows(spark, L.BALANCE, [
        balance(1, 0, 1, "BTC", "available", 2), balance(2, 0, 1, "BTC", "frozen", 1), balance(3, 0, 1, "USDT", "available", 5),
        balance(4, 3, 2, "DOGE", "available", 9), balance(5, 3, 2, "ETH", "available", 0), balance(6, 5, 1, "BTC", "frozen", -2),
    ])
    deals = _rows(spark, L.DEAL, [deal(1, 1, 10), deal(2, 2, 20), deal(3, 2, 7, money="EUR"), deal(4, 9, 99), deal(5, 1, 3, stock="USDT")])
    got = {(r.user_id, r.day.toordinal() - dt.date(1970, 1, 1).toordinal()): (r.value, r.unpriced) for r in portfolio.daily_values(balances, deals).collect()}
    assert got == {(1, 0): (5.0, 1), (1, 3): (65.0, 0), (1, 5): (5.0, 0), (2, 3): (0.0, 1), (2, 5): (0.0, 1)}
    assert portfolio.daily_values(balances.limit(0), deals).count() == 0
    assert portfolio.daily_values(balances, deals.limit(0)).count() == 5
