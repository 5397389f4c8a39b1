"""Costs of sales and balances before deals, against plain Python that walks through each user's rows."""

import bisect
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from ledgerloom.operators.ordered import in_ranges, running
from ledgerloom.plans import funds


def _costs(rows):
    """id -> (matched, cost, proceeds), from rows of (id, user_id, market, time, side, price, amount)."""
    out, lots = {}, defaultdict(deque)
    for id, user, market, time, side, price, amount in sorted(rows, key=lambda r: (r[3], r[0])):
        own = lots[user, market]
        if side == 2:
            own.append([amount, price])
            continue
        left, cost = amount, Decimal(0)
        while left and own:
            taken = min(left, own[0][0])
            cost += taken * own[0][1]
            left -= taken
            own[0][0] -= taken
            if not own[0][0]:
                own.popleft()
        out[id] = amount - left, float(cost), float((amount - left) * price)
    return out


def _assert_costs(got, want):
    assert want and len(got) == len(want)
    for r in got:
        matched, cost, proceeds = want[r.id]
        assert r.matched == matched, r
        assert (r.cost, r.proceeds) == (pytest.approx(cost, rel=1e-9, abs=1e-12), pytest.approx(proceeds, rel=1e-9, abs=1e-12)), r


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_costs_match_a_walk_through_the_lots(spark, request, folder):
    path = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{path}/user_deal_history.parquet").collect()
    once = {}
    for r in sorted(table, key=lambda r: r.id):
        once.setdefault(tuple(r)[1:], r)
    rows = [(r.id, r.user_id, r.market, r.time, r.side, r.price, r.amount) for r in once.values()]
    rows = [r for r in rows if None not in r and r[4] in (1, 2) and r[6] > 0]
    _assert_costs(funds.fifo_cost_basis(spark, path).collect(), _costs(rows))


def test_one_active_user_spans_many_ranges(spark):
    rows = [(i, 7, "AB", float(i // 3), 1 + (i * i) % 7 % 2, Decimal(i % 11 + 1), Decimal(i % 13 + 1) / 7) for i in range(3000)]
    rows = [(*r[:6], round(r[6], 18)) for r in rows]
    deals = spark.createDataFrame(rows, "id long, user_id int, market string, time double, side int, price decimal(38,18), amount decimal(38,18)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = in_ranges(deals, ["user_id"], ["time", "id"], "test")
        assert ranged.select("part").distinct().count() > 2
        sums = running(ranged, ["user_id"], ["time", "id"], {"total": ("sum", "amount")}).orderBy("time", "id").collect()
        total = Decimal(0)
        for r in sums:
            total += r.amount
            assert r.total == total
        _assert_costs(funds.cost_of_sales(deals).collect(), _costs(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_balances_before_deals(spark, request, folder):
    path = request.getfixturevalue(folder)
    history = defaultdict(list)
    for r in spark.read.parquet(f"{path}/balance_history.parquet").collect():
        if None not in (r.user_id, r.asset, r.time, r.balance) and r.btype == "available":
            history[r.user_id, r.asset].append((r.time, r.id, r.balance))
    for rows in history.values():
        rows.sort()

    def before(user, asset, time):
        rows = history.get((user, asset), [])
        at = 0 if time is None else bisect.bisect_left(rows, (time,))
        return rows[at - 1][2] if at else None

    deals = spark.read.parquet(f"{path}/user_deal_history.parquet").collect()
    want = {(r.id, r.user_id, r.time, before(r.user_id, r.stock, r.time), before(r.user_id, r.deal_stock, r.time)) for r in deals}
    got = [tuple(r) for r in funds.deal_balance_as_of(spark, path).collect()]
    assert len(got) == len(deals) and set(got) == want and any(r[3] is not None for r in got)
