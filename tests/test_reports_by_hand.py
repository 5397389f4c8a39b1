"""Reports over a small made-up log, with results worked out by hand."""

from datetime import datetime, timezone

import pytest

from ledgerloom.plans import ingest
from tests.conftest import make_records

FIRST = datetime(2026, 11, 2, tzinfo=timezone.utc).timestamp()
DEAL = "x INSERT INTO user_deal_history (a) VALUES ({t}, {u}, {v}, '{m}', {d}, 1, 2, 1, {r}, {p}, {a}, 1, 0, 0, 'web', 'S', 'Q');"


def _deal(d, t, p, a, u=1, v=2, m="M", r=2):
    return DEAL.format(t=t, u=u, v=v, m=m, d=d, r=r, p=p, a=a)


@pytest.fixture()
def folder(spark, scratch):
    # records are stamped one second apart, from FIRST on
    log = [
        _deal(1, FIRST, 10, 1), _deal(1, FIRST, 10, 1, u=2, v=1, r=1), _deal(2, FIRST - 601, 12, 2), _deal(3, FIRST + 1, 9, 3),
        _deal(4, 1.7e15, 9.5, 1), _deal(5, "NaN", 9, 1), "x INSERT INTO balance_history (a) VALUES (1, 2);",
        "x INSERT INTO balance_history (a) VALUES (1, 2);INSERT INTO order_history (a) VALUES (1), (2);", "heartbeat",
    ]
    make_records(spark, log).write.parquet(f"{scratch}/engine_log.parquet")
    return scratch


def test_late_statements(spark, folder):
    got = [(r.offset, r.stmt_idx, r.ledger, r.lag_seconds) for r in ingest.late_statements(spark, folder).collect()]
    assert got == [(2, 0, "user_deal_history", 603.0)]


def test_reject_reasons(spark, folder):
    got = {tuple(r) for r in ingest.reject_reason_summary(spark, folder).collect()}
    assert got == {("user_deal_history", "bad_field", 1, 1), ("balance_history", "arity", 2, 2), ("order_history", "no_tuple", 1, 1)}
