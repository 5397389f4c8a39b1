"""Reconciliation jobs against plain Python over the odd tables."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from ledgerloom import ledgers as L
from ledgerloom.operators import statements as S
from ledgerloom.plans import reconcile
from ledgerloom.plans.ingest import engine_log, ledger_from_records
from tests.duckdb_compare import assert_same


def test_rows_in_table_and_log_are_counted(spark, odd):
    want = Counter()
    for ledger in L.LEDGERS:
        logged = Counter(tuple(r) for r in ledger_from_records(engine_log(spark, odd), ledger).select(*ledger.columns).collect())
        for r in spark.read.parquet(f"{odd}/{ledger.name}_overlap.parquet").select("id", *ledger.columns).collect():
            if logged[tuple(r)[1:]]:
                want[ledger.name, r.id, logged[tuple(r)[1:]]] += 1
    assert want and Counter(tuple(r) for r in reconcile.ledger_table_reconciliation(spark, odd).collect()) == want


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_settlement_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(reconcile.settlement_audit(spark, path), path, reconcile.SETTLEMENT_AUDIT_SQL)


def test_tape_has_each_deal_once_from_its_first_source(spark, odd):
    tape = reconcile.trade_tape(spark, odd).toPandas()
    assert tape.deal_id.is_unique
    table = pd.read_parquet(f"{odd}/user_deal_history.parquet").dropna(subset=["deal_id"]).sort_values("id").groupby("deal_id").head(1)
    merged = table.merge(tape, on="deal_id", suffixes=("", "_tape"))
    assert len(merged) == len(table)
    for r in merged.itertuples():
        assert (r.price, r.amount, r.deal) == (r.price_tape, r.amount_tape, r.deal_tape) or pd.isna([r.price, r.amount, r.deal]).any()
        if r.role == 2:
            assert r.taker_id == r.user_id or pd.isna(r.user_id)
    log = ledger_from_records(engine_log(spark, odd), L.DEAL).where("deal_id IS NOT NULL").select("deal_id").distinct().toPandas()
    assert set(log.deal_id) <= set(tape.deal_id)


def test_backfill_appends_only_what_is_missing(spark, odd):
    got = reconcile.overlap_backfill(spark, odd).where("ledger = 'order_history'").select(*L.ORDER.columns)
    messages = engine_log(spark, odd).dropDuplicates(["topic", "key", "value"])
    logged = Counter(tuple(r) for r in ledger_from_records(messages, L.ORDER).select(*L.ORDER.columns).collect())
    table = Counter(tuple(r) for r in spark.read.parquet(f"{odd}/order_history_overlap.parquet").select(*L.ORDER.columns).collect())
    want = logged - table
    assert want and Counter(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_altered_amounts(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = set()
    for ledger in L.LEDGERS:
        money = [i for i, f in enumerate(ledger.fields) if f.kind == "money"]
        logged = {tuple(r) for r in ledger_from_records(engine_log(spark, path), ledger).select(*ledger.columns).collect()}
        but_one = defaultdict(set)
        for r in logged:
            for i in money:
                but_one[i, r[:i] + r[i + 1:]].add(r[i])
        for r in spark.read.parquet(f"{path}/{ledger.name}_overlap.parquet").select("id", *ledger.columns).collect():
            row = tuple(r)[1:]
            if row not in logged:
                want |= {(ledger.name, r.id, ledger.columns[i], row[i], v) for i in money for v in but_one[i, row[:i] + row[i + 1:]]}
    got = [tuple(r) for r in reconcile.altered_ledger_rows(spark, path).collect()]
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("job", [reconcile.altered_ledger_rows, reconcile.database_ingest_lag])
def test_log_is_parsed_once_for_all_ledgers(spark, odd, monkeypatch, job):
    calls, parse = [], S.tokenized_statements
    monkeypatch.setattr(S, "tokenized_statements", lambda *args, **kwargs: calls.append(1) or parse(*args, **kwargs))
    assert job(spark, odd).count() > 0 and len(calls) == 1
