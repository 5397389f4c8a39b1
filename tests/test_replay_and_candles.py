"""Replayed rejects, late deals and ingest lag against plain Python."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom import ledgers as L
from ledgerloom.functions import values as V
from ledgerloom.plans import reconcile
from ledgerloom.plans.ingest import engine_log, positioned_ledger


def test_number_quotes(spark):
    cases = {"'5'": "5", '" -1.5 "': "-1.5", "'NULL'": "'NULL'", "' null '": "' null '", "''": "''", "' '": "' '", "5": "5", "'5": "'5", "NULL": "NULL"}
    rows = spark.createDataFrame(list(cases.items()), "x string, want string")
    assert rows.where(V.without_number_quotes(F.col("x")) != F.col("want")).collect() == []


def test_lag_of_the_tables(spark, odd):
    want = set()
    for ledger in L.LEDGERS:
        held = {tuple(r) for r in spark.read.parquet(f"{odd}/{ledger.name}_overlap.parquet").select(*ledger.columns).collect()}
        parts, seen = defaultdict(list), set()
        for r in positioned_ledger(engine_log(spark, odd), ledger).collect():
            if (r.topic, r.partition, r.offset, r.stmt_idx) not in seen:
                seen.add((r.topic, r.partition, r.offset, r.stmt_idx))
                parts[r.topic, r.partition].append((r.offset, r.timestamp.timestamp(), tuple(r[c] for c in ledger.columns) in held))
        for (topic, partition), rows in parts.items():
            end = max(rows)
            written = max((r for r in rows if r[2]), default=None)
            behind = sum(written is None or r[0] > written[0] for r in rows)
            want.add((ledger.name, topic, partition, end[0], written and written[0], behind, written and round(end[1] - written[1], 3)))
    got = reconcile.database_ingest_lag(spark, odd).collect()
    assert want and {(*tuple(r)[:6], None if r.seconds_behind is None else round(r.seconds_behind, 3)) for r in got} == want
