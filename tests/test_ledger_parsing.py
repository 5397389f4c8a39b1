"""Ledger extraction from the log against the plain-Python reading of the rules."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerloom import ledgers as L
from ledgerloom.operators import parse
from ledgerloom.operators import statements as S
from ledgerloom.plans import ingest
from tests import bruteforce as B


def _records(folder):
    return pq.read_table(f"{folder}/engine_log.parquet", columns=["value"]).column("value").to_pylist()


def _spark_rows(df, ledger):
    return Counter(tuple(r[c] for c in ledger.columns) for r in df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "ledger,job",
    [(L.BALANCE, ingest.balance_ledger_from_log), (L.ORDER, ingest.order_ledger_from_log), (L.DEAL, ingest.deal_ledger_from_log)],
)
def test_ledger_matches_bruteforce(spark, request, which, ledger, job):
    folder = request.getfixturevalue(which)
    expected, _ = B.ledger_rows(_records(folder), ledger.name)
    got = _spark_rows(job(spark, folder), ledger)
    assert got == Counter(expected)
    assert sum(got.values()) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rejects_match_bruteforce(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = Counter()
    recs = _records(folder)
    for name in B.LEDGER_NAMES:
        expected.update(B.ledger_rows(recs, name)[1])
    got = Counter(tuple(r) for r in ingest.statement_rejects(spark, folder).collect())
    assert got == expected


def test_ledger_schemas(spark, sf001):
    for ledger, job in [(L.BALANCE, ingest.balance_ledger_from_log), (L.ORDER, ingest.order_ledger_from_log), (L.DEAL, ingest.deal_ledger_from_log)]:
        assert job(spark, sf001).schema == ledger.record_schema()


def test_code_that_types_all_ledgers_is_short_enough_to_compile(spark, odd, capsys):
    log = spark.read.parquet(f"{odd}/engine_log.parquet")
    parse.parse_all(S.tokenized_statements(log), S.POSITION).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods, however often they run


@pytest.mark.parametrize("ledger", L.LEDGERS, ids=lambda x: x.name)
def test_typing_all_ledgers_gives_the_rows_of_each(spark, odd, ledger):
    tokenized = S.tokenized_statements(ingest.engine_log(spark, odd))
    together = parse.rows_of(parse.parse_all(tokenized, S.POSITION), ledger, S.POSITION)
    alone = parse.ledger_rows(tokenized, ledger, S.POSITION)
    assert together.schema == alone.schema and alone.count() > 0
    assert together.exceptAll(alone).count() == 0 == alone.exceptAll(together).count()
