"""Plan shape: extraction stays narrow and JVM-side; scans prune columns and push filters."""

from ledgerloom import ledgers as L
from ledgerloom.operators.statements import spread
from ledgerloom.plans import ingest, market, topic
from ledgerloom.plans.ingest import ledger_from_records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_extraction_has_no_shuffle_or_python(spark, sf001):
    plan = _plan(ingest.balance_ledger_from_log(spark, sf001))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_many_split_log_is_parsed_where_it_is_read(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/engine_log.parquet").repartition(16).write.parquet(f"{scratch}/log")
    records = spark.read.parquet(f"{scratch}/log")
    assert spread(records) is records
    plan = _plan(ledger_from_records(spread(records), L.BALANCE))
    assert "Exchange" not in plan


def test_gate_runs_after_the_spread(spark, sf001):
    plan = _plan(ingest.balance_ledger_from_log(spark, sf001))
    below_exchange = plan.split("Exchange RoundRobinPartitioning")[1]
    assert "RLIKE" not in below_exchange


def test_field_split_runs_once(spark, sf001):
    plan = ingest.balance_ledger_from_log(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?s)\\G((?:[^,") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    df = market.market_volume_daily(spark, sf001)
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    read = {tuple(leaves.apply(i).requiredSchema().fieldNames()) for i in range(leaves.size())}
    assert read == {("id", "time", "market", "deal_id", "price", "amount", "deal")}


def test_replay_window_pushes_filters(spark, sf001):
    plan = _plan(topic.log_replay_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(timestamp), EqualTo(topic,exch.me.history)" in plan


def test_top_traders_limit_before_shuffle(spark, sf001):
    plan = _plan(market.top_traders_by_volume(spark, sf001))
    assert "WindowGroupLimit" in plan
