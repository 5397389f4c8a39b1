"""Approximate jobs stay within their stated error bounds."""

import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from ledgerloom.plans import ingest, market, topic
from ledgerloom.sources.topic import engine_log


def test_heavy_hitters_bounds(spark, odd):
    keys = pd.read_parquet(f"{odd}/engine_log.parquet", columns=["key"]).key
    n = len(keys)
    counts = Counter(bytes(k) for k in keys if k is not None)
    got = {bytes(r.key): r.records for r in topic.heavy_hitter_keys_approx(spark, odd).collect()}
    for k, c in counts.items():
        if c >= 0.011 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_distinct_traders_within_bounds(spark, sf001):
    t = pd.read_parquet(f"{sf001}/user_deal_history.parquet").dropna(subset=["market", "time", "user_id"])
    t["day"] = (t.time // 86400).astype(int)
    exact = t.groupby(["market", "day"]).user_id.nunique()
    got = {(r.market, r.day.toordinal()): r.traders for r in market.distinct_traders_approx(spark, sf001).collect()}
    epoch = pd.Timestamp("1970-01-01").toordinal()
    for (m, day), n in exact.items():
        est = got[(m, epoch + day)]
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def _rank_ok(values, q, v):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_price_quantiles_rank_error(spark, sf001):
    t = pd.read_parquet(f"{sf001}/user_deal_history.parquet").dropna(subset=["deal_id", "market", "time", "price", "amount"])
    t = t.sort_values("id").groupby("deal_id").head(1)
    t["day"] = (t.time // 86400).astype(int)
    groups = {k: list(g.price) for k, g in t.groupby(["market", "day"])}
    epoch = pd.Timestamp("1970-01-01").toordinal()
    for r in market.price_quantiles_approx(spark, sf001).collect():
        prices = groups[(r.market, r.day.toordinal() - epoch)]
        assert r.deals == len(prices)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in prices and _rank_ok(prices, q, v)


def test_lag_quantiles_rank_error(spark, sf001):
    rows = ingest.engine_times(engine_log(spark, sf001)).where(F.col("engine_time").isNotNull())
    lags = {}
    for r in rows.select("topic", "partition", "lag").collect():
        lags.setdefault((r.topic, r.partition), []).append(r.lag)
    for r in ingest.ingest_lag_quantiles(spark, sf001).collect():
        values = lags[(r.topic, r.partition)]
        assert r.rows == len(values) and r.max_lag == max(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.99, r.p99)
