"""Results worked out by hand where doubles or wide sums would lose digits."""

import statistics
from decimal import Decimal as D
from decimal import getcontext

from ledgerloom.functions.decimals import signed_sum
from ledgerloom.functions.timecols import utc_day, utc_hour
from ledgerloom.functions.values import as_double
from ledgerloom.operators.ranks import medians, nearest_rank
from ledgerloom.plans import market
from pyspark.sql import functions as F

getcontext().prec = 60
TINY = D("0.000000000000000001")


def test_sums_keep_all_digits(spark):
    big = D("2000000000000000000")
    cases = [(big + TINY, big, TINY), (big, big + TINY, D(0)), (-big, TINY, D("0.5")), (D("99999999999999999999"), D(0), D(0)), (D(1), D("1.25"), D("0.75")), (D("-0.3"), D("0.3"), D("-0.6"))]
    df = spark.createDataFrame(cases, "a decimal(38,18), b decimal(38,18), c decimal(38,18)")
    got = [r[0] for r in df.select(signed_sum((1, F.col("a")), (-1, F.col("b")), (-1, F.col("c")))).collect()]
    assert got == [a - b - c for a, b, c in cases]


def test_the_rank_is_exact_among_values_that_are_equal_as_doubles(spark):
    sizes = [D("12345.678901234567000000") + i * TINY for i in range(250)] + [D(1)] * 750
    df = spark.createDataFrame([("A", s) for s in sizes] + [("B", D(3)), ("B", None)], "asset string, size decimal(38,18)")
    got = {r.asset: r.threshold for r in nearest_rank(df, ["asset"], "size", 99).collect()}
    assert got == {"A": sorted(sizes)[989], "B": D(3)}


def test_medians_of_a_group_that_spans_many_ranges(spark):
    prices = {("A", 1): [D(i * 7919 % 20011) for i in range(20000)], ("A", 2): [D(4), D(9)], ("B", 1): [D(5), D(5), D(8), None], ("B", 2): [D(1)] * 3 + [D(2)] * 3}
    df = spark.createDataFrame([(*k, p) for k, ps in prices.items() for p in ps], "market string, hour int, price decimal(38,18)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.market, r.hour): r.median for r in medians(df, ["market", "hour"], "price").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {k: float(statistics.median([p for p in ps if p is not None])) for k, ps in prices.items()}


def test_quantiles_are_real_prices(spark):
    prices = [D("12347.123456789012345678") + i * TINY for i in range(30)]
    rows = [(D(i), "M", 0.0, p, D(1)) for i, p in enumerate(prices)]
    r = market.price_quantiles(spark.createDataFrame(rows, "deal_id decimal(38,0), market string, time double, price decimal(38,18), amount decimal(38,18)")).first()
    assert {r.p50, r.p90, r.p99} <= set(prices)


def test_times_outside_the_calendar_have_no_day(spark):
    df = spark.createDataFrame([(86400.0,), (1.7e15,), (-1e300,), (None,)], "t double")
    days = df.select(utc_day(F.col("t")).cast("string"), utc_hour(F.col("t")).cast("string")).collect()
    assert [r[0] for r in days] == ["1970-01-02", None, None, None] and [r[1] is None for r in days] == [False, True, True, True]


def test_only_sql_numbers_are_times(spark):
    df = spark.createDataFrame([(x,) for x in ["1.5", "-2e3", "NaN", "Infinity", "1.5d", "NULL", ""]], "x string")
    assert [r[0] for r in df.select(as_double(F.col("x"))).collect()] == [1.5, -2000.0, None, None, None, None, None]
