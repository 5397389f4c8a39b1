"""User activity over the ledger tables: summaries, pairs, sessions, cohorts, positions.

Per-user work is expressed as aggregations (combined map-side, so a market
maker behind a large share of all rows does not fill one task) or as windows
over per-user time buckets, whose size is bounded by the time span and not by
the user's number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import utc_day
from ledgerloom.operators.dedupe import distinct_content
from ledgerloom.sources.tables import read_table


def _deal_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = distinct_content(read_table(spark, folder, "user_deal_history"))
    return rows.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())


CONTENT_DEALS_SQL = """
WITH rows AS (SELECT DISTINCT * EXCLUDE (id) FROM user_deal_history WHERE user_id IS NOT NULL AND time IS NOT NULL)
"""
DAY_SQL = "DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)"


def trading_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.countDistinct("market").alias("markets"),
        F.sum("deal").alias("quote_volume"),
        F.coalesce(F.sum("fee"), F.lit(0).cast("decimal(38,18)")).alias("fees"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def user_trading_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trading_summary(_deal_rows(spark, folder))


USER_TRADING_SUMMARY_SQL = CONTENT_DEALS_SQL + """
SELECT user_id, count(*) AS deals, count(DISTINCT market) AS markets, sum(deal) AS quote_volume,
       coalesce(sum(fee), CAST(0 AS DECIMAL(38,18))) AS fees, min(time) AS first_time, max(time) AS last_time
FROM rows GROUP BY user_id
"""


def pair_totals(rows: DataFrame) -> DataFrame:
    """Distinct deals and their quote volume per unordered user pair."""
    linked = rows.where(
        F.col("deal_user_id").isNotNull() & F.col("deal_id").isNotNull() & (F.col("user_id") != F.col("deal_user_id"))
    ).select(
        F.least("user_id", "deal_user_id").alias("user_a"),
        F.greatest("user_id", "deal_user_id").alias("user_b"),
        "deal_id", "deal", "id",
    )
    per_deal = linked.groupBy("user_a", "user_b", "deal_id").agg(F.min_by("deal", "id").alias("deal"))
    return per_deal.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("deal").alias("quote_volume")
    )


def counterparty_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pair_totals(_deal_rows(spark, folder))


COUNTERPARTY_PAIRS_SQL = """
WITH rows AS (
  SELECT * FROM (SELECT * EXCLUDE (id), min(id) AS id FROM user_deal_history GROUP BY ALL)
  WHERE user_id IS NOT NULL AND time IS NOT NULL),
linked AS (
  SELECT least(user_id, deal_user_id) AS user_a, greatest(user_id, deal_user_id) AS user_b, deal_id, deal, id FROM rows
  WHERE deal_user_id IS NOT NULL AND deal_id IS NOT NULL AND user_id <> deal_user_id),
per_deal AS (SELECT user_a, user_b, deal_id, arg_min_null(deal, id) AS deal FROM linked GROUP BY ALL)
SELECT user_a, user_b, count(*) AS deals, sum(deal) AS quote_volume FROM per_deal GROUP BY ALL
"""


def daily_traders(rows: DataFrame) -> DataFrame:
    return rows.groupBy(utc_day(F.col("time")).alias("day")).agg(
        F.countDistinct("user_id").alias("traders"),
        F.countDistinct(F.when(F.col("role") == 1, F.col("user_id"))).alias("makers"),
        F.countDistinct(F.when(F.col("role") == 2, F.col("user_id"))).alias("takers"),
    )


def daily_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    return daily_traders(_deal_rows(spark, folder))


DAILY_ACTIVE_TRADERS_SQL = CONTENT_DEALS_SQL + f"""
SELECT {DAY_SQL} AS day, count(DISTINCT user_id) AS traders,
       count(DISTINCT CASE WHEN role = 1 THEN user_id END) AS makers,
       count(DISTINCT CASE WHEN role = 2 THEN user_id END) AS takers
FROM rows GROUP BY ALL
"""


def sessions(rows: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """Split each user's rows into sessions separated by gaps above ``gap_seconds``.

    Time is cut into buckets of ``gap_seconds``. Rows inside one bucket are
    closer than the gap, so only a bucket's first row can open a session, and
    only when the user's previous bucket is empty or ended more than the gap
    before it. Rows are aggregated per (user, bucket) first; the window that
    chains buckets into sessions sees one row per active bucket, so a hot
    user's window is bounded by the time span, not by its number of deals.
    """
    bucket = F.floor(F.col("time") / gap_seconds)
    per_bucket = rows.groupBy("user_id", bucket.alias("b")).agg(
        F.min("time").alias("t0"), F.max("time").alias("t1"), F.count(F.lit(1)).alias("n")
    )
    by_user = Window.partitionBy("user_id").orderBy("b")
    prev_b = F.lag("b").over(by_user)
    prev_t1 = F.lag("t1").over(by_user)
    opens = prev_b.isNull() | (prev_b < F.col("b") - 1) | (F.col("t0") - prev_t1 > gap_seconds)
    marked = per_bucket.withColumn("_open", opens)
    running = Window.partitionBy("user_id").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn("_session", F.sum(F.col("_open").cast("int")).over(running))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("t0").alias("session_start"), F.max("t1").alias("session_end"), F.sum("n").cast("long").alias("deals")
    ).drop("_session")


def trader_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions(_deal_rows(spark, folder))


TRADER_SESSIONS_SQL = CONTENT_DEALS_SQL + """,
ordered AS (SELECT user_id, time, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS prev FROM rows),
marked AS (SELECT *, sum(CASE WHEN prev IS NULL OR time - prev > 1800 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS s FROM ordered)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS deals FROM marked GROUP BY user_id, s
"""


def cohorts(rows: DataFrame) -> DataFrame:
    """Users per first-trade day and activity day.

    The first day comes from a window over distinct (user, day) pairs, at most
    one row per user and day.
    """
    days = rows.select("user_id", utc_day(F.col("time")).alias("activity_day")).distinct()
    first = F.min("activity_day").over(Window.partitionBy("user_id"))
    return days.withColumn("cohort_day", first).groupBy("cohort_day", "activity_day").agg(
        F.count(F.lit(1)).alias("users")
    )


def first_trade_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts(_deal_rows(spark, folder))


FIRST_TRADE_COHORTS_SQL = CONTENT_DEALS_SQL + f""",
days AS (SELECT DISTINCT user_id, {DAY_SQL} AS activity_day FROM rows),
c AS (SELECT *, min(activity_day) OVER (PARTITION BY user_id) AS cohort_day FROM days)
SELECT cohort_day, activity_day, count(*) AS users FROM c GROUP BY ALL
"""


def ledger_activity(balances: DataFrame, orders: DataFrame, deals: DataFrame) -> DataFrame:
    """Rows per user and UTC day in each ledger table, without a join.

    Each table is reduced to (user, day, count) on its own; the three are
    stacked and summed, so no key is ever matched across tables.
    """
    def per_day(df, time_col, name):
        rows = distinct_content(df).where(F.col("user_id").isNotNull() & F.col(time_col).isNotNull())
        counted = rows.groupBy("user_id", utc_day(F.col(time_col)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
        return counted.select(
            "user_id", "day",
            *[(F.col("n") if c == name else F.lit(0).cast("long")).alias(c) for c in ("balance_changes", "orders", "deals")],
        )

    stacked = per_day(balances, "time", "balance_changes").unionByName(per_day(orders, "finish_time", "orders")).unionByName(
        per_day(deals, "time", "deals")
    )
    return stacked.groupBy("user_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("balance_changes", "orders", "deals")]
    )


def cross_ledger_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_activity(
        read_table(spark, folder, "balance_history"),
        read_table(spark, folder, "order_history"),
        read_table(spark, folder, "user_deal_history"),
    )


CROSS_LEDGER_USER_DAILY_SQL = """
WITH b AS (SELECT user_id, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, count(*) AS n
           FROM (SELECT DISTINCT * EXCLUDE (id) FROM balance_history) WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
o AS (SELECT user_id, DATE '1970-01-01' + CAST(floor(finish_time / 86400) AS INTEGER) AS day, count(*) AS n
      FROM (SELECT DISTINCT * EXCLUDE (id) FROM order_history) WHERE user_id IS NOT NULL AND finish_time IS NOT NULL GROUP BY ALL),
d AS (SELECT user_id, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, count(*) AS n
      FROM (SELECT DISTINCT * EXCLUDE (id) FROM user_deal_history) WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
k AS (SELECT user_id, day FROM b UNION SELECT user_id, day FROM o UNION SELECT user_id, day FROM d)
SELECT k.user_id, k.day, coalesce(b.n, 0) AS balance_changes, coalesce(o.n, 0) AS orders, coalesce(d.n, 0) AS deals
FROM k LEFT JOIN b USING (user_id, day) LEFT JOIN o USING (user_id, day) LEFT JOIN d USING (user_id, day)
"""


BALANCE_KEY = ["user_id", "asset", "btype"]


def end_of_day_positions(balances: DataFrame) -> DataFrame:
    rows = balances.where(F.expr("user_id IS NOT NULL AND asset IS NOT NULL AND btype IS NOT NULL AND time IS NOT NULL AND balance IS NOT NULL"))
    return rows.groupBy(*BALANCE_KEY, utc_day(F.col("time")).alias("day")).agg(
        F.max_by("balance", F.struct("time", "id")).alias("balance")
    )


def user_positions_eod(spark: SparkSession, folder: str) -> DataFrame:
    return end_of_day_positions(read_table(spark, folder, "balance_history"))


USER_POSITIONS_EOD_SQL = """
SELECT user_id, asset, btype, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day,
       arg_max(balance, (time, id)) AS balance
FROM balance_history
WHERE user_id IS NOT NULL AND asset IS NOT NULL AND btype IS NOT NULL AND time IS NOT NULL AND balance IS NOT NULL
GROUP BY ALL
"""
