"""What users' holdings were worth at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import utc_day
from ledgerloom.sources.tables import read_table

#: Prices are taken from deals paid in this asset, which itself costs 1.
CURRENCY = "USDT"


def _calendar(balance_days: DataFrame, deal_days: DataFrame) -> DataFrame:
    """(day, nth, days, reported): each day's place among the ``days`` days with balances; a day without takes the next one's.

    One task numbers the distinct days, of which a calendar holds few.
    """
    both = balance_days.select("day", F.lit(1).alias("own")).unionByName(deal_days.select("day", F.lit(0).alias("own")))
    once = both.groupBy("day").agg(F.max("own").alias("own"))
    along = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nth = F.coalesce(F.sum("own").over(along), F.lit(0)).cast("int")
    return once.select("day", nth.alias("nth"), F.sum("own").over(whole).cast("int").alias("days"), (F.col("own") == 1).alias("reported"))


def _each_day(newest: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key and day number from its first row on, with the newest ``value`` by then."""
    following = F.lead("nth").over(Window.partitionBy(*keys).orderBy("nth"))
    until = F.coalesce(following, F.col("days")) - 1
    spans = newest.select(*keys, value, "nth", until.alias("until")).where("nth <= until")
    return spans.select(*keys, value, F.explode(F.sequence("nth", "until")).alias("nth"))


def daily_values(balances: DataFrame, deals: DataFrame) -> DataFrame:
    """(user_id, day, value, unpriced): each user's holdings at the end of every day with balance changes, from their first on.

    Both tables shrink to one row per key and day before days are filled in. Then a user
    has a bounded number of rows, so balances are brought together by user once and stay
    there up to the result.
    """
    held = balances.where("user_id IS NOT NULL AND asset IS NOT NULL AND btype IS NOT NULL AND balance IS NOT NULL").withColumn("day", utc_day(F.col("time"))).where("day IS NOT NULL")
    paid = deals.where((F.col("deal_stock") == CURRENCY) & (F.col("stock") != CURRENCY) & F.col("price").isNotNull()).withColumn("day", utc_day(F.col("time"))).where("day IS NOT NULL")
    newest = lambda value: F.max_by(value, F.struct("time", "id")).alias(value)
    closing = held.groupBy("user_id", "asset", "btype", "day").agg(newest("balance"))
    calendar = _calendar(held.select("day").distinct(), paid.select("day").distinct())

    place = F.max(F.struct("time", "id"))
    prices = paid.groupBy("stock", "day").agg(newest("price"), place.alias("place")).join(F.broadcast(calendar), "day")
    prices = prices.groupBy(F.col("stock").alias("asset"), "nth", "days").agg(F.max_by("price", "place").cast("double").alias("price"))
    prices = _each_day(prices, ["asset"], "price")

    numbered = closing.join(F.broadcast(calendar), "day").repartition("user_id")
    amount = F.coalesce(F.try_sum("balance").cast("double"), F.sum(F.col("balance").cast("double")))  # the second where the exact sum is too large
    holdings = _each_day(numbered, ["user_id", "asset", "btype"], "balance").groupBy("user_id", "asset", "nth").agg(amount.alias("amount"))
    priced = holdings.join(prices, ["asset", "nth"], "left").withColumn("price", F.when(F.col("asset") == CURRENCY, 1.0).otherwise(F.col("price")))
    unpriced = F.count_if((F.col("amount") != 0) & F.col("price").isNull())
    values = priced.groupBy("user_id", "nth").agg(F.coalesce(F.sum(F.col("amount") * F.col("price")), F.lit(0.0)).alias("value"), unpriced.alias("unpriced"))
    return values.join(F.broadcast(calendar.where("reported")), "nth").select("user_id", "day", "value", "unpriced")


def portfolio_value_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily account values from the balance and deal tables."""
    return daily_values(read_table(spark, folder, "balance_history"), read_table(spark, folder, "user_deal_history"))


PORTFOLIO_VALUE_DAILY_SQL = """
WITH b AS (SELECT *, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day FROM balance_history
           WHERE user_id IS NOT NULL AND asset IS NOT NULL AND btype IS NOT NULL AND time IS NOT NULL AND balance IS NOT NULL),
p AS (SELECT stock AS asset, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, arg_max(price, (time, id)) AS price
      FROM user_deal_history WHERE stock IS NOT NULL AND deal_stock = 'USDT' AND time IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
closing AS (SELECT user_id, asset, btype, day, arg_max(balance, (time, id)) AS balance FROM b GROUP BY ALL),
days AS (SELECT DISTINCT day FROM b),
held AS (SELECT user_id, asset, btype, d.day, arg_max(balance, c.day) AS balance FROM closing c JOIN days d ON c.day <= d.day GROUP BY ALL),
amounts AS (SELECT user_id, asset, day, sum(balance) AS amount FROM held GROUP BY ALL),
prices AS (SELECT asset, d.day, CAST(arg_max(price, p.day) AS DOUBLE) AS price FROM p JOIN days d ON p.day <= d.day WHERE asset <> 'USDT' GROUP BY ALL
           UNION ALL SELECT 'USDT', day, 1.0 FROM days)
SELECT user_id, day, coalesce(sum(CAST(amount AS DOUBLE) * price), 0.0) AS value,
       count(*) FILTER (amount <> 0 AND price IS NULL) AS unpriced
FROM amounts LEFT JOIN prices USING (asset, day) GROUP BY ALL
"""
