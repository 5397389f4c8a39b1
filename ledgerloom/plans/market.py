"""Market statistics over the user_deal_history table.

Deal-level reports count each ``deal_id`` once, with the values of its row with
the smallest id (both sides of a deal are rows). Every grouping is an
aggregation that Spark combines map-side, so a hot market or hour never lands
whole in one task; windows run only over already-aggregated hourly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import utc_day, utc_hour, utc_minute
from ledgerloom.operators.dedupe import distinct_content, one_row_per_deal
from ledgerloom.operators.ranks import medians
from ledgerloom.sources.tables import read_table


def _deals(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return one_row_per_deal(read_table(spark, folder, "user_deal_history"), list(columns))


DEALS_SQL = """
WITH deals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY id) AS rn FROM user_deal_history
    WHERE deal_id IS NOT NULL AND market IS NOT NULL AND time IS NOT NULL
      AND price IS NOT NULL AND amount IS NOT NULL)
  WHERE rn = 1)
"""


def volume_by_market_day(deals: DataFrame) -> DataFrame:
    return deals.groupBy("market", utc_day(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("amount").alias("base_volume"),
        F.sum("deal").alias("quote_volume"),
    )


def market_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    return volume_by_market_day(_deals(spark, folder, "deal"))


MARKET_VOLUME_DAILY_SQL = DEALS_SQL + """
SELECT market, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day,
       count(*) AS deals, sum(amount) AS base_volume, sum(deal) AS quote_volume
FROM deals GROUP BY ALL
"""


def candles(deals: DataFrame, bucket=utc_minute) -> DataFrame:
    """Open, high, low, close and volume per market and time bucket."""
    order = F.struct("time", "deal_id")
    return deals.groupBy("market", bucket(F.col("time")).alias("minute")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("amount").alias("volume"),
        F.count(F.lit(1)).alias("deals"),
    )


def ohlcv_candles_1m(spark: SparkSession, folder: str) -> DataFrame:
    return candles(_deals(spark, folder))


OHLCV_CANDLES_1M_SQL = DEALS_SQL + """
SELECT market, make_timestamp(CAST(floor(time / 60) * 60000000 AS BIGINT)) AS minute,
       arg_min(price, (time, deal_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, deal_id)) AS close, sum(amount) AS volume, count(*) AS deals
FROM deals GROUP BY ALL
"""


def vwap_by_market_hour(deals: DataFrame) -> DataFrame:
    price, amount = F.col("price").cast("double"), F.col("amount").cast("double")
    hourly = deals.groupBy("market", utc_hour(F.col("time")).alias("hour")).agg(
        F.sum(price * amount).alias("_pv"),
        F.sum("amount").alias("_amount"),
        F.sum(amount).alias("_amount_d"),
        F.count(F.lit(1)).alias("deals"),
    )
    return hourly.where(F.col("_amount") != 0).select(
        "market", "hour", (F.col("_pv") / F.col("_amount_d")).alias("vwap"), "deals"
    )


def market_vwap_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return vwap_by_market_hour(_deals(spark, folder))


MARKET_VWAP_HOURLY_SQL = DEALS_SQL + """
SELECT market, make_timestamp(CAST(floor(time / 3600) * 3600000000 AS BIGINT)) AS hour,
       sum(CAST(price AS DOUBLE) * CAST(amount AS DOUBLE)) / sum(CAST(amount AS DOUBLE)) AS vwap,
       count(*) AS deals
FROM deals GROUP BY ALL HAVING sum(amount) <> 0
"""


def trailing_day_volume(deals: DataFrame) -> DataFrame:
    """Base volume over [H - 23h, H + 1h) at each hour H with trading.

    Deals are first reduced to one row per market and hour; the range window
    then runs over those hourly rows, at most 24 per market-day.
    """
    hourly = deals.groupBy("market", (F.floor(F.col("time") / 3600) * 3600).alias("h")).agg(
        F.sum("amount").alias("v"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("market").orderBy("h").rangeBetween(-23 * 3600, 0)
    return hourly.select(
        "market",
        F.timestamp_seconds("h").alias("hour"),
        F.sum("v").over(w).alias("volume_24h"),
        F.sum("n").over(w).cast("long").alias("deals_24h"),
    )


def rolling_24h_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trailing_day_volume(_deals(spark, folder))


ROLLING_24H_VOLUME_SQL = DEALS_SQL + """,
hourly AS (SELECT market, floor(time / 3600) * 3600 AS h, sum(amount) AS v, count(*) AS n FROM deals GROUP BY ALL)
SELECT a.market, make_timestamp(CAST(a.h * 1000000 AS BIGINT)) AS hour, sum(b.v) AS volume_24h, sum(b.n) AS deals_24h
FROM hourly a JOIN hourly b ON a.market = b.market AND b.h BETWEEN a.h - 23 * 3600 AND a.h
GROUP BY a.market, a.h
"""


def fees_by_market_day_role(deals_table: DataFrame) -> DataFrame:
    rows = distinct_content(deals_table).where(F.col("market").isNotNull() & F.col("time").isNotNull())
    return rows.groupBy("market", utc_day(F.col("time")).alias("day"), "role").agg(
        F.sum("fee").alias("fee"), F.count(F.lit(1)).alias("rows")
    )


def fee_totals_daily(spark: SparkSession, folder: str) -> DataFrame:
    return fees_by_market_day_role(read_table(spark, folder, "user_deal_history"))


CONTENT_DEALS_SQL = """
WITH rows AS (SELECT DISTINCT * EXCLUDE (id) FROM user_deal_history)
"""

FEE_TOTALS_DAILY_SQL = CONTENT_DEALS_SQL + """
SELECT market, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, role,
       sum(fee) AS fee, count(*) AS rows
FROM rows WHERE market IS NOT NULL AND time IS NOT NULL GROUP BY ALL
"""


def price_outliers(deals: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Deals priced more than ``tolerance`` away from their market-hour median.

    The medians are exact and joined back on (market, hour); adaptive execution
    picks the join strategy from their measured size.
    """
    hour = F.floor(F.col("time") / 3600)
    keyed = deals.select("deal_id", "market", "time", "price", hour.alias("_h"))
    middle = medians(keyed, ["market", "_h"], "price").withColumnRenamed("median", "median_price")
    price = F.col("price").cast("double")
    joined = keyed.join(middle, ["market", "_h"])
    return joined.where(
        (F.col("median_price") > 0) & (F.abs(price - F.col("median_price")) > tolerance * F.col("median_price"))
    ).select(
        "deal_id", "market", "time", "price", "median_price",
        ((price - F.col("median_price")) / F.col("median_price")).alias("deviation"),
    )


def price_outlier_deals(spark: SparkSession, folder: str) -> DataFrame:
    return price_outliers(_deals(spark, folder))


PRICE_OUTLIER_DEALS_SQL = DEALS_SQL + """,
keyed AS (SELECT deal_id, market, time, price, floor(time / 3600) AS h FROM deals),
med AS (SELECT market, h, median(CAST(price AS DOUBLE)) AS median_price FROM keyed GROUP BY ALL)
SELECT deal_id, market, time, price, median_price,
       (CAST(price AS DOUBLE) - median_price) / median_price AS deviation
FROM keyed JOIN med USING (market, h)
WHERE median_price > 0 AND abs(CAST(price AS DOUBLE) - median_price) > 0.05 * median_price
"""


def quote_share_by_day_platform(deals: DataFrame) -> DataFrame:
    daily = deals.groupBy(utc_day(F.col("time")).alias("day"), "platform").agg(F.sum("deal").alias("quote_volume"))
    total = F.sum("quote_volume").over(Window.partitionBy("day"))
    share = F.when(total != 0, F.col("quote_volume").cast("double") / total.cast("double"))
    return daily.select("day", "platform", "quote_volume", share.alias("share"))


def platform_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quote_share_by_day_platform(_deals(spark, folder, "platform", "deal"))


PLATFORM_SHARE_DAILY_SQL = DEALS_SQL + """,
daily AS (SELECT DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, platform, sum(deal) AS quote_volume
          FROM deals GROUP BY ALL)
SELECT day, platform, quote_volume,
       CASE WHEN sum(quote_volume) OVER (PARTITION BY day) <> 0
            THEN CAST(quote_volume AS DOUBLE) / CAST(sum(quote_volume) OVER (PARTITION BY day) AS DOUBLE) END AS share
FROM daily
"""


def price_quantiles(deals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 price per market and day (rank error at most n / accuracy).

    The estimates are doubles; each is answered by the smallest real price at or above it.
    """
    day, price = utc_day(F.col("time")).alias("day"), F.col("price").cast("double")
    estimates = deals.groupBy("market", day).agg(F.percentile_approx(price, F.array(*map(F.lit, (0.5, 0.9, 0.99))), accuracy).alias("q"))
    rows = deals.select("market", day, "price").alias("d").join(
        estimates.alias("e"), (F.col("d.market") == F.col("e.market")) & F.col("d.day").eqNullSafe(F.col("e.day"))
    )
    real = [F.min(F.when(price >= F.col("q")[i], F.col("price"))).alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    return rows.groupBy("d.market", "d.day").agg(F.count(F.lit(1)).alias("deals"), *real)


def price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return price_quantiles(_deals(spark, folder))


def distinct_traders(deals_table: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per market and day from mergeable HLL sketches.

    The sketch keeps exact coupon lists for small groups, so small counts come
    out exact; large ones carry a relative error near 1.04 / sqrt(2^lg_config_k).
    """
    rows = deals_table.where(F.col("market").isNotNull() & F.col("time").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("market", utc_day(F.col("time")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("traders")
    )


def distinct_traders_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_traders(read_table(spark, folder, "user_deal_history"))


def top_traders(deals_table: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the largest quote volume per market.

    A rank filter over a window lets Spark run a partial group limit before
    the shuffle, so each task sends at most k rows per market.
    """
    rows = distinct_content(deals_table).where(
        F.col("user_id").isNotNull() & F.col("time").isNotNull() & F.col("market").isNotNull() & F.col("deal").isNotNull()
    )
    volume = rows.groupBy("market", "user_id").agg(F.sum("deal").alias("volume"))
    w = Window.partitionBy("market").orderBy(F.col("volume").desc(), F.col("user_id").asc())
    ranked = volume.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("market", F.col("rank").cast("int"), "user_id", "volume")


def top_traders_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return top_traders(read_table(spark, folder, "user_deal_history"))


TOP_TRADERS_BY_VOLUME_SQL = CONTENT_DEALS_SQL + """,
vol AS (SELECT market, user_id, sum(deal) AS volume FROM rows
        WHERE user_id IS NOT NULL AND time IS NOT NULL AND market IS NOT NULL AND deal IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY market ORDER BY volume DESC, user_id) AS INTEGER) AS rank FROM vol)
SELECT market, rank, user_id, volume FROM ranked WHERE rank <= 10
"""
