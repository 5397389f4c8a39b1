"""What trades cost their users, and whether their balances covered them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.decimals import signed_sum
from ledgerloom.operators.dedupe import distinct_content
from ledgerloom.operators.ordered import in_ranges, running
from ledgerloom.sources.tables import read_table

SALE, PURCHASE = 1, 2
POSITION = ["user_id", "market"]


def _matched_until(trades: DataFrame) -> DataFrame:
    """Trades with ``until``: for a purchase all units bought so far, for a sale all bought units that are sold by then.

    A user can't sell more than is open. What was ever sold beyond that is the greatest lead
    that sales had over purchases, so the units matched so far are those sold less that lead.
    """
    order = ["time", "id"]
    amount, sale = F.col("amount"), F.col("side") == SALE
    none = F.lit(0).cast("decimal(38,18)")
    signed = trades.select("*", F.when(sale, none).otherwise(amount).alias("buys"), F.when(sale, amount).otherwise(none).alias("sells"), F.when(sale, amount).otherwise(-amount).alias("leads"))
    ranged = in_ranges(signed, POSITION, order, "trades")
    summed = running(ranged, POSITION, order, {"bought": ("sum", "buys"), "sold": ("sum", "sells"), "lead": ("sum", "leads")})
    led = running(summed, POSITION, order, {"most": ("max", "lead")})
    matched = signed_sum((1, F.col("sold")), (-1, F.greatest("most", none)))
    return led.select(*trades.columns, F.when(sale, matched).otherwise(F.col("bought")).alias("until"))


def cost_of_sales(deals: DataFrame) -> DataFrame:
    """(id, user_id, market, time, amount, matched, cost, proceeds) of every sale in ``deals``, oldest purchases first.

    Bought units stand in a row in the order of purchase. Each purchase and each sale ends
    at some unit of that row, and the units between two neighbouring ends belong to the next
    purchase and the next sale above them. So no sale looks through the purchases before it.
    """
    usable = F.expr("side IN (1, 2) AND user_id IS NOT NULL AND market IS NOT NULL AND time IS NOT NULL AND price IS NOT NULL AND amount > 0")
    trades = distinct_content(deals.where(usable)).select("id", *POSITION, "time", "side", "price", "amount")
    ends = _matched_until(trades)

    sale = F.col("side") == SALE
    down = [(-F.col("until")).alias("below"), (-F.col("time")).alias("back"), (-F.col("id")).alias("nth")]
    points = ends.select(*POSITION, *down, "until", F.when(sale, F.struct("id", "time", "amount", "price")).alias("sale"), F.when(~sale, F.col("price")).alias("paid"))
    first = F.lit(0).cast("decimal(38,18)")
    floor = ends.select(*POSITION).distinct().select(*POSITION, (-first).alias("below"), F.lit(float("inf")).alias("back"), F.lit(0).cast("long").alias("nth"), first.alias("until"))
    order = ["below", "back", "nth"]
    ranged = in_ranges(points.unionByName(floor, allowMissingColumns=True), POSITION, order, "units")
    above = running(ranged, POSITION, order, {"top": ("last", "until"), "by": ("last", "sale"), "lot": ("last", "paid")}, before=True)

    units = signed_sum((1, F.col("top")), (-1, F.col("until")))
    parts = above.where("by IS NOT NULL").select(*POSITION, "by", units.alias("units"), (units.cast("double") * F.col("lot").cast("double")).alias("cost"))
    matched = parts.groupBy(F.col("by.id").alias("id")).agg(F.sum("units").alias("matched"), F.sum("cost").alias("cost"))
    sales = ends.where(sale).join(matched, "id", "left")
    matched_units = F.coalesce("matched", first)
    return sales.select(
        "id", *POSITION, "time", "amount", matched_units.alias("matched"), F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (matched_units.cast("double") * F.col("price").cast("double")).alias("proceeds"),
    )


def fifo_cost_basis(spark: SparkSession, folder: str) -> DataFrame:
    """What each sale in the deal table originally cost its user."""
    return cost_of_sales(read_table(spark, folder, "user_deal_history"))


def balances_before(deals: DataFrame, balances: DataFrame) -> DataFrame:
    """(id, user_id, time, stock_balance, money_balance): every deal row with its user's available balances just before it.

    Deals and balance changes of a user and asset are put in one order of time, a deal ahead
    of changes at its own time, and the newest balance is carried along.
    """
    key, order = ["user_id", "asset"], ["time", "change", "nth"]
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(c).alias("asset")) for s, c in ((0, "stock"), (1, "deal_stock"))]))
    asked = deals.select("id", "user_id", "time", sides.alias("s")).select("id", "user_id", "time", "s.side", "s.asset")
    known = F.expr("user_id IS NOT NULL AND asset IS NOT NULL AND time IS NOT NULL")
    changes = balances.where(known & F.col("balance").isNotNull() & (F.col("btype") == "available"))
    points = asked.where(known).select(*key, "time", F.lit(0).alias("change"), (2 * F.col("id") + F.col("side")).alias("nth"), "id", "side")
    changes = changes.select(*key, "time", F.lit(1).alias("change"), F.col("id").alias("nth"), "balance")
    ranged = in_ranges(points.unionByName(changes, allowMissingColumns=True), key, order, "balances")
    found = running(ranged, key, order, {"newest": ("last", "balance")}).where("change = 0").select("id", "user_id", "time", "side", "newest")
    unknown = asked.where(~known).select("id", "user_id", "time", "side", F.lit(None).cast("decimal(38,18)").alias("newest"))
    of_side = lambda side, name: F.max(F.when(F.col("side") == side, F.col("newest"))).alias(name)
    return found.unionByName(unknown).groupBy("id", "user_id", "time").agg(of_side(0, "stock_balance"), of_side(1, "money_balance"))


def deal_balance_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each deal of the table with what its user held of both assets just before it."""
    return balances_before(read_table(spark, folder, "user_deal_history"), read_table(spark, folder, "balance_history"))
