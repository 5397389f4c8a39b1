"""One-minute candles from a stream, and the deals that came too late for theirs.

A deal counts at its first arrival: the earliest record that holds it. Records may be
read in any order and come again, so an arrival is final only when nothing earlier can
follow. Each micro-batch therefore adds its own first arrival of each deal, and readers
keep the earliest over all batches. That gives the same candles and the same late deals
whatever the order of records and the borders of batches, and a batch costs in
proportion to its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import ledgers as L
from ledgerloom.functions.timecols import epoch_seconds, utc_minute
from ledgerloom.operators import statements as S
from ledgerloom.plans.ingest import positioned_ledger
from ledgerloom.sinks import batches
from ledgerloom.streaming.ingest import run_batches

#: Seconds after its minute's end in which a candle still takes deals, in record time.
OPEN_FOR = 600
COMPACT_EVERY = 50


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The earliest of ``arrivals(deal_id, place, deal)`` of each deal."""
    return arrivals.groupBy("deal_id").agg(F.min("place").alias("place"), F.min_by("deal", "place").alias("deal"))


def deal_arrivals(records: DataFrame) -> DataFrame:
    """First arrival of each usable deal among the records: where it stands and what it says."""
    deals = positioned_ledger(S.spread(records), L.DEAL).dropna(subset=["deal_id", "market", "time", "price", "amount"])
    place, deal = F.struct("timestamp", *S.POSITION, "stmt_idx"), F.struct("market", "time", "price", "amount")
    return first_arrivals(deals.select("deal_id", place.alias("place"), deal.alias("deal")))


def start_candles(source: DataFrame, root: str, checkpoint: str, bounded: bool = False, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep ``root`` current with the stream; see ``read_candles`` and ``read_late_deals``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batches.write_attempt(deal_arrivals(batch), root, batch_id)
        if (batch_id + 1) % compact_every == 0:
            batches.rewrite(batch.sparkSession, root, first_arrivals)

    return run_batches(source, run, checkpoint, bounded)


def _judged(spark: SparkSession, root: str) -> DataFrame:
    rows = first_arrivals(batches.read_batches(spark, root)).select("deal_id", "deal.*", F.col("place.timestamp").alias("record_time"))
    closes = F.floor(F.col("time") / 60) * 60 + 60 + OPEN_FOR
    return rows.withColumn("minute", utc_minute(F.col("time"))).withColumn("late", epoch_seconds(F.col("record_time")) >= closes)


def read_late_deals(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose first record came when their candle had closed, to correct published candles."""
    return _judged(spark, root).where("late").select("deal_id", "market", "minute", "time", "price", "amount", "record_time")


def read_candles(spark: SparkSession, root: str) -> DataFrame:
    """One candle per market and minute, of the deals that came in time."""
    order = F.struct("time", "deal_id")
    return _judged(spark, root).where("NOT late").groupBy("market", "minute").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("deals"),
    )
