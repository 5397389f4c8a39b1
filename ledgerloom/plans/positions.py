"""Newest balance per (user, asset, balance type): a snapshot merged from the table and the log.

Candidates are ordered by time; at equal times a log row beats a table row,
then the greatest source position (topic, partition, offset, statement) among
log rows or the greatest id among table rows wins. The order is kept in the
snapshot as ``rank``, so merging more rows later gives the same winner as
merging everything at once, whatever the batch boundaries or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import ledgers as L
from ledgerloom.plans.ingest import engine_log, positioned_ledger
from ledgerloom.sources.tables import read_table

KEY = ["user_id", "asset", "btype"]
REQUIRED = "user_id IS NOT NULL AND asset IS NOT NULL AND btype IS NOT NULL AND time IS NOT NULL AND balance IS NOT NULL"

RANK = T.StructType(
    [
        T.StructField("time", T.DoubleType()),
        T.StructField("from_log", T.BooleanType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("stmt_idx", T.IntegerType()),
        T.StructField("id", T.LongType()),
    ]
)


def table_candidates(balances: DataFrame) -> DataFrame:
    rows = balances.where(F.expr(REQUIRED))
    rank = F.struct(
        F.col("time"), F.lit(False).alias("from_log"), F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("int").alias("stmt_idx"), F.col("id").cast("long").alias("id"),
    )
    return rows.select(*KEY, "balance", "time", rank.alias("rank"))


def log_candidates(positioned: DataFrame) -> DataFrame:
    """Balance rows with topic positions (as from ``positioned_ledger``)."""
    rows = positioned.where(F.expr(REQUIRED))
    rank = F.struct(
        F.col("time"), F.lit(True).alias("from_log"), F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("stmt_idx"), F.lit(None).cast("long").alias("id"),
    )
    return rows.select(*KEY, "balance", "time", rank.alias("rank"))


def merge_latest(snapshot: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert: keys in ``candidates`` update the snapshot when they rank higher; new keys are inserted.

    One aggregation per key with ``max_by``, combined map-side, so a user with
    a huge share of the updates still sends one partial row per task.
    """
    both = snapshot.select(*KEY, "balance", "time", "rank").unionByName(candidates)
    best = both.groupBy(*KEY).agg(F.max_by(F.struct("balance", "time", "rank"), "rank").alias("w"))
    return best.select(*KEY, "w.balance", "w.time", "w.rank")


def user_balance_latest(spark: SparkSession, folder: str) -> DataFrame:
    seed = table_candidates(read_table(spark, folder, "balance_history"))
    updates = log_candidates(positioned_ledger(engine_log(spark, folder), L.BALANCE))
    return merge_latest(seed, updates).select(*KEY, "balance", "time")
