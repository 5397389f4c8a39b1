"""Health of the message topic: redelivery, producer retries, offset gaps, key skew, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.topic import engine_log, replay_window

POSITION = ["topic", "partition", "offset"]


def redelivered(records: DataFrame) -> DataFrame:
    return records.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return redelivered(engine_log(spark, folder))


REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM engine_log GROUP BY ALL HAVING count(*) >= 2
"""


def producer_retries(records: DataFrame) -> DataFrame:
    """Messages sent more than once: equal (topic, key, value) at several positions.

    Hashes at more than one position name the candidates, and only candidates are
    compared in full. Both counts aggregate map-side, so a message retried very
    often still leaves each task as one partial row.
    """
    msg = ["topic", "key", "value"]
    hashed = records.where(F.col("value").isNotNull() & (F.length("value") > 0)).withColumn("_hash", F.xxhash64(*msg))
    seen = hashed.select("_hash", "partition", "offset").distinct().groupBy("_hash").count()
    rows = hashed.join(seen.where("count > 1"), "_hash", "left_semi")
    positions = rows.select(*msg, "partition", "offset").distinct()
    per_message = positions.groupBy(*msg).agg(
        F.count(F.lit(1)).alias("positions"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return per_message.where(F.col("positions") >= 2)


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return producer_retries(engine_log(spark, folder))


PRODUCER_RETRY_DUPLICATES_SQL = """
WITH p AS (SELECT DISTINCT topic, key, value, "partition", "offset" FROM engine_log WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT topic, key, value, count(*) AS positions, min("offset") AS first_offset, max("offset") AS last_offset
FROM p GROUP BY topic, key, value HAVING count(*) >= 2
"""


def partition_completeness(records: DataFrame) -> DataFrame:
    per = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.countDistinct("offset").alias("present"),
    )
    return per.withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("present"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return partition_completeness(engine_log(spark, folder))


OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(DISTINCT "offset") AS present,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM engine_log GROUP BY ALL
"""


def hot_keys(records: DataFrame, top: int = 20) -> DataFrame:
    """The keys with most records; the null key is one group.

    The top rows come from a bounded sort (each task keeps ``top`` rows); the
    total is a scalar subquery over the same scan.
    """
    total = records.agg(F.count(F.lit(1)).alias("n"))
    counts = records.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    ranked = counts.orderBy(F.col("records").desc(), F.col("key").asc_nulls_first()).limit(top)
    return ranked.select("key", "records", (F.col("records") / total.scalar()).alias("share"))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return hot_keys(engine_log(spark, folder))


HOT_KEY_REPORT_SQL = """
WITH c AS (SELECT key, count(*) AS records FROM engine_log GROUP BY key)
SELECT key, records, records / (SELECT count(*) FROM engine_log) AS share
FROM c ORDER BY records DESC, key ASC NULLS FIRST LIMIT 20
"""


def heavy_hitters(records: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys with at least ``share`` of all rows, from one mergeable sketch of at most ``tracked`` counters."""
    found = records.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(hex(key), {int(2 / share)}, {tracked})").alias("top"))
    return found.select("n", F.inline("top")).where((F.col("count") >= share * F.col("n")) & F.col("item").isNotNull()).select(
        F.unhex("item").alias("key"), F.col("count").alias("records")
    )


def heavy_hitter_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(engine_log(spark, folder))


def log_replay_window(
    spark: SparkSession, folder: str, start: str = "2026-11-04 00:00:00", end: str = "2026-11-05 00:00:00"
) -> DataFrame:
    return replay_window(engine_log(spark, folder), start, end)


LOG_REPLAY_WINDOW_SQL = """
SELECT * FROM engine_log WHERE topic = 'exch.me.history'
  AND timestamp >= TIMESTAMPTZ '2026-11-04 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-11-05 00:00:00+00'
"""
