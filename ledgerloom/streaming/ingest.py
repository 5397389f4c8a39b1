"""Streaming ingest of the engine log.

The batch plans of ``ledgerloom.operators`` are stream-safe (narrow,
built-in expressions), so the same transforms run on ``readStream`` input.
Live runs use a 10-second processing-time trigger; bounded runs use
``availableNow`` to drain what is there and stop. Every query has its own
checkpoint, so a restart resumes from the committed offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import ledgers as L
from ledgerloom.operators import parse
from ledgerloom.operators import statements as S
from ledgerloom.functions.timecols import timestamp_hour
from ledgerloom.plans.ingest import count_outcomes, exactly_once_balance, ledger_from_records, positioned_ledger
from ledgerloom.plans.positions import KEY as BALANCE_KEY
from ledgerloom.plans.positions import log_candidates, merge_latest, table_candidates
from ledgerloom.sinks import batches
from ledgerloom.sinks.jdbc import StagedBatch
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.topic import HISTORY_TOPIC, engine_log_stream, subscribe

LIVE_TRIGGER = "10 seconds"
POSITION_KEY = ["topic", "partition", "offset", "stmt_idx"]


def spread_stream(records: DataFrame, partitions: int | None) -> DataFrame:
    """Spread each micro-batch of a source that yields few partitions (one dump file, a
    topic with few partitions) over ``partitions`` tasks before parsing."""
    return records.repartition(partitions) if partitions else records


def _trigger(writer, bounded: bool):
    return writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=LIVE_TRIGGER)


def _finish(query: StreamingQuery, bounded: bool) -> StreamingQuery:
    if bounded:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_batches(source: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Hand each micro-batch of ``source`` to ``run``."""
    return _finish(_trigger(source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), bounded).start(), bounded)


# ---------------------------------------------------------------- append streams


def start_append(rows: DataFrame, sink: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Append-mode Parquet sink; the file sink's log makes each batch visible exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    return _finish(_trigger(writer, bounded).start(), bounded)


def log_stream_scan_to(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, topics=HISTORY_TOPIC) -> DataFrame:
    start_append(subscribe(source, topics), sink, checkpoint, bounded=True)
    return spark.read.parquet(sink)


def balance_stream_to(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, bounded: bool = True) -> DataFrame:
    start_append(ledger_from_records(source, L.BALANCE), sink, checkpoint, bounded)
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- fan-out


OUTPUTS = (L.BALANCE.name, L.ORDER.name, L.DEAL.name, "statement_rejects", "ingest_gate_counts")


def fan_out_batch(root: str, write: Callable[[DataFrame, str, int], None] | None = None):
    """A foreachBatch function: parse the batch once, write three ledgers, the rejects and gate counts.

    One pass types every statement for its ledger and finds its reject reason,
    keeping one row for records without statements; that result is cached for
    the five writes and released after. The gate counts (records seen, empty,
    gated, rows and rejects per topic and hour) come from the same cache, so
    silent gate losses show beside every batch. Any failed write raises and
    stops the query before the batch's offsets are committed, so the batch is
    retried as a whole.
    """

    def default_write(rows: DataFrame, name: str, batch_id: int) -> None:
        batches.write_attempt(rows, f"{root}/{name}", batch_id)

    writer = write or default_write

    def run(batch: DataFrame, batch_id: int) -> None:
        records = S.spread(batch).withColumn("hour", timestamp_hour(F.col("timestamp")))
        keep = [*S.POSITION, "hour"]
        statements = S.every_record_statements(records, keep=keep, with_text=True)
        parsed = parse.parse_all(statements, [*keep, "text", "empty", "passed", "stmt_idx"])
        # Keep the whole message only beside statements that are rejects.
        parsed = parsed.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))).persist()
        try:
            for ledger in L.LEDGERS:
                writer(parse.rows_of(parsed, ledger, [*S.POSITION, "stmt_idx"]), ledger.name, batch_id)
            rejects = parsed.where(F.col("reason").isNotNull()).select(
                *S.POSITION, F.col("text").alias("value"), F.col("stmt_idx").cast("int"), "ledger", "reason"
            )
            writer(rejects, "statement_rejects", batch_id)
            writer(count_outcomes(parsed), "ingest_gate_counts", batch_id)
        finally:
            parsed.unpersist()

    return run


def start_fan_out(source: DataFrame, root: str, checkpoint: str, bounded: bool = False, write=None) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(fan_out_batch(root, write)).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, bounded).start(), bounded)


def database_batch(url: str, root: str, stream: str, properties: dict[str, str] | None = None):
    """foreachBatch: the fan-out's ledger rows to the database, rejects and gate counts to ``root``; each batch once.

    The database's transaction comes last. A batch that it holds has thus been written
    everywhere, and is skipped when the stream delivers it again.
    """
    ledgers = {ledger.name: ledger for ledger in L.LEDGERS}

    def run(batch: DataFrame, batch_id: int) -> None:
        staged = StagedBatch(batch.sparkSession, url, stream, batch_id, properties)
        if staged.arrived():
            return

        def write(rows: DataFrame, name: str, batch_id: int) -> None:
            if name in ledgers:
                staged.stage(rows, ledgers[name])
            else:
                batches.write_attempt(rows, f"{root}/{name}", batch_id)

        try:
            fan_out_batch(root, write)(batch, batch_id)
            staged.commit()
        finally:
            staged.discard()

    return run


def start_database_ingest(
    source: DataFrame, url: str, root: str, checkpoint: str, properties: dict[str, str] | None = None, bounded: bool = False
) -> StreamingQuery:
    """The fan-out into a database: ledger rows are appended to its three tables, rejects and gate counts go to ``root``.

    A failed write to any table stops the query before the batch's offsets commit, and
    none of the three tables shows any of its rows. A restart from ``checkpoint`` tries
    the batch again, so every log row arrives once. The checkpoint's path names the stream.
    """
    writer = source.writeStream.foreachBatch(database_batch(url, root, checkpoint, properties)).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, bounded).start(), bounded)


def read_gate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gate counts over every batch written so far, per topic and hour."""
    per_batch = batches.read_batches(spark, f"{root}/ingest_gate_counts")
    counts = ["seen", "empty", "passed", "balance_rows", "order_rows", "deal_rows", "rejects"]
    return per_batch.groupBy("topic", "hour").agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def written_counts(spark: SparkSession, root: str, names=OUTPUTS[:3]) -> DataFrame:
    """Rows written per output, one row per name even when nothing was written."""
    counts = None
    for name in names:
        rows = batches.read_batches(spark, f"{root}/{name}")
        part = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("ledger"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------- exactly-once balance sink


def balance_positions_batch(root: str):
    """foreachBatch: the batch's balance rows keyed by source position, replay-safe."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batches.write_attempt(exactly_once_balance(S.spread(batch)), root, batch_id)

    return run


def start_exactly_once_balance(source: DataFrame, root: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(balance_positions_batch(root)).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, bounded).start(), bounded)


def compact_ledgers(spark: SparkSession, root: str) -> None:
    """Rewrite the fan-out's three ledger tables into one row per source position; their old folders expire afterwards."""
    for ledger in L.LEDGERS:
        batches.rewrite(spark, f"{root}/{ledger.name}", lambda rows: rows.dropDuplicates(POSITION_KEY))


def read_exactly_once_balance(spark: SparkSession, root: str) -> DataFrame:
    return batches.read_keyed(spark, root, POSITION_KEY).select(*POSITION_KEY, *L.BALANCE.columns)


# ---------------------------------------------------------------- windows, candles, dedupe


def ledger_record_times(source: DataFrame) -> DataFrame:
    """One row per ledger row, all three ledgers from one read, with its record timestamp."""
    parsed = parse.parse_all(S.tokenized_statements(source, keep=["timestamp"]), ["timestamp"])
    return parsed.where(F.col("reason").isNull()).select("ledger", "timestamp")


def window_counts(source: DataFrame) -> DataFrame:
    rows = ledger_record_times(source)
    return rows.groupBy("ledger", F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("ledger", F.col("w.start").alias("window_start"), "rows")


def start_complete_snapshot(result: DataFrame, sink: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Complete-mode output, one version per batch under ``sink``, which replaces the one before; read with ``read_complete``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batches.write_attempt(batch, sink, batch_id)
        batches.expire(batch.sparkSession, sink, batch_id - 1)

    writer = result.writeStream.outputMode("complete").foreachBatch(run).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, bounded).start(), bounded)


def read_complete(spark: SparkSession, sink: str) -> DataFrame:
    return batches.read_latest(spark, sink)


def deal_candles(source: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """One-minute candles per market over record time, closed once the watermark passes.

    Both sides of a deal are logged, so each deal id is kept once per
    watermark span before aggregating.
    """
    deals = ledger_from_records(source, L.DEAL, keep=["timestamp"]).where(
        F.col("deal_id").isNotNull() & F.col("market").isNotNull() & F.col("price").isNotNull() & F.col("amount").isNotNull()
    )
    once = deals.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(["deal_id"])
    order = F.struct("time", "deal_id")
    return once.groupBy("market", F.window("timestamp", "1 minute").alias("w")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("deals"),
    ).select("market", F.col("w.start").alias("window_start"), "open", "high", "low", "close", "volume", "deals")


def deduplicated_records(source: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Records with redelivered copies dropped; a position is remembered for the watermark's span.

    The watermark runs on arrival time. On record time, a lagging partition or a
    backlog would fall behind it, and first deliveries would be dropped as late.
    """
    arrived = source.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", watermark)
    return arrived.dropDuplicatesWithinWatermark(["topic", "partition", "offset"]).drop("_arrived")


# ---------------------------------------------------------------- balance snapshot

COMPACT_EVERY = 50


def snapshot_batch(spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
    """foreachBatch: keep the newest-balance snapshot current, merge-on-read.

    Each batch writes only its own per-key winners as a delta, so a batch costs
    in proportion to its size, not to the snapshot. Every ``compact_every``
    batches the base and the deltas since it are merged into a new base. The
    merge is a ``max_by`` over a total order, so it is associative and
    idempotent: a replayed batch writes an identical delta, and the result does
    not depend on batch boundaries or arrival order.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        updates = log_candidates(positioned_ledger(S.spread(batch), L.BALANCE))
        batches.write_attempt(merge_latest(updates.limit(0), updates), f"{root}/delta", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            fold_snapshot(spark, root)

    return run


def fold_snapshot(spark: SparkSession, root: str) -> None:
    """Merge base and deltas into a new base; only then do the old base and the deltas expire."""
    newest = max(batches.complete_attempts(spark, f"{root}/delta"), default=None)
    if newest is not None:
        batches.write_attempt(current_snapshot(spark, root), f"{root}/base", newest)
        batches.expire(spark, f"{root}/base", newest - 1)
        batches.expire(spark, f"{root}/delta", newest)


def seed_snapshot(balances: DataFrame, root: str) -> None:
    """The ledger table's newest balances, as the base before the first batch."""
    seed = table_candidates(balances)
    batches.write_attempt(merge_latest(seed.limit(0), seed), f"{root}/base", -1)


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest base merged with every delta written after it."""
    bases = batches.complete_attempts(spark, f"{root}/base")
    newest = max(bases)
    base = spark.read.parquet(bases[newest])
    later = [p for b, p in sorted(batches.complete_attempts(spark, f"{root}/delta").items()) if b > newest]
    if not later:
        return base
    return merge_latest(base, spark.read.parquet(*later))


def start_balance_snapshot(
    spark: SparkSession, source: DataFrame, root: str, checkpoint: str, bounded: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(snapshot_batch(spark, root, compact_every)).option(
        "checkpointLocation", checkpoint
    )
    return _finish(_trigger(writer, bounded).start(), bounded)


def read_balance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return current_snapshot(spark, root).select(*BALANCE_KEY, "balance", "time")


def seed_from_table(spark: SparkSession, folder: str, root: str) -> None:
    seed_snapshot(read_table(spark, folder, "balance_history"), root)


__all__ = [
    "engine_log_stream",
    "start_append",
    "start_fan_out",
    "start_exactly_once_balance",
    "start_complete_snapshot",
    "start_balance_snapshot",
]
