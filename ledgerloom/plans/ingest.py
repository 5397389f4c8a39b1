"""Ledger rows, rejects and ingest coverage from the engine's message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import ledgers as L
from ledgerloom.functions import patterns as P
from ledgerloom.functions import values as V
from ledgerloom.functions.timecols import epoch_seconds, timestamp_hour
from ledgerloom.operators import parse
from ledgerloom.operators import statements as S
from ledgerloom.sources.topic import engine_log as read_engine_log

POSITION = S.POSITION
TRACE = [*POSITION, "timestamp"]


def engine_log(spark: SparkSession, folder: str) -> DataFrame:
    """The topic dump, spread over the cores when it arrives in few splits."""
    return S.spread(read_engine_log(spark, folder))


# ---------------------------------------------------------------- chain steps


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    return S.decode_payload(engine_log(spark, folder))


def filter_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return S.filter_inserts(engine_log(spark, folder))


def strip_log_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return S.strip_log_prefix(engine_log(spark, folder))


def explode_statements(spark: SparkSession, folder: str) -> DataFrame:
    return S.explode_statements(engine_log(spark, folder)).withColumn("stmt_idx", F.col("stmt_idx").cast("int"))


def route_statements(spark: SparkSession, folder: str) -> DataFrame:
    return S.route_statements(engine_log(spark, folder)).withColumn("stmt_idx", F.col("stmt_idx").cast("int"))


def extract_values(spark: SparkSession, folder: str) -> DataFrame:
    return S.extract_values(engine_log(spark, folder)).withColumn("stmt_idx", F.col("stmt_idx").cast("int"))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_fields(engine_log(spark, folder)).withColumn("stmt_idx", F.col("stmt_idx").cast("int"))


# ---------------------------------------------------------------- ledgers


def ledger_from_records(records: DataFrame, ledger: L.Ledger, keep=()) -> DataFrame:
    """Typed rows of one ledger from topic records (batch or stream).

    ``keep`` names record columns, and ``stmt_idx``, to carry beside each row.
    """
    keep = list(keep)
    record_cols = [c for c in keep if c != "stmt_idx"]
    tokenized = S.tokenized_statements(records, keep=list(dict.fromkeys([*POSITION, *record_cols])))
    return parse.ledger_rows(tokenized, ledger, keep)


def balance_ledger_from_log(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from_records(engine_log(spark, folder), L.BALANCE)


def order_ledger_from_log(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from_records(engine_log(spark, folder), L.ORDER)


def deal_ledger_from_log(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from_records(engine_log(spark, folder), L.DEAL)


def positioned_ledger(records: DataFrame, ledger: L.Ledger) -> DataFrame:
    """Ledger rows with their source position, statement index and record time."""
    rows = ledger_from_records(records, ledger, keep=[*TRACE, "stmt_idx"])
    return rows.withColumn("stmt_idx", F.col("stmt_idx").cast("int"))


def exactly_once_balance(records: DataFrame) -> DataFrame:
    """Balance rows keyed by (topic, partition, offset, stmt_idx), one per key.

    Redelivered copies of a position are identical, so any copy can stay.
    dropDuplicates aggregates map-side first, so a position delivered many
    times never gathers its copies in one task.
    """
    rows = positioned_ledger(records, L.BALANCE)
    key = [*POSITION, "stmt_idx"]
    return rows.dropDuplicates(key).select(*key, *L.BALANCE.columns)


def exactly_once_balance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return exactly_once_balance(engine_log(spark, folder))


# ---------------------------------------------------------------- rejects


def reject_rows(records: DataFrame, keep=POSITION) -> DataFrame:
    keep = list(keep)
    tokenized = S.tokenized_statements(records, keep=list(dict.fromkeys([*POSITION, *keep])), with_text=True)
    out = parse.rejects(tokenized, keep=[*keep, "text", "stmt_idx"])
    return out.withColumn("stmt_idx", F.col("stmt_idx").cast("int"))


def statement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    rows = reject_rows(engine_log(spark, folder), keep=[])
    return rows.select(F.col("text").alias("value"), "stmt_idx", "ledger", "reason")


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse.rejects(S.tokenized_statements(engine_log(spark, folder)), keep=POSITION)
    # Count distinct positions per (ledger, reason) by collapsing to positions first.
    per_record = rows.groupBy("ledger", "reason", *POSITION).agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("ledger", "reason").agg(
        F.sum("n").cast("long").alias("statements"), F.count(F.lit(1)).cast("long").alias("records")
    )


# ---------------------------------------------------------------- statement inventory


def column_list_variants(spark: SparkSession, folder: str) -> DataFrame:
    routed = S.route_statements(engine_log(spark, folder))
    cleaned = F.regexp_replace(S.column_list(F.col("stmt")), r"[`\s]", "")
    return (
        routed.select("ledger", cleaned.alias("column_list"))
        .groupBy("ledger", "column_list")
        .agg(F.count(F.lit(1)).cast("long").alias("statements"))
    )


def table_shard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Routed statements and records per ledger and table shard suffix ("" for the bare name).

    Routing accepts any suffix after the ledger name, so a new or missing shard
    shows here before it shows in the ledgers.
    """
    routed = S.route_statements(engine_log(spark, folder))
    shard = F.regexp_extract("stmt", P.SHARD, 1)
    per_record = routed.groupBy("ledger", shard.alias("shard"), *POSITION).agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("ledger", "shard").agg(
        F.sum("n").cast("long").alias("statements"), F.count(F.lit(1)).cast("long").alias("records")
    )


def unknown_table_inserts(spark: SparkSession, folder: str) -> DataFrame:
    stmts = S.labelled_statements(engine_log(spark, folder)).where(F.col("ledger").isNull())
    named = stmts.select(*POSITION, F.regexp_extract("stmt", P.TABLE_NAME, 1).alias("table_name"))
    per_record = named.groupBy("table_name", *POSITION).agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("table_name").agg(
        F.sum("n").cast("long").alias("statements"), F.count(F.lit(1)).cast("long").alias("records")
    )


# ---------------------------------------------------------------- coverage and timing


def gate_counts(records: DataFrame) -> DataFrame:
    """Per topic and UTC hour: records seen, empty, gated, and what their statements gave.

    One pass: every record keeps one row, each statement row is classified
    once, and a single aggregation counts all outcomes, so a silent gate loss
    shows as ``seen - empty - passed`` next to the ingest.
    """
    rows = S.every_record_statements(records.withColumn("hour", timestamp_hour(F.col("timestamp"))), keep=["topic", "hour"])
    outcome = rows.select("topic", "hour", "empty", "passed", "stmt_idx", "ledger", parse.statement_reason(rows).alias("reason"))
    return count_outcomes(outcome)


def count_outcomes(rows: DataFrame) -> DataFrame:
    """Gate and parse counts from one row per statement (or per record without statements)."""
    first = F.col("stmt_idx").isNull() | (F.col("stmt_idx") == 0)
    ok = F.col("ledger").isNotNull() & F.col("reason").isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy("topic", "hour").agg(
        count_if(first).alias("seen"),
        count_if(first & F.col("empty")).alias("empty"),
        count_if(first & F.col("passed")).alias("passed"),
        count_if(ok & (F.col("ledger") == L.BALANCE.name)).alias("balance_rows"),
        count_if(ok & (F.col("ledger") == L.ORDER.name)).alias("order_rows"),
        count_if(ok & (F.col("ledger") == L.DEAL.name)).alias("deal_rows"),
        count_if(F.col("ledger").isNotNull() & F.col("reason").isNotNull()).alias("rejects"),
    )


def ingest_gate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gate_counts(engine_log(spark, folder))


def engine_times(records: DataFrame) -> DataFrame:
    """Every ledger row of all three ledgers with its position, record time and engine time.

    One parse of the log: the engine time is read from the ledger's own
    position (``finish_time`` for orders, ``time`` otherwise) and a statement
    counts only when it parses as a row of its ledger.
    """
    tokenized = S.tokenized_statements(records, keep=TRACE)
    where = {
        ledger.name: next(f.pos for f in ledger.fields if f.name == L.ENGINE_TIME[ledger.name]) for ledger in L.LEDGERS
    }
    pos = None
    for name, p in where.items():
        pos = F.when(F.col("ledger") == name, F.lit(p)) if pos is None else pos.when(F.col("ledger") == name, F.lit(p))
    engine_time = V.as_double(F.get(F.col("fields"), pos))
    row = F.struct(engine_time.alias("engine_time"), parse.statement_reason(tokenized).alias("reason"))
    parsed = tokenized.select(*TRACE, F.col("stmt_idx").cast("int").alias("stmt_idx"), "ledger", F.inline(F.array(row)))
    rows = parsed.where(F.col("reason").isNull()).drop("reason")
    return rows.withColumn("lag", epoch_seconds(F.col("timestamp")) - F.col("engine_time"))


def late_statements(spark: SparkSession, folder: str, threshold_seconds: float = 600.0) -> DataFrame:
    rows = engine_times(engine_log(spark, folder)).where(F.col("lag") > threshold_seconds)
    return rows.select(
        *POSITION, "stmt_idx", "ledger", "engine_time",
        F.col("timestamp").alias("record_time"), F.col("lag").alias("lag_seconds"),
    )


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p99 of record-minus-engine time per topic partition.

    percentile_approx keeps a bounded sketch per group and merges partial
    sketches, so a hot partition never gathers its rows in one task.
    """
    rows = engine_times(engine_log(spark, folder)).where(F.col("engine_time").isNotNull())
    q = F.percentile_approx("lag", F.array(F.lit(0.5), F.lit(0.99)), 10000)
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), q.alias("q"), F.max("lag").alias("max_lag")
    ).select("topic", "partition", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "max_lag")


# ---------------------------------------------------------------- payload checks


def invalid_utf8_records(spark: SparkSession, folder: str) -> DataFrame:
    records = engine_log(spark, folder)
    raw = F.col("value").cast("string")
    return records.where(F.col("value").isNotNull() & ~F.is_valid_utf8(raw)).select(
        *POSITION, F.octet_length("value").cast("int").alias("bytes")
    )
