"""Ledger tables against the log, the archive and each other: double ingestion, altered amounts, unsettled deals, the trade tape."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import ledgers as L
from ledgerloom.operators import parse
from ledgerloom.operators.combine import side_by_side
from ledgerloom.operators import statements as S
from ledgerloom.plans.archive import LINE_KEYS, archive_lines
from ledgerloom.plans.ingest import engine_log, ledger_from_records, positioned_ledger
from ledgerloom.plans.integrity import detail_fields
from ledgerloom.functions.timecols import epoch_seconds
from ledgerloom.session import materialize, work_folder
from ledgerloom.sinks.batches import complete_attempts, read_batches, read_latest, write_attempt
from ledgerloom.sources.tables import read_table


def logged_twice(table: DataFrame, logged: DataFrame, ledger: L.Ledger) -> DataFrame:
    """(ledger, id, log_rows): table rows that the log holds too, equal in every column but ``id``.

    Log rows are counted by content first, so a statement repeated often is one row of the join.
    """
    counted = logged.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("log_rows"))
    same = reduce(lambda a, b: a & b, [F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ledger.columns])
    return table.alias("t").join(counted.alias("l"), same).select(F.lit(ledger.name).alias("ledger"), "t.id", "l.log_rows")


def ledger_table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the overlapping ledger tables that the live log also holds, with how often."""
    log = engine_log(spark, folder)
    parts = [logged_twice(read_table(spark, folder, f"{x.name}_overlap"), ledger_from_records(log, x), x) for x in L.LEDGERS]
    return reduce(DataFrame.unionByName, parts)


def altered(table: DataFrame, logged: DataFrame, ledger: L.Ledger) -> DataFrame:
    """(ledger, id, column_name, table_value, log_value): rows of ``table`` that equal a log row but for one money column.

    Only log rows that share all other columns with an unlogged table row are looked at closely.
    Each of those stands once per money column, with that column left out of the comparison, so
    a join row is always a finding, however many amounts were booked at the same time.
    """
    money = [f.name for f in ledger.fields if f.kind == "money"]
    plain = [c for c in ledger.columns if c not in money]
    same = lambda columns: reduce(lambda a, b: a & b, [F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")) for c in columns])
    log = logged.select(*ledger.columns)
    unlogged = materialize(table.select("id", *ledger.columns).alias("t").join(log.alias("l"), same(ledger.columns), "left_anti"), "unlogged")
    near = log.alias("l").join(unlogged.select(*plain).distinct().alias("t"), same(plain), "left_semi").distinct()

    def without_one(rows: DataFrame) -> DataFrame:
        left_out = lambda m: [F.when(F.lit(c != m), F.col(c)).alias(c) for c in money]
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value"), *left_out(m)) for m in money]))
        return rows.select(*[c for c in rows.columns if c not in money], each.alias("m")).select("*", "m.*").drop("m")

    found = without_one(unlogged).alias("t").join(without_one(near).alias("l"), same(["column_name", *ledger.columns]))
    return found.select(F.lit(ledger.name).alias("ledger"), "t.id", "t.column_name", F.col("t.value").alias("table_value"), F.col("l.value").alias("log_value"))


def parsed_log(spark: SparkSession, folder: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every statement of the log that gives a ledger row, parsed once for all three ledgers; ``rows_of`` reads one of them."""
    statements = S.tokenized_statements(engine_log(spark, folder), keep=keep)
    return materialize(parse.parse_all(statements, [*keep, "stmt_idx"]).where("reason IS NULL"), "parsed")


def altered_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the overlapping ledger tables whose money value differs from what the engine logged."""
    log = parsed_log(spark, folder)
    return reduce(DataFrame.unionByName, [altered(read_table(spark, folder, f"{x.name}_overlap"), parse.rows_of(log, x), x) for x in L.LEDGERS])


def arrival_lag(table: DataFrame, logged: DataFrame, ledger: L.Ledger) -> DataFrame:
    """How far ``table`` trails the topic, per topic and partition, from ``logged`` rows with their position and record time.

    A log row has arrived if the table holds its content. Both sides meet by content, each
    content of the table once; the second look at the log needs one offset per partition.
    """
    once = logged.dropDuplicates([*S.POSITION, "stmt_idx"])
    held = table.select(*ledger.columns).distinct().withColumn("held", F.lit(True))
    same = reduce(lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ledger.columns])
    rows = once.alias("l").join(held.alias("t"), same, "left").select(*S.POSITION, "timestamp", F.col("held").isNotNull().alias("arrived"))
    per_record = rows.groupBy(*S.POSITION).agg(F.max("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("rows"), F.max("arrived").alias("arrived"))
    per_record = materialize(per_record, "arrivals")
    newest = F.when(F.col("arrived"), F.col("offset"))
    ends = per_record.groupBy("topic", "partition").agg(
        F.max("offset").alias("end_offset"), F.max(newest).alias("written_offset"),
        F.max_by("timestamp", "offset").alias("end_time"), F.max_by("timestamp", newest).alias("written_time"),
    )
    behind = F.sum(F.when(F.col("written_offset").isNull() | (F.col("offset") > F.col("written_offset")), F.col("rows")).otherwise(0))
    counted = per_record.join(F.broadcast(ends), ["topic", "partition"]).groupBy(*ends.columns).agg(behind.alias("rows_behind"))
    seconds = epoch_seconds(F.col("end_time")) - epoch_seconds(F.col("written_time"))
    return counted.select(F.lit(ledger.name).alias("ledger"), "topic", "partition", "end_offset", "written_offset", "rows_behind", seconds.alias("seconds_behind"))


def database_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each of the overlapping ledger tables trails the topic."""
    keep = [*S.POSITION, "timestamp"]
    log = parsed_log(spark, folder, keep)
    return reduce(DataFrame.unionByName, [
        arrival_lag(read_table(spark, folder, f"{x.name}_overlap"), parse.rows_of(log, x, [*keep, "stmt_idx"]), x) for x in L.LEDGERS
    ])


def missing_rows(table: DataFrame, logged: DataFrame, ledger: L.Ledger) -> DataFrame:
    """Log rows that ``table`` lacks: a content found more often in the log than in the table comes up for the difference."""
    sided = logged.select(*ledger.columns, F.lit(1).alias("surplus")).unionByName(table.select(*ledger.columns, F.lit(-1).alias("surplus")))
    lacking = sided.groupBy(*ledger.columns).agg(F.sum("surplus").cast("int").alias("surplus")).where("surplus > 0")
    return lacking.select(*ledger.columns, F.explode(F.array_repeat(F.lit(1), F.col("surplus")))).select(*ledger.columns)


def backfill(table: DataFrame, logged: DataFrame, ledger: L.Ledger, target: str) -> DataFrame:
    """Append to the ledger table in ``target`` what ``logged`` holds and it lacks; the appended rows.

    A new target starts with the rows of ``table``. Each run adds one batch and
    counts the rows of all batches before it, so the same log is appended once.
    A run that broke off left no complete batch, and the next one makes up for it.
    The log gives no ``id``, so appended rows have none.
    """
    spark = table.sparkSession
    if not complete_attempts(spark, target):
        write_attempt(table, target, 0)
    missing = missing_rows(read_batches(spark, target), logged, ledger)
    rows = missing.withColumn("id", F.lit(None).cast(table.schema["id"].dataType)).select("id", *ledger.columns)
    write_attempt(rows, target, max(complete_attempts(spark, target)) + 1)
    return read_latest(spark, target)


def overlap_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append to each overlapping ledger table what the log holds and it lacks; the appended rows.

    The tables grow in ``target``, one folder per ledger for ``read_batches``, and
    a further run on the same target appends only what is new. Without a target
    they start anew in a folder of this run. The input tables stay as they are.
    Messages that the producer sent again under a new offset count once.
    """
    target = target or work_folder(spark, "backfill")
    messages = engine_log(spark, folder).dropDuplicates(["topic", "key", "value"])
    tables = {x: read_table(spark, folder, f"{x.name}_overlap").select("id", *x.columns) for x in L.LEDGERS}
    return side_by_side({x.name: backfill(t, ledger_from_records(messages, x), x, f"{target}/{x.name}") for x, t in tables.items()})


def unsettled(deals: DataFrame, balances: DataFrame) -> DataFrame:
    """(user_id, deal_id, reason): deals that miss balance changes of their user, and changes that belong to no deal.

    Both tables are reduced to distinct (user, deal, asset) rows before they meet in one aggregation.
    """
    known = deals.where(F.col("user_id").isNotNull() & F.col("deal_id").isNotNull())
    needed = known.select("user_id", "deal_id", F.explode(F.array("stock", "deal_stock")).alias("asset"), F.lit(1).alias("deal"), F.lit(0).alias("change"))
    changes = detail_fields(balances, "user_id", "asset").where("user_id IS NOT NULL AND detail_deal_id IS NOT NULL")
    moved = changes.select("user_id", F.col("detail_deal_id").alias("deal_id"), "asset", F.lit(0).alias("deal"), F.lit(1).alias("change"))
    per_asset = needed.unionByName(moved).groupBy("user_id", "deal_id", "asset").agg(F.max("deal").alias("deal"), F.max("change").alias("change"))
    missing = F.col("asset").isNotNull() & (F.col("deal") > F.col("change"))
    per_deal = per_asset.groupBy("user_id", "deal_id").agg(
        F.max("deal").alias("deal"), F.max("change").alias("change"), F.max(missing).alias("missing")
    )
    reason = F.when(F.col("deal") == 0, "no_deal").when(F.col("change") == 0, "no_change").when(F.col("missing"), "missing_asset")
    return per_deal.select("user_id", "deal_id", reason.alias("reason")).where("reason IS NOT NULL")


def settlement_audit(spark: SparkSession, folder: str) -> DataFrame:
    return unsettled(read_table(spark, folder, "user_deal_history_overlap"), read_table(spark, folder, "balance_history_overlap"))


SETTLEMENT_AUDIT_SQL = """
WITH d AS (SELECT user_id, deal_id, unnest([stock, deal_stock]) AS asset FROM user_deal_history_overlap WHERE user_id IS NOT NULL AND deal_id IS NOT NULL),
j AS (SELECT user_id, asset, CASE WHEN json_valid(detail) THEN json_extract(detail, '$.i') END AS i
      FROM balance_history_overlap WHERE business = 'trade' AND user_id IS NOT NULL),
c AS (SELECT user_id, asset, CAST(CAST(i AS VARCHAR) AS DECIMAL(38,0)) AS deal_id FROM j WHERE regexp_full_match(CAST(i AS VARCHAR), '[0-9]+')),
k AS (SELECT user_id, deal_id FROM d UNION SELECT user_id, deal_id FROM c)
SELECT user_id, deal_id,
  CASE WHEN NOT EXISTS (FROM d WHERE d.user_id = k.user_id AND d.deal_id = k.deal_id) THEN 'no_deal'
       WHEN NOT EXISTS (FROM c WHERE c.user_id = k.user_id AND c.deal_id = k.deal_id) THEN 'no_change'
       WHEN EXISTS (FROM d WHERE d.user_id = k.user_id AND d.deal_id = k.deal_id AND d.asset IS NOT NULL
                    AND NOT EXISTS (FROM c WHERE c.user_id = k.user_id AND c.deal_id = k.deal_id AND c.asset = d.asset))
       THEN 'missing_asset' END AS reason
FROM k WHERE reason IS NOT NULL
"""


TRADE_VALUES = ["time", "market", "price", "amount", "deal", "role", "user_id", "deal_user_id", "fee", "deal_fee"]


def _candidates(rows: DataFrame, source: int, text: Column, *numbers: Column) -> DataFrame:
    """Deal rows of one source with their place in the order of preference."""
    place = F.struct(F.lit(source).alias("source"), text.alias("text"), *[n.cast("bigint").alias(f"n{i}") for i, n in enumerate(numbers)])
    return rows.where(F.col("deal_id").isNotNull()).select("deal_id", F.struct(*TRADE_VALUES).alias("row"), place.alias("place"))


def trade_tape(spark: SparkSession, folder: str) -> DataFrame:
    """One row per deal from the tables, the archive and the live log, the first source that has it deciding.

    Picking the first row is an aggregation, so repeats are dropped before the shuffle.
    """
    zero, none = F.lit(0), F.lit("")
    tables = [
        _candidates(read_table(spark, folder, name), i, none, F.col("id"), zero, zero)
        for i, name in enumerate(("user_deal_history", "user_deal_history_overlap"))
    ]
    lines = S.tokenized_statements(archive_lines(spark, folder), keep=LINE_KEYS)
    archived = parse.ledger_rows(lines, L.DEAL, [*LINE_KEYS, "stmt_idx"])
    live = positioned_ledger(engine_log(spark, folder), L.DEAL)
    rows = reduce(DataFrame.unionByName, [
        *tables,
        _candidates(archived, 2, F.col("archive_file"), F.col("line_no"), F.col("stmt_idx"), zero),
        _candidates(live, 3, F.col("topic"), F.col("partition"), F.col("offset"), F.col("stmt_idx")),
    ])
    deals = rows.groupBy("deal_id").agg(F.min_by("row", "place").alias("r"))
    of_role = lambda taker, maker: F.when(F.col("r.role") == 2, F.col(f"r.{taker}")).when(F.col("r.role") == 1, F.col(f"r.{maker}"))
    return deals.select(
        "deal_id", "r.time", "r.market", "r.price", "r.amount", "r.deal",
        of_role("user_id", "deal_user_id").alias("taker_id"), of_role("deal_user_id", "user_id").alias("maker_id"),
        of_role("fee", "deal_fee").alias("taker_fee"), of_role("deal_fee", "fee").alias("maker_fee"),
    )
