"""Archive jobs: the message archive round trip, the line archive scan and backfill ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import ledgers as L
from ledgerloom.operators import parse
from ledgerloom.operators import statements as S
from ledgerloom.operators.combine import side_by_side
from ledgerloom.plans.ingest import balance_ledger_from_log, engine_log
from ledgerloom.session import work_folder
from ledgerloom.functions import values as V
from ledgerloom.sinks.archive import (
    parts_with_users, read_line_archive, read_message_archive, write_line_archive, write_message_archive, write_user_index,
)
from ledgerloom.sources.tables import read_table

LINE_KEYS = ["archive_file", "line_no"]


def engine_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the decoded log as a Snappy text archive and return the archive read back.

    The log is spread over the cores first when it arrives in few splits, so
    the archive has at least one part per core as well as bounded parts.
    """
    root = work_folder(spark, "engine-log-archive")
    write_message_archive(engine_log(spark, folder), root)
    return read_message_archive(spark, root)


def archive_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log's lines as a Snappy text archive and return its lines, with their file and number."""
    root = work_folder(spark, "log-archive")
    write_line_archive(read_table(spark, folder, "log_archive"), root)
    return read_line_archive(spark, root)


def ledger_from_lines(lines: DataFrame, ledger: L.Ledger) -> DataFrame:
    """Typed ledger rows from archived lines; each line is judged as one message."""
    tokenized = S.tokenized_statements(lines, keep=LINE_KEYS)
    return parse.ledger_rows(tokenized, ledger)


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.spread(read_table(spark, folder, "log_archive"))


def balance_ledger_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from_lines(archive_lines(spark, folder), L.BALANCE)


def order_ledger_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from_lines(archive_lines(spark, folder), L.ORDER)


def deal_ledger_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from_lines(archive_lines(spark, folder), L.DEAL)


def union_records(spark: SparkSession, folder: str) -> DataFrame:
    """One balance ledger from the archive and the live log; every row of both is kept."""
    archived = balance_ledger_from_archive(spark, folder)
    return balance_ledger_from_log(spark, folder).unionByName(archived)


#: Lines in a part of an archive that is searched by user; small parts mention few users each.
SEARCHED_LINES = 1_000


def line_users(lines: DataFrame) -> DataFrame:
    """(_part, user_id) of every statement in ``lines(_part, value)``, whether or not it parses as a whole."""
    place = F.lit(None).cast("int")
    for ledger in L.LEDGERS:
        own = next(f.pos for f in ledger.fields if f.name == "user_id")
        place = F.when(F.col("ledger") == ledger.name, own).otherwise(place)
    statements = S.tokenized_statements(lines, keep=["_part"])
    return statements.select("_part", V.as_int(F.get("fields", place)).alias("user_id")).where("user_id IS NOT NULL")


def write_searchable_archive(lines: DataFrame, root: str) -> None:
    """Archive ``lines`` in small parts, with an index of the users that each part mentions."""
    write_line_archive(lines, root, SEARCHED_LINES)
    write_user_index(line_users(S.spread(read_line_archive(lines.sparkSession, root, with_part=True))), root)


def user_history(users: DataFrame, root: str) -> DataFrame:
    """Typed rows of all ledgers that a searchable archive holds on ``users(user_id)``, read from the parts that mention them.

    Copies of a line count once.
    """
    spark, key = users.sparkSession, [*LINE_KEYS, "stmt_idx"]
    lines = read_line_archive(spark, root, parts_with_users(users, root)).dropDuplicates(LINE_KEYS)
    parsed = parse.parse_all(S.tokenized_statements(lines, keep=LINE_KEYS), key).withColumn("stmt_idx", F.col("stmt_idx").cast("int"))
    return side_by_side({x.name: parse.rows_of(parsed, x, key).join(users, "user_id", "left_semi") for x in L.LEDGERS}, *key)


def largest_withdrawers(balances: DataFrame) -> DataFrame:
    """(user_id): per asset, the user of its largest withdrawal."""
    rows = balances.where("business = 'withdraw' AND user_id IS NOT NULL AND change IS NOT NULL AND asset IS NOT NULL")
    return rows.groupBy("asset").agg(F.min_by("user_id", F.struct("change", "id")).alias("user_id")).select("user_id").distinct()


def archive_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the log archive holds on the users who made the largest withdrawal of an asset."""
    root = work_folder(spark, "searchable-archive")
    write_searchable_archive(read_table(spark, folder, "log_archive"), root)
    return user_history(largest_withdrawers(read_table(spark, folder, "balance_history")), root)
