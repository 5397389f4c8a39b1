"""Archive log text as Snappy-compressed text files, and read it back whole.

Records may hold any character, line breaks included, so they end with the byte
0xFF, which UTF-8 never uses. Each record starts with a marker or its line number,
so a text reader never meets a byte order mark of the record itself and cannot drop
it. ``maxRecordsPerFile`` bounds each part: every task writes many parts, and reads
run in parallel.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.statements import decoded_text

#: The separator is one letter of this encoding, the byte 0xFF.
SEPARATOR = {"lineSep": "\u00ff", "encoding": "ISO-8859-1"}
MARKER = "|"
RECORDS_PER_PART = 20_000
#: Spark's readers pass over folders that begin with an underscore.
USER_INDEX = "_users"


def _write(rows: DataFrame, root: str, records_per_part: int, *folders: str) -> None:
    writer = rows.write.options(**SEPARATOR, compression="snappy", maxRecordsPerFile=str(records_per_part))
    (writer.partitionBy(*folders) if folders else writer).mode("errorifexists").text(root)


def write_message_archive(records: DataFrame, root: str, records_per_part: int = RECORDS_PER_PART) -> None:
    """Archive the decoded text of every record with a non-empty value."""
    text = decoded_text(F.col("value"))
    _write(records.where(F.length(text) > 0).select(F.concat(F.lit(MARKER), text).alias("value")), root, records_per_part)


def read_message_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.options(**SEPARATOR).text(root).select(F.substring("value", 2, 2**31 - 1).alias("value"))


def write_line_archive(lines: DataFrame, root: str, records_per_part: int = RECORDS_PER_PART) -> None:
    """Archive ``lines(archive_file, line_no, value)``, each line behind its number; repeated lines stay repeated."""
    numbered = F.concat(F.col("line_no").cast("string"), F.lit("\t"), F.col("value"))
    _write(lines.select(numbered.alias("value"), "archive_file"), root, records_per_part, "archive_file")


def read_line_archive(spark: SparkSession, root: str, parts: list[str] | None = None, with_part: bool = False) -> DataFrame:
    """One row per archived line: ``archive_file``, ``line_no`` and ``value`` exactly as stored, of all or only some ``parts``.

    On request ``_part`` names the part that holds the line.
    """
    reader = spark.read.options(**SEPARATOR, basePath=root).schema("value string, archive_file string")
    rows = reader.text(root if parts is None else parts)
    tab = F.instr("value", "\t")
    return rows.select(
        "archive_file", F.substr("value", F.lit(1), tab - 1).cast("bigint").alias("line_no"), F.substr("value", tab + 1).alias("value"),
        *([F.col("_metadata.file_path").alias("_part")] if with_part else []),
    )


def write_user_index(users: DataFrame, root: str) -> None:
    """Keep beside the archive which ``users(_part, user_id)`` each part may mention, sorted so that a look-up reads little."""
    users.distinct().repartitionByRange("user_id").sortWithinPartitions("user_id").write.parquet(f"{root}/{USER_INDEX}")


def parts_with_users(users: DataFrame, root: str) -> list[str]:
    """The archive's parts that may mention any of ``users(user_id)``."""
    index = users.sparkSession.read.parquet(f"{root}/{USER_INDEX}")
    return sorted(unquote(r[0]) for r in index.join(users, "user_id", "left_semi").select("_part").distinct().collect())
