"""The engine's history topic, as a stream or a batch.

Records have the message-topic source schema: ``key binary, value binary,
topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``. A live deployment reads the broker through Spark's Kafka
source; a dump of the topic in Parquet with the same columns (``engine_log``)
is read as a file stream or a table and feeds exactly the same plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import read_table, table_path

HISTORY_TOPIC = "exch.me.history"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Sequence[str] = HISTORY_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the broker from the earliest offset (needs the Kafka connector on the classpath)."""
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", subscribe)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def dump_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of topic dumps in Parquet, read as a stream of new files.

    Every file already there is read first, which is the file-source form of
    starting from the earliest offset. ``folder`` may be a pattern.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def engine_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``engine_log`` dump of a data folder as a stream, be it one file or a folder of parts.

    The source takes folders and patterns but no single file, hence the pattern for the one name.
    """
    return dump_stream(spark, f"{folder.rstrip('/')}/engine_log.parque[t]", max_files_per_trigger)


def subscribe(records: DataFrame, topics: str | Sequence[str] = HISTORY_TOPIC) -> DataFrame:
    """Only the subscribed topics' records, all source columns unchanged."""
    wanted = [topics] if isinstance(topics, str) else list(topics)
    return records.where(F.col("topic").isin(wanted)).select(*RECORD_COLUMNS)


def engine_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "engine_log")


def engine_log_path(folder: str) -> str:
    return table_path(folder, "engine_log")


def utc_instant(text: str):
    """An ISO time without zone, read as UTC, as a timestamp literal."""
    from datetime import datetime, timezone

    d = datetime.fromisoformat(text)
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    micros = int(d.timestamp()) * 1_000_000 + d.microsecond
    return F.timestamp_micros(F.lit(micros))


def replay_window(records: DataFrame, start: str, end: str, topics: str | Sequence[str] = HISTORY_TOPIC) -> DataFrame:
    """Records of the topic with ``start <= timestamp < end``, times read as UTC.

    The bounds fold to literals, so the time filter reaches the Parquet scan.
    """
    ts = F.col("timestamp")
    return subscribe(records, topics).where((ts >= utc_instant(start)) & (ts < utc_instant(end)))
