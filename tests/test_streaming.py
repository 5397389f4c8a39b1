"""Streams equal batches across micro-batches, restarts and replays."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerloom.plans import ingest
from ledgerloom.sources.topic import dump_stream, engine_log
from ledgerloom.streaming import ingest as SI


def _ms(df):
    return Counter(tuple(r) for r in df.collect())


def _split_source(spark, folder, target, parts=3):
    records = engine_log(spark, folder).withColumn("_p", F.col("offset") % parts)
    for p in range(parts):
        records.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{target}/part={p}")


def test_stream_equals_batch_over_micro_batches(spark, sf001, scratch):
    _split_source(spark, sf001, f"{scratch}/src")
    source = dump_stream(spark, f"{scratch}/src", max_files_per_trigger=1)
    out = SI.balance_stream_to(spark, source, f"{scratch}/out", f"{scratch}/ck")
    assert _ms(out) == _ms(ingest.balance_ledger_from_log(spark, sf001))


def test_restart_appends_each_record_once(spark, sf001, scratch):
    records = engine_log(spark, sf001)
    records.where(F.col("offset") % 2 == 0).coalesce(1).write.parquet(f"{scratch}/src/part=0")
    SI.balance_stream_to(spark, dump_stream(spark, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck")
    records.where(F.col("offset") % 2 == 1).coalesce(1).write.parquet(f"{scratch}/src/part=1")
    out = SI.balance_stream_to(spark, dump_stream(spark, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck")
    assert _ms(out) == _ms(ingest.balance_ledger_from_log(spark, sf001))


def test_replayed_batch_leaves_one_row_per_position(spark, sf001, scratch):
    _split_source(spark, sf001, f"{scratch}/src", parts=2)

    def src():
        return dump_stream(spark, f"{scratch}/src", max_files_per_trigger=1)

    SI.start_exactly_once_balance(src(), f"{scratch}/out", f"{scratch}/ck", bounded=True)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{scratch}/ck/commits/1")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    SI.start_exactly_once_balance(src(), f"{scratch}/out", f"{scratch}/ck", bounded=True)
    got = SI.read_exactly_once_balance(spark, f"{scratch}/out")
    assert _ms(got) == _ms(ingest.exactly_once_balance_ledger(spark, sf001))


def test_fan_out_reports_gate_counts(spark, odd, scratch):
    _split_source(spark, odd, f"{scratch}/src")
    SI.start_fan_out(dump_stream(spark, f"{scratch}/src", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck", bounded=True)
    got = SI.read_gate_counts(spark, f"{scratch}/out").select("topic", F.unix_micros("hour"), "seen", "empty", "passed", "balance_rows", "order_rows", "deal_rows", "rejects")
    want = ingest.ingest_gate_counts(spark, odd).select("topic", F.unix_micros("hour"), "seen", "empty", "passed", "balance_rows", "order_rows", "deal_rows", "rejects")
    assert _ms(got) == _ms(want)


def test_first_deliveries_survive_when_the_newest_come_first(spark, sf001, scratch):
    records = engine_log(spark, sf001).withColumn("_q", F.ntile(4).over(Window.orderBy(F.desc("timestamp"))))
    for q in range(1, 5):
        records.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(f"{scratch}/src/part={q}")
        once = SI.deduplicated_records(dump_stream(spark, f"{scratch}/src"))
        SI.start_append(once, f"{scratch}/out", f"{scratch}/ck", bounded=True)
    got = spark.read.parquet(f"{scratch}/out").select("topic", "partition", "offset")
    assert _ms(got) == _ms(records.select("topic", "partition", "offset").distinct())
