"""A content-addressed web archive: each payload once, exact record headers beside it.

``write_archive`` lays out two tables in a folder. ``payloads`` holds the bytes of
each distinct payload under its SHA-256 digest; ``headers`` holds the exact WARC
header of every record and the digest that it refers to. ``read_records`` joins them
back into whole records and checks every payload against its digest.

Payload bytes are shuffled once, by page and not by digest, so a page that a third
of the web repeats is no hot key; who stores it is decided on ids and digests alone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize, work_folder
from ledgerloom.sources.tables import read_table

#: Equal payloads of at least this many bytes are stored once; smaller ones make a response each.
MIN_REVISIT_BYTES = 0
END = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as 32 base32 letters, five hex digits giving four of them."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS32, BASE32)


def record_id(page_id: Column) -> Column:
    """A UUID of version 8 that holds the page id; pages without one share an id of another variant."""
    h = F.lpad(F.lower(F.hex(F.coalesce(page_id.cast("long"), F.lit(0)))), 16, "0")
    variant = F.when(page_id.isNull(), "b").otherwise("8")
    cut = lambda at, n: F.substring(h, at, n)
    return F.concat(F.lit("urn:uuid:"), cut(1, 8), F.lit("-"), cut(9, 4), F.lit("-8"), cut(13, 3), F.lit("-"), variant, cut(16, 1), F.lit("00-000000000000"))


def page_of(record: Column) -> Column:
    """The page id inside a ``record_id``; null for pages without one."""
    digits = F.regexp_replace(record, "urn:uuid:|-", "")
    h = F.concat(F.substring(digits, 1, 12), F.substring(digits, 14, 3), F.substring(digits, 18, 1))
    return F.when(F.substring(digits, 17, 1) == "8", F.conv(h, 16, -10).cast("long"))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive ``pages(page_id, url, html, ...)``: one record a row, a null html being an empty payload.

    Of equal payloads the one with the largest page_id is the response and the
    others revisit it. Pages without an id come before all others. Rows that repeat
    a page_id with the same payload share its part. Other columns are not archived.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    told = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), base32_sha1(payload).alias("sha1"), F.length(payload).alias("bytes"))
    told = materialize(told, "payload-digests")
    latest = told.groupBy("digest").agg(F.max("page_id").alias("response"))
    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("response"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    url = F.regexp_replace("url", r"[\r\n]", "")
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), record_id(F.col("page_id")), F.lit(">"))),
        field("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.concat(F.lit("<"), record_id(F.col("response")), F.lit(">"))),
        )).otherwise(""),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit(END),
    )
    told.join(latest, "digest").select(header.alias("header"), "digest").write.parquet(f"{folder}/headers")
    stored = latest.select("digest", F.col("response").alias("page_id")).alias("s")
    same = F.col("p.page_id").eqNullSafe(F.col("s.page_id")) & (F.sha2("p.payload", 256) == F.col("s.digest"))
    held = pages.select("page_id", payload.alias("payload")).alias("p").join(stored, same).select("s.digest", "p.payload")
    repeated = not told.groupBy("page_id", "digest").count().where("count > 1").isEmpty()
    if repeated:  # otherwise each digest has one row already, and the payloads need not move again
        held = held.dropDuplicates(["digest"])
    held.write.parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload), each payload checked against its digest; a damaged one stops the read."""
    held = spark.read.parquet(f"{folder}/payloads")
    wrong = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest"))).cast("binary")
    return held.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong).alias("payload"))


def header_field(name: str) -> Column:
    value = F.regexp_extract("header", rf"\r\n{name}: <?([^\r>]*)", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(header, block, payload) of every record as written; a revisit has an empty block and its response's payload."""
    rows = spark.read.parquet(f"{folder}/headers").join(read_payloads(spark, folder), "digest")
    block = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return rows.select("header", block.alias("block"), "payload")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table, read it back, and tell for each page how its record holds the payload."""
    archive = work_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    payloads = read_payloads(spark, archive).select("digest", F.length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    records = spark.read.parquet(f"{archive}/headers").join(payloads, "digest")
    return records.select(
        page_of(header_field("WARC-Record-ID")).alias("page_id"),
        F.col("bytes").cast("long").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page_of(header_field("WARC-Refers-To")).alias("refers_to"),
    )
