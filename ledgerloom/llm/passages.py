"""Passages that documents repeat, found by hashing their sentences and lines.

Texts are cut into units at line breaks and sentence ends. A unit's digest is
that of its words, without case and spacing. Digests are grouped over the whole
corpus and the earliest unit of each stays, by doc_id and place. Every later copy
is removed, however short, neighbouring ones as one passage.

The earliest place of each digest is an aggregation, combined before the shuffle.
Only digests that occur again are joined back: the few that make up a large share
of all units by a lookup in every task, the others by digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

#: Chinese and Japanese sentences end without a space after the sign.
UNIT = re.compile(r"[^\n]+?(?:[.!?]+(?=\s)|[。！？]+|$)", re.M)
KEY = ["doc_id", "content"]
#: Units that make up more than one in so many are looked up in every task instead of being gathered by digest.
COMMON = 2000


def text_units(docs: DataFrame) -> DataFrame:
    """(doc_id, content, pos, start, end, words, digest) of every unit with a word; offsets in code points."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, content, text in zip(batch["doc_id"], batch["content"], batch["text"]):
                pos = 0
                for unit in UNIT.finditer(text):
                    words = unit[0].lower().split()
                    if words:
                        rows.append((doc, content, pos, *unit.span(), len(words), md5(" ".join(words).encode("utf-8", "replace")).digest()))
                        pos += 1
            frame = pd.DataFrame(rows, columns=["doc_id", "content", "pos", "start", "end", "words", "digest"])
            yield frame.astype({"doc_id": "Int64"})

    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
    return texts.mapInPandas(run, "doc_id long, content long, pos int, start int, end int, words int, digest binary")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, content, start, end, words, first_doc_id): passages of ``docs(doc_id, text, ...)`` to remove.

    ``start`` and ``end`` are offsets in the original text, ``content`` tells texts
    without or with the same doc_id apart, and ``first_doc_id`` holds the
    earliest copy of the passage's first sentence. Rows without a doc_id rank last,
    a row given twice counts once, null and empty texts hold no passage, and other
    columns are ignored.
    """
    units = materialize(text_units(docs), "text-units")
    total = units.count()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY, "pos")
    kinds = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
    firsts = materialize(kinds.where("first != last").select("digest", "first", "n"), "first-places")
    # at most COMMON units can hold so large a share, so every task gets their first places and none gets all their copies
    common = F.broadcast(firsts.where(F.col("n") * COMMON > total).select("digest", "first"))
    rare = firsts.where(F.col("n") * COMMON <= total).select("digest", "first")
    found = units.join(common, "digest").unionByName(units.join(common, "digest", "left_anti").join(rare, "digest"))
    again = found.where(place != F.col("first")).dropDuplicates([*KEY, "pos"])
    in_text = Window.partitionBy(*KEY).orderBy("pos")
    runs = again.withColumn("run", F.col("pos") - F.row_number().over(in_text)).groupBy(*KEY, "run")
    passages = runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
        F.min_by("first.doc_id", "pos").alias("first_doc_id"),
    )
    return passages.drop("run")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, its text ``kept`` and the ``removed`` ranges of the original text."""
    ranges = repeated_passages(docs).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document")).alias("r")
    document, text = F.col("r.document"), F.col("document.text")
    same = document["doc_id"].eqNullSafe(F.col("p.doc_id")) & (F.xxhash64(document["text"]) == F.col("p.content"))
    joined = rows.join(ranges.alias("p"), same, "left").select("r.document", F.coalesce("p.removed", F.array()).alias("removed"))
    before = lambda r, i: F.coalesce(F.get("removed", i - 1)["end"], F.lit(0))
    pieces = F.transform("removed", lambda r, i: F.substring(text, before(r, i) + 1, r["start"] - before(r, i)))
    rest = F.substring(text, F.coalesce(F.get("removed", F.size("removed") - 1)["end"], F.lit(0)) + 1, F.length(text))
    return joined.select("document", F.concat(F.array_join(pieces, ""), rest).alias("kept"), "removed")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the whole documents table that repeats an earlier one."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("content")
