"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint holds the majority bits of a document's hashed word shingles. Two
documents link when their fingerprints differ in at most ``radius`` bits.

Covering hashing (Pagh, "CoveringLSH: Locality-sensitive Hashing without False
Negatives", 2016) finds every such pair. Each of the 64 bit positions gets a
non-zero vector of ``radius + 1`` bits, and each non-zero vector ``v`` gives one
table, whose mask keeps the positions with an odd inner product with ``v``. The
vectors of ``radius`` positions never span the whole space, so some mask leaves
out every position in which a pair differs, and the pair shares that bucket.

Only distinct fingerprints are bucketed, so exact copies cost one row. A bucket
emits links that connect its near fingerprints, not all pairs. A bucket with
more than ``bucket_rows`` fingerprints is not held in memory: its rows are
covered again over the bits that its mask leaves out, which bounds every new
bucket by the few bits that remain free.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.operators.graph import connected_components
from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
BUCKET_ROWS = 4096


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    line = b" ".join(words)
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    last = len(words) - span + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, 1 << 16):
        block = zip(starts[at : min(at + (1 << 16), last)].tolist(), ends[at + span - 1 : at + span - 1 + (1 << 16)].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, [line[a:b] for a, b in block], repeat(HASH_SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *others: str) -> DataFrame:
    """(doc_id, fingerprint) of every row, and its ``others`` columns."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"), *others)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Signed 64-bit masks over ``positions``; any ``radius`` of them are left out together by one mask."""
    vectors = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << p for i, p in enumerate(positions) if (v & (i % vectors + 1)).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= radius


def _forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what links of at most ``radius`` bits connect."""
    rest, left, right = prints, [], []
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            hit = _near(rest, at, radius)
            if hit.any():
                found = rest[hit]
                left.append(np.full(len(found), at))
                right.append(found)
                frontier.extend(found)
                rest = rest[~hit]
    none = [prints[:0]]
    return np.concatenate(left or none), np.concatenate(right or none)


def _bucket_links(radius: int, masks: np.ndarray | None, bucket_rows: int | None):
    """Links inside buckets, from rows sorted by (mask, bucket); rows of larger buckets pass through with ``b`` null."""

    def small(mask: np.ndarray, bucket: np.ndarray, prints: np.ndarray) -> Iterator[pd.DataFrame]:
        at, step = np.arange(len(prints) - 1), 1
        while len(at):
            at = at[at + step < len(prints)]
            at = at[(bucket[at] == bucket[at + step]) & (mask[at] == mask[at + step])]
            a, b = prints[at], prints[at + step]
            hit = _near(a, b, radius)
            a, b, table = a[hit], b[hit], mask[at][hit]
            if masks is not None and len(a):  # a pair that shares several buckets is told by the first
                first = np.argmax(((a ^ b)[:, None] & masks[None, :]) == 0, axis=1)
                a, b, table = a[first == table], b[first == table], table[first == table]
            yield pd.DataFrame({"mask": table, "a": a, "b": pd.array(b, dtype="Int64")})
            step += 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        passing = None
        for batch in batches:
            if passing is not None:
                same = ((batch["mask"] == passing[0]) & (batch["bucket"] == passing[1])).to_numpy()
                if same.any():
                    yield pd.DataFrame({"mask": batch["mask"][same], "a": batch["print"][same], "b": pd.array([None] * int(same.sum()), dtype="Int64")})
                batch = batch[~same]
                if batch.empty:
                    continue
                passing = None
            held.append(batch)
            rows = pd.concat(held, ignore_index=True)
            last = (rows["mask"].iloc[-1], rows["bucket"].iloc[-1])
            open_rows = ((rows["mask"] == last[0]) & (rows["bucket"] == last[1])).to_numpy()
            yield from closed(rows[~open_rows])
            rest = rows[open_rows]
            if bucket_rows is not None and len(rest) > bucket_rows:
                yield pd.DataFrame({"mask": rest["mask"], "a": rest["print"], "b": pd.array([None] * len(rest), dtype="Int64")})
                held, passing = [], last
            else:
                held = [rest]
        if held:
            yield from closed(pd.concat(held, ignore_index=True))

    def closed(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if rows.empty:
            return
        mask, bucket, prints = (rows[c].to_numpy() for c in ("mask", "bucket", "print"))
        new = np.flatnonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (mask[1:] != mask[:-1]))))
        sizes = np.diff(np.concatenate((new, [len(rows)])))
        few = np.repeat(sizes <= 16, sizes)
        yield from small(mask[few], bucket[few], prints[few])
        for start, size in zip(new[sizes > 16], sizes[sizes > 16]):
            table, group = mask[start], prints[start : start + size]
            if bucket_rows is not None and size > bucket_rows:
                yield pd.DataFrame({"mask": table, "a": group, "b": pd.array([None] * size, dtype="Int64")})
                continue
            a, b = _forest(group, radius)
            yield pd.DataFrame({"mask": np.full(len(a), table), "a": a, "b": pd.array(b, dtype="Int64")})

    return run


def _in_buckets(rows: DataFrame, run) -> DataFrame:
    dealt = rows.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket", "print")
    return dealt.mapInPandas(run, "mask int, a long, b long")


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints ``print`` exactly as all pairs within ``radius`` bits do."""
    masks = covering_masks(list(range(BITS)), radius)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(m).cast("long").alias("kept")) for i, m in enumerate(masks)])
    rows = prints.select("print", F.inline(tables)).select("mask", F.col("print").bitwiseAND(F.col("kept")).alias("bucket"), "print")
    found = materialize(_in_buckets(rows, _bucket_links(radius, np.array(masks, dtype=np.int64), bucket_rows)), "near-links")
    finer = [[m | x for x in covering_masks([p for p in range(BITS) if not m >> p & 1], radius)] for m in masks]
    large = found.where("b IS NULL").select("mask", F.col("a").alias("print"))
    again = large.select("mask", "print", F.posexplode(F.get(F.lit(finer).cast("array<array<long>>"), F.col("mask"))).alias("table", "kept")).select(
        (F.col("mask") * len(masks) + F.col("table")).alias("mask"), F.col("print").bitwiseAND(F.col("kept")).alias("bucket"), "print"
    )
    inner = _in_buckets(again, _bucket_links(radius, None, None))
    return found.where("b IS NOT NULL").unionByName(inner).select("a", "b")


def _grouped(marked: DataFrame, first: Column, radius: int, bucket_rows: int) -> DataFrame:
    """(print, first, component): each distinct fingerprint of ``marked``, ``first`` over its rows, and the group that links reach."""
    firsts = marked.groupBy(F.col("fingerprint").alias("print")).agg(first.alias("first"))
    groups = connected_components(near_links(firsts.select("print"), radius, bucket_rows), "a", "b")
    return firsts.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Texts that are null, empty or blank have fingerprint zero and link
    like any other. Rows without a doc_id keep their row and never name a
    component; a component of such rows alone has a null id. Repeated rows stay
    repeated, other columns are ignored, and no rows give no rows.
    """
    marked = materialize(with_fingerprint(docs, shingle_words), "fingerprints")
    placed = _grouped(marked, F.min("doc_id"), radius, bucket_rows)
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of its smallest doc_id.

    A row without a doc_id stays only where no row of the group has one. Of rows
    with the same doc_id, or of several without any, one stays. Rows are told
    apart by a number of their own, which is written down with them once.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.monotonically_increasing_id().alias("row"))
    numbered = materialize(rows, "numbered")
    prints = with_fingerprint(numbered.select("row", "document.doc_id", "document.text"), shingle_words, "row")
    marked = materialize(prints, "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    keep = _grouped(marked, F.min(place), radius, BUCKET_ROWS).groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    return numbered.join(keep.hint("merge"), "row", "left_semi").select("document.*")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, fingerprints as 16 hex digits."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
