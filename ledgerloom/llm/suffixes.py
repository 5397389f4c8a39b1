"""Exact removal of long byte strings that a corpus repeats, over run-compressed suffix indexes.

Every window of ``SPAN`` bytes is keyed by the smallest hash of the shorter strings
inside it. Equal windows have equal keys, so a text falls into segments, runs of
windows with one key, and only segments that share a key can repeat each other. A
segment that occurs twice as a whole is repeated throughout. What remains are
segments that share a key but differ, at the borders of copied stretches. Their
texts, a small part of the corpus, are dealt by key into shards of bounded size.

A shard's texts are indexed by their Burrows-Wheeler transform, kept as runs with
the text position at both ends of each run. A position's longest match elsewhere is
that of the position before it less one, unless a run begins or ends there; so
comparing texts at run ends gives every matching statistic in one pass, and
repetitive shards have few runs (Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array", 2009; Gagie, Navarro and Prezza, "Fully Functional
Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space", 2020).

A key that alone outgrows a shard is not gathered: the windows of its segments are
hashed one by one and counted over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

SPAN = 400
#: Length of the strings whose smallest hash keys a window.
INNER = 64
SHARD_BYTES = 1 << 20
#: Segments are handed on once this much text has been cut, so that long texts don't add up.
CUT_BYTES = 1 << 22
LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
KEY = ["doc_id", "content"]
RANGE = "doc_id long, content long, first long, last long"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inner_hashes(data: np.ndarray, inner: int) -> np.ndarray:
    """A hash of the ``inner`` bytes at every position, from sums of letters times powers."""
    n = len(data)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * _powers(BASE, n), dtype=np.uint64)))
    hashes = (sums[inner:] - sums[:-inner]) * _powers(pow(BASE, -1, 1 << 64), n)[: n - inner + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def segments(data: bytes, span: int, inner: int) -> Iterator[tuple[int, int, int, bool]]:
    """(key, first window, last window + 1, whether its smallest hash occurs twice in it) of each segment."""
    if len(data) < span:
        return
    hashes = _inner_hashes(np.frombuffer(data, np.uint8), inner)
    width, least, reach = span - inner + 1, hashes, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    for a, b in zip(first.tolist(), np.append(first[1:], len(least)).tolist()):
        inside = hashes[a : b + width - 1] == least[a]
        yield int(least[a].astype(np.int64)), a, b, bool(inside.sum() > 1)


def _prefix_ranks(letters: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(length, rank of each suffix by its first ``length`` letters), for growing lengths until all ranks differ.

    Each step joins as many ranks as fit into one integer, so few sorts are needed.
    """
    n = len(letters)
    levels = [(1, np.cumsum(np.bincount(letters) > 0)[letters] - 1)]
    while levels[-1][1].max() < n - 1:
        step, rank = levels[-1]
        base = int(rank.max()) + 2
        ways = 62 // base.bit_length()
        joined = rank.copy()
        for i in range(1, ways):
            joined *= base
            joined[: max(0, n - i * step)] += rank[i * step :] + 1
        order = np.argsort(joined)
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(joined[order]) > 0)))
        levels.append((step * ways, rank))
    return levels


def longest_matches(texts: list[bytes]) -> list[np.ndarray]:
    """For every position of every text, the length of the longest string there that starts at another position too."""
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    letters[ends] = np.arange(len(texts))  # every text ends in a letter of its own, so no match crosses it
    n = len(letters)
    levels = _prefix_ranks(letters)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[levels[-1][1]] = np.arange(n)
    before = letters[suffixes - 1]
    new_run = np.flatnonzero(before[1:] != before[:-1]) + 1

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), dtype=np.int64)
        for (step, rank), (longer, _) in zip(levels[-2::-1], levels[:0:-1]):
            pairs = np.arange(len(a))
            for _ in range(longer // step - 1):  # only pairs that agreed so far can agree in the next ``step`` letters
                pairs = pairs[rank[a[pairs] + length[pairs]] == rank[b[pairs] + length[pairs]]]
                length[pairs] += step
        return length

    sampled = common(suffixes[new_run], suffixes[new_run - 1])
    longest = np.zeros(n, dtype=np.int64)
    for at, outer in ((suffixes[new_run], suffixes[0]), (suffixes[new_run - 1], suffixes[-1])):
        value, known = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        value[at], known[at], known[outer] = sampled, at, outer
        nearest = np.maximum.accumulate(known)
        longest = np.maximum(longest, value[nearest] - (np.arange(n) - nearest))
    return np.split(longest, ends + 1)[:-1]


def _ranges(hit: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    yield from zip(edges[::2].tolist(), edges[1::2].tolist())


def text_segments(docs: DataFrame, span: int, inner: int) -> DataFrame:
    """(doc_id, content, key, digest, first, last, loops) of every segment of every text, in bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "content", "key", "digest", "first", "last", "loops"]
        for batch in batches:
            rows = []
            for doc, content, text in zip(batch["doc_id"], batch["content"], batch["text"]):
                data = text.encode("utf-8", "replace")
                rows += [(doc, content, key, xxh3_128_digest(data[a : b + span - 1]), a, b, loops) for key, a, b, loops in segments(data, span, inner)]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
    return texts.mapInPandas(run, "doc_id long, content long, key long, digest binary, first long, last long, loops boolean")


def _contested_texts(docs: DataFrame, places: DataFrame, span: int) -> DataFrame:
    """``places`` with the bytes of each segment, cut out of its document once."""

    columns = ["doc_id", "content", "key", "again", "first", "last", "bytes"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for doc, content, text, found in zip(batch["doc_id"], batch["content"], batch["text"], batch["found"]):
                data = text.encode("utf-8", "replace")
                rows += [(doc, content, p["key"], p["again"], p["first"], p["last"], data[p["first"] : p["last"] + span - 1]) for p in found]
                size += len(data)
                if size > CUT_BYTES:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    per_text = places.groupBy(*KEY).agg(F.collect_list(F.struct("key", "again", "first", "last")).alias("found")).alias("p")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text").alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("t.content") == F.col("p.content"))
    rows = texts.join(per_text.hint("merge"), same).select("t.*", "p.found")
    return rows.mapInPandas(run, "doc_id long, content long, key long, again boolean, first long, last long, bytes binary")


def _indexed(span: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for at, (doc, content, first, longest) in enumerate(zip(shard["doc_id"], shard["content"], shard["first"], longest_matches(list(shard["bytes"])))):
            rows += [(doc, content, first + a, first + b) for a, b in _ranges(longest >= span)]
        return pd.DataFrame(rows, columns=["doc_id", "content", "first", "last"]).astype({"doc_id": "Int64"})

    return run


def _window_digests(span: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, content, again, first, last, data in zip(*(batch[c] for c in ("doc_id", "content", "again", "first", "last", "bytes"))):
                digests = [xxh3_128_digest(data[i : i + span]) for i in range(last - first)]
                told = {"doc_id": doc, "content": content, "again": again, "first": range(first, last), "digest": digests}
                yield pd.DataFrame(told).astype({"doc_id": "Int64"})

    return run


def repeated_windows(docs: DataFrame, span: int = SPAN, inner: int = INNER, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, content, first, last): ranges of byte positions at which a string of ``span`` bytes starts that also starts elsewhere."""
    found = materialize(text_segments(docs, span, inner), "segments")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY, "first", "last")
    kinds = found.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.max("loops").alias("loops"))
    kinds = materialize(kinds, "segment-kinds")
    whole = found.join(kinds.where("n > 1").select("key", "digest"), ["key", "digest"], "left_semi").select(*KEY, "first", "last")

    size = F.col("place.last") - F.col("place.first") + span
    keys = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.max("loops").alias("loops"), F.sum(size).alias("bytes"), F.min("n").alias("least"))
    keys = keys.where("(kinds > 1 OR loops) AND least = 1").select("key", "bytes")
    places = kinds.join(keys, "key").select("place.*", "key", (F.col("n") > 1).alias("again"), (F.col("bytes") > shard_bytes).alias("large"))
    places = materialize(places, "contested")
    total = places.where("NOT large").agg(F.sum(F.col("last") - F.col("first") + span)).first()[0] or 0
    shards = -(-4 * total // shard_bytes) or 1  # filled to a quarter on average, so that a large key still fits

    texts = materialize(_contested_texts(docs, places.where("NOT large"), span), "contested-texts")
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    indexed = texts.groupBy(shard).applyInPandas(_indexed(span), RANGE)

    windows = _contested_texts(docs, places.where("large"), span).mapInPandas(_window_digests(span), "doc_id long, content long, again boolean, first long, digest binary")
    windows = materialize(windows, "windows")
    common = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).where("n > 1 OR again").select("digest")
    counted = windows.join(common, "digest", "left_semi").select(*KEY, "first", (F.col("first") + 1).alias("last"))
    return whole.unionByName(indexed).unionByName(counted)


def without_repeated_strings(docs: DataFrame, span: int = SPAN, inner: int = INNER, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) of every row of ``docs(doc_id, text, ...)``.

    ``removed`` lists the byte ranges [start, end) covered by strings of ``span`` bytes that also start elsewhere, in
    the same text or another; ``kept`` holds the other bytes. Null and empty texts keep nothing. Rows without a
    doc_id take part like any other, a row given twice repeats itself, and other columns are ignored.
    """
    starts = repeated_windows(docs, span, inner, shard_bytes)
    per_text = starts.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("starts")).alias("p")

    @F.pandas_udf("n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, found):
            data, removed = (text or "").encode("utf-8", "replace"), []
            for r in ranges if ranges is not None else ():
                if removed and r["first"] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], r["last"] + span - 1)
                else:
                    removed.append({"start": r["first"], "end": r["last"] + span - 1})
            edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(data)]
            out.append((len(data), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), removed))
        return pd.DataFrame(out, columns=["n_bytes", "kept", "removed"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("content")).alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("t.content") == F.col("p.content"))
    return rows.join(per_text.hint("merge"), same, "left").select("t.doc_id", cut("t.text", "p.starts").alias("cut")).select("doc_id", "cut.*")


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table: how many bytes repeat long strings, and a digest of the rest."""
    rows = without_repeated_strings(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
