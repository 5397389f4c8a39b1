"""Benchmark decontamination: find test passages inside training documents and take them out.

The benchmark's normalised word windows form a hash set that every task receives.
A task turns a document's words into ids of the benchmark's vocabulary, hashes
the windows made of known words only, looks them up, and verifies each hit word
by word. The set is sent in blocks of at most ``block_windows`` windows, whatever
the benchmark's size: each block extends what the earlier ones found, so no task
holds more than one block and no document is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_WINDOWS = 500_000
#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window): each item's distinct windows, words joined by a space; a shorter item is one window."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                if words:
                    last = max(1, len(words) - window_words + 1)
                    windows = dict.fromkeys(b" ".join(words[i : i + window_words]).decode() for i in range(last))
                    yield pd.DataFrame({"item_id": item, "window": list(windows)}, dtype="object")

    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    return rows.mapInPandas(run, "item_id string, window string").distinct()


class WindowSet:
    """A block of benchmark windows, looked up by hash and compared word by word."""

    def __init__(self, items: list[str | None], windows: list[str]):
        self.ids: dict[bytes, int] = {}
        owners = defaultdict(list)
        for item, window in zip(items, windows):
            key = tuple(self.ids.setdefault(w, len(self.ids) + 1) for w in window.encode().split())
            owners[key].append(item)
        by_length = defaultdict(list)
        for key in owners:
            by_length[len(key)].append(key)
        self.sets = []
        for length, keys in by_length.items():
            table = np.array(keys, dtype=np.uint64)
            for seed in range(1000):  # other factors, should two windows ever hash alike
                factors = np.random.default_rng(seed).integers(1 << 62, size=length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                hashes = table @ factors
                order = np.argsort(hashes)
                if (np.diff(hashes[order]) > 0).all():
                    break
            self.sets.append((length, factors, hashes[order], table[order], [owners[keys[i]] for i in order]))

    def find(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int, list[str | None]]]:
        """(document, first word, last word + 1, items) of every window occurrence."""
        sizes = np.array([len(d) + 1 for d in docs])
        starts = np.cumsum(sizes) - sizes
        ids = np.zeros(int(sizes.sum()), dtype=np.uint64)
        known = self.ids.get
        for start, words in zip(starts.tolist(), docs):
            ids[start : start + len(words)] = np.fromiter((known(w, 0) for w in words), dtype=np.uint64, count=len(words))
        gaps = np.concatenate(([0], np.cumsum(ids == 0)))
        for length, factors, hashes, table, owners in self.sets:
            at = np.flatnonzero(gaps[length:] == gaps[:-length]) if len(ids) >= length else np.zeros(0, dtype=np.int64)
            for some in np.array_split(at, len(at) // 100_000 + 1):
                windows = ids[some[:, None] + np.arange(length)]
                place = np.minimum(np.searchsorted(hashes, windows @ factors), len(hashes) - 1)
                same = (table[place] == windows).all(axis=1)
                doc = np.searchsorted(starts, some[same], side="right") - 1
                for d, i, p in zip(doc.tolist(), (some[same] - starts[doc]).tolist(), place[same].tolist()):
                    yield d, i, i + length, owners[p]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(spark: SparkSession, block: DataFrame):
    rows = block.toPandas()
    shared = spark.sparkContext.broadcast(WindowSet(list(rows["item_id"]), list(rows["window"])))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), 200):
            docs = [words_of(t) for t in texts.iloc[at : at + 200]]
            spans, items = defaultdict(list), defaultdict(set)
            for doc, first, last, owners in shared.value.find(docs):
                spans[doc].append((first, last))
                items[doc].update(owners)
            for i, words in enumerate(docs):
                old_spans, old_items = before["spans"].iloc[at + i], before["items"].iloc[at + i]
                merged = _joined([*((s["first"], s["last"]) for s in old_spans), *spans[i]])
                named = sorted({*old_items, *items[i]} - {None})
                out.append((len(words), [{"first": a, "last": b} for a, b in merged], named))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return scan


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """(document, found): every row of ``docs`` as a struct, and what its text shares with the benchmark.

    ``found`` holds the number of words, the word ranges ``[first, last)`` inside
    occurrences of benchmark windows, and the ids of their items, sorted as
    strings. A null or empty text has no words. Items without text match nothing;
    items without an id mark words but are not listed; repeated items count once.
    An empty benchmark finds nothing. Columns of ``docs`` pass through untouched.
    """
    windows = materialize(item_windows(benchmark, window_words), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    nothing = F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), FOUND)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), nothing.alias("found"))
    for block in range(blocks):
        chosen = windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(blocks)) == block)
        scan = _scan(docs.sparkSession, chosen)
        rows = rows.select("document", scan(F.col("document.text"), F.col("found")).alias("found"))
        if block + 1 < blocks:
            rows = materialize(rows, "decontaminated")
    return rows


def n_hit(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def cut_words(text: str, spans: list[dict]) -> str:
    """``text`` without its words in the given ranges and what stands between them."""
    data, out, at = text.encode("utf-8", "replace"), [], 0
    words = [m.span() for m in re.finditer(rb"\S+", data.translate(WORD_BYTES))]
    for s in spans:
        out.append(data[at : words[s["first"]][0]])
        at = words[s["last"] - 1][1]
    return b"".join([*out, data[at:]]).decode()


def without_passages(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without contaminated documents, or with ``remove="spans"`` without the shared words alone."""
    rows = find_passages(docs, benchmark)
    if remove == "documents":
        return rows.where(F.size("found.spans") == 0).select("document.*")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        return pd.Series([cut_words(t, s) if len(s) else t for t, s in zip(texts, found["spans"])], dtype="object")

    text = cut(F.col("document.text"), F.col("found"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table: its words, those inside benchmark windows, and which items they come from."""
    rows = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return rows.select(
        "document.doc_id",
        "found.n_words",
        n_hit(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
