"""Fill-in-the-middle examples: each text cut in three and put in an order that asks for its middle last.

A cut is given in characters, a text is stored in bytes, and a corpus repeats much
of its text. So texts are cut into chunks where a rolling hash over their bytes says
so, which puts the borders in equal text at equal places. Characters are counted once
for each chunk content and remembered; a remembered count is found by the chunk's
bytes, not by a hash alone. A chunk may begin inside a character, so its summary
counts the characters that start in it, and these add up over neighbouring chunks.
The running sums lead to the one chunk that holds a cut, which alone is looked into.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts out of 100 that stay plain, and of the others, those out of 100 that give their suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
#: Bytes that the rolling hash sees, the mean length of a chunk as a power of two, and its greatest length.
WINDOW, CHUNK_BITS, LONGEST_CHUNK = 16, 9, 8192
LETTERS = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
CONTINUED = bytes(range(0x80, 0xC0))


def chunk_borders(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks begin in the bytes of several texts that begin at ``starts``, and the end of the last."""
    rolled, reach = LETTERS[data], 1
    while reach < WINDOW:  # after each turn a value covers twice as many bytes
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        reach *= 2
    hits = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    own = starts[np.searchsorted(starts, hits, "right") - 1] if len(hits) else hits
    borders = np.unique(np.concatenate([starts, hits[hits - own >= WINDOW], [len(data)]]))
    gaps = np.flatnonzero(np.diff(borders) > LONGEST_CHUNK)
    more = [np.arange(borders[i] + LONGEST_CHUNK, borders[i + 1], LONGEST_CHUNK) for i in gaps]
    return np.unique(np.concatenate([borders, *more]))


@lru_cache(1 << 15)
def characters_in(chunk: bytes) -> int:
    """Characters that start in a chunk: its bytes but for those that continue one."""
    return len(chunk.translate(None, CONTINUED))


class MeasuredTexts:
    """Lengths of UTF-8 texts in characters, and the byte at which a character starts."""

    def __init__(self, texts: list[bytes]):
        self.blob = b"".join(texts)
        self.data = np.frombuffer(self.blob, dtype=np.uint8)
        self.ends = np.cumsum([0, *map(len, texts)])
        self.borders = chunk_borders(self.data, self.ends[:-1]) if texts else np.zeros(1, dtype=int)
        places = self.borders.tolist()
        counts = np.fromiter((characters_in(self.blob[a:b]) for a, b in zip(places, places[1:])), dtype=np.int64, count=len(places) - 1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.first = self.before[np.searchsorted(self.borders, self.ends)]
        self.lengths = np.diff(self.first)

    def byte_of(self, text: int, character: int) -> int:
        """Where the given character of a text starts, counted from the text's first byte."""
        if character >= self.lengths[text]:
            return int(self.ends[text + 1] - self.ends[text])
        wanted = self.first[text] + character
        chunk = int(np.searchsorted(self.before, wanted, "right")) - 1
        a, b = self.borders[chunk], self.borders[chunk + 1]
        starts = np.flatnonzero(self.data[a:b] & 0xC0 != 0x80)
        return int(a + starts[wanted - self.before[chunk]] - self.ends[text])


def _draws(doc_id: Column, seed: int) -> Column:
    """Four numbers under 2^32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs(doc_id, text, ...)``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, which also holds for empty texts and those with a
    marker in them. A null text counts as empty. Cuts depend on ``seed`` and the id only,
    so rows without an id share theirs, and a repeated row gives the same example
    again. Other columns are ignored.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            measured = MeasuredTexts(texts)
            forms, prefixes, middles, outputs = [], [], [], []
            for i, (text, (one, two, keep, order)) in enumerate(zip(texts, batch["draws"].to_pylist())):
                n = int(measured.lengths[i])
                if not text or keep % 100 >= 100 - plain or any(m in text for m in marks):
                    form, first, last, output = "plain", None, None, text
                else:
                    first, last = sorted((one % (n + 1), two % (n + 1)))
                    a, b = measured.byte_of(i, first), measured.byte_of(i, last)
                    start, end = (marks[0], text[:a]), (marks[1], text[b:])
                    form, parts = ("spm", (*end, *start)) if order % 100 < suffix_first else ("psm", (*start, *end))
                    output = b"".join((*parts, marks[2], text[a:b]))
                forms.append(form)
                prefixes.append(first)
                middles.append(None if first is None else last - first)
                outputs.append(output)
            columns = [batch["doc_id"], pa.array(measured.lengths, pa.int64()), pa.array(forms, pa.string())]
            columns += [pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = T.StructType([docs.schema["doc_id"]])
    for name, kind in {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "binary"}.items():
        schema = schema.add(name, kind)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    made = docs.select("doc_id", text, _draws(F.col("doc_id"), seed).alias("draws")).mapInArrow(run, schema)
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from. No text with a marker is ever cut, so the three markers part it."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    a, b, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(a, middle, b)).when(form == "spm", F.concat(b, middle, a)).otherwise(output)


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table: its example's form and cuts, and digests of the example and of the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
