"""Collocations: phrases whose words stand together far more often than chance would have it.

Texts are parsed into chunks that begin where a hash of the next words says so and
reach ``OVERLAP`` words into the next chunk. Equal stretches of text thus give equal
chunks, which are kept once with their frequency. Phrases are counted inside the
distinct chunks, weighted; one that starts in the overlap belongs to the next chunk,
so each occurrence counts once.

A phrase is only as frequent as its parts. So words are counted first, then pairs of
frequent words, then longer phrases made of frequent pairs. The frequent parts reach the
tasks as a bit map of bounded size: it may let a rare part pass, which costs time but
changes nothing, since every phrase is counted by its own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

LONGEST = 5
LEAST = 100
TOP = 2000
OVERLAP = LONGEST - 1
#: One word in so many starts a chunk.
CHUNK_WORDS = 64
#: Bits for each frequent part, and the most that are ever sent to the tasks (64 MB).
BITS_EACH, MOST_BITS = 16, 1 << 29
#: Piece ends and chunk ends among the words; these bytes are in no UTF-8 text.
PIECE, CHUNK = b"\xff", b"\xfe"
CLEAN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")


class _Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbers(words: list[bytes], *first: bytes) -> tuple[np.ndarray, list[bytes]]:
    numbered = _Numbered({w: i for i, w in enumerate(first)})
    return np.fromiter(map(numbered.__getitem__, words), dtype=np.int64, count=len(words)), list(numbered)


def _hashes(words: list[bytes], lang: bytes) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang + b" " + w, seed=42) for w in words], dtype=np.uint64)


def _rotated(x: np.ndarray) -> np.ndarray:
    return x << np.uint64(21) | x >> np.uint64(43)


def _key(lang: Column, phrase: Column) -> Column:
    """The hash of a word, or of a pair from those of its words, as ``_hashes`` and ``_rotated`` give it."""
    words = F.split(phrase, " ")
    first, second = (F.xxhash64(F.concat(lang, F.lit(" "), F.get(words, F.lit(i)))) for i in (0, 1))
    turned = F.shiftleft(first, 21).bitwiseOR(F.shiftrightunsigned(first, 43))
    return F.when(F.size(words) == 1, first).otherwise(turned.bitwiseXOR(second))


def text_chunks(docs: DataFrame) -> DataFrame:
    """(lang, chunk, last, n): every distinct chunk of ``docs(text, lang, ...)`` with its frequency.

    ``last`` marks a chunk that ends its text, so that nothing after it counts what it ends with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, chunks, lasts = [], [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = text.lower().translate(CLEAN).replace(b"\n", b" \xff ").split()
                if not words:
                    continue
                numbers, distinct = _numbers(words)
                hashes = _hashes(distinct, b"")[numbers]
                rolled = hashes[: max(len(words) - OVERLAP + 1, 0)].copy()
                for i in range(1, OVERLAP):
                    rolled = _rotated(rolled) ^ hashes[i : len(rolled) + i]
                hit = rolled * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) < (1 << 24) // CHUNK_WORDS
                hit[1:] &= ~hit[:-1]  # a run of one repeated word starts one chunk, not one at every word
                cuts = np.flatnonzero(hit).tolist()
                for a, b in zip([0, *cuts], [*cuts, None]):
                    if a != b:
                        langs.append(lang)
                        chunks.append(b" ".join(words[a : None if b is None else b + OVERLAP]))
                        lasts.append(b is None)
            yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "chunk": pa.array(chunks, pa.binary()), "last": pa.array(lasts, pa.bool_())})

    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, chunk binary, last boolean").groupBy("lang", "chunk", "last").agg(F.count(F.lit(1)).alias("n"))


def _bit_map(frequent: DataFrame) -> np.ndarray:
    """A bit for the hash of each word or pair in ``frequent(lang, phrase)``, in a number of bits that is a power of two."""
    bits = 1 << 15
    while bits < min(BITS_EACH * frequent.count(), MOST_BITS):
        bits *= 2
    place = _key(F.col("lang"), F.col("phrase")).bitwiseAND(F.lit(bits - 1)) + 1
    pages = frequent.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(bits // 8, dtype=np.uint8)
    for page in pages.collect():  # pages of 4 KB, as many as the bits need
        out[(page["page"] - 1) * 4096 : page["page"] * 4096] = np.frombuffer(page["bits"], dtype=np.uint8)
    return out


def _holds(bit_map: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(len(bit_map) * 8 - 1)).astype(np.int64)
    return bit_map[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def _counted(chunks: DataFrame, count: Callable) -> DataFrame:
    """(lang, phrase, n) over all chunks, from the phrases that ``count`` finds in some chunks of one language.

    ``count`` gets the words of the chunks, their numbers, the distinct words, the
    language, and for each word the weight of a phrase that starts there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, rows in frame.groupby("lang"):
                words = (b" " + CHUNK + b" ").join([*rows["chunk"], b""]).split()
                numbers, distinct = _numbers(words, PIECE, CHUNK)
                ends = np.flatnonzero(numbers == 1)
                weight = np.repeat(rows["n"].to_numpy(), np.diff(ends, prepend=-1))
                for back in range(1, OVERLAP + 1):
                    weight[ends[~rows["last"].to_numpy(dtype=bool)] - back] = 0
                weight[numbers < 2] = 0
                for phrases, n in count(words, numbers, distinct, lang.encode(), weight):
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "phrase": pa.array(phrases, pa.binary()), "n": pa.array(n, pa.int64())})

    found = chunks.mapInArrow(run, "lang string, phrase binary, n long")
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _summed(words: list[bytes], size: int, at: np.ndarray, numbers: np.ndarray, weight: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct phrases of ``size`` words among those at the given places, their weights, and a number per place that tells them apart."""
    _, first, same = np.unique(numbers, return_index=True, return_inverse=True)
    total = np.zeros(len(first), dtype=np.int64)
    np.add.at(total, same, weight[at])
    return [b" ".join(words[i : i + size]) for i in at[first].tolist()], total, same


def _single_words(words, numbers, distinct, lang, weight):
    at = np.flatnonzero(weight)
    total = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(total, numbers[at], weight[at])
    seen = np.flatnonzero(total)
    yield [distinct[i] for i in seen.tolist()], total[seen]


def _pairs(frequent: np.ndarray) -> Callable:
    def count(words, numbers, distinct, lang, weight):
        known = _holds(frequent, _hashes(distinct, lang))
        known[:2] = False
        good = known[numbers]
        at = np.flatnonzero((weight[:-1] > 0) & good[:-1] & good[1:])
        phrases, total, _ = _summed(words, 2, at, numbers[at] << 32 | numbers[at + 1], weight)
        yield phrases, total

    return count


def _longer(frequent: np.ndarray, longest: int) -> Callable:
    def count(words, numbers, distinct, lang, weight):
        hashes = _hashes(distinct, lang)[numbers]
        good = _holds(frequent, _rotated(hashes[:-1]) ^ hashes[1:]) & (numbers[:-1] > 1) & (numbers[1:] > 1)
        good = np.concatenate([good, np.zeros(longest, dtype=bool)])
        at = np.flatnonzero((weight > 0) & good[: len(words)])
        same = numbers[at]
        for size in range(2, longest + 1):
            told = same << 32 | numbers[at + size - 1]
            if size > 2:
                phrases, total, same = _summed(words, size, at, told, weight)
                yield phrases, total
            else:
                same = np.unique(told, return_inverse=True)[1]
            more = good[at + size - 1]
            at, same = at[more], same[more]

    return count


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of every phrase of up to ``longest`` words (at least 2, at most 5) found ``least`` times, and (lang, total) words."""
    chunks = materialize(text_chunks(docs), "text-chunks")
    words = materialize(_counted(chunks, _single_words), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    pairs = materialize(_counted(chunks, _pairs(_bit_map(frequent))).where(F.col("n") >= least), "pairs")
    found = frequent.unionByName(pairs)
    if longest > 2:
        found = found.unionByName(materialize(_counted(chunks, _longer(_bit_map(pairs), longest)).where(F.col("n") >= least), "phrases"))
    return found, totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, inside: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of ``docs(text, lang, ...)``.

    A phrase found ``a`` times among ``n`` words is cut in the place where its parts,
    found ``l`` and ``r`` times, explain it best; its score is 1000 * a * n / (l * r),
    rounded down. One that a longer phrase holds, found in at least ``inside`` percent of
    its places, is left out. Texts without a language count as ``und``, null and empty
    ones hold nothing, repeated rows count each time, and other columns are ignored.
    """
    counts, totals = phrase_counts(docs, least, longest)
    words = F.split("phrase", " ")
    part = lambda a, size: F.array_join(F.slice(words, a, size), " ")
    candidates = counts.where(F.size(words) > 1)

    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.size(words) - k).alias("right")))
    cut = candidates.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = lambda x: x.cast("decimal(19,0)")
    score = F.expr("CAST(1000 * a AS DECIMAL(19,0)) * CAST(total AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = cut.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"), "total")
    best = scored.groupBy("lang", "phrase").agg(F.min("cut").alias("cut"), F.first("a").alias("a"), F.first("total").alias("n"))

    held = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: part(at, size))))
    holders = candidates.where(F.size(words) > 2).select("lang", F.explode(held).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = best.join(holders, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language over the whole documents table."""
    return collocations(read_table(spark, folder, "documents"))
