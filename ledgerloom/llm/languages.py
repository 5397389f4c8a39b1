"""Which languages a document is written in, and in what proportions.

A language is a distribution over hashed letter trigrams, learned from labelled
documents. A document is a mixture: expectation-maximisation finds the language
proportions under which its trigrams are likeliest. Every added language must pay
for itself: from all languages, the weakest is dropped as long as the likelihood,
less half a log of the text's size per free proportion, does not fall.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

GRAM = 3
BUCKETS = 1 << 16
#: The languages are learned from at most this many different texts each, those whose hash comes first.
DOCUMENTS_PER_LANGUAGE = 1000
ROUNDS = 12
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def grams(text: str | None) -> np.ndarray:
    """Bucket of every trigram of a text's letters, whatever stands between words counting as one blank."""
    letters = NOT_LETTERS.sub(" ", f" {text or ''} ".lower())
    if not any(map(str.isalpha, letters)):
        return np.zeros(0, dtype=np.uint16)
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32)
    mixed = np.zeros(len(codes) - GRAM + 1, dtype=np.uint32)
    for i in range(GRAM):
        mixed = (mixed ^ codes[i : len(codes) - GRAM + 1 + i]) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(16)).astype(np.uint16)


@dataclass
class Languages:
    names: list[str]
    likelihood: np.ndarray  # bucket x language


def learn(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> Languages:
    """Trigram distributions from rows of ``labelled(text, lang)``; rows without either teach nothing, copies of a text no more than one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = np.bincount(np.concatenate([grams(t) for t in texts]), minlength=BUCKETS)
                at = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "gram": at, "n": found[at]})

    order = Window.partitionBy("lang").orderBy("hash")
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    # copies of a text share its hash; the hashes are chosen alone, so that no other text is moved
    chosen = known.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    sample = known.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"], "left_semi").select("lang", "text").distinct()
    counts = sample.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(counts["lang"]))
    table = np.full((BUCKETS, len(names)), 0.1)
    table[counts["gram"], counts["lang"].map(names.index)] += counts["n"]
    return Languages(names, table / table.sum(axis=0))


def _fit(likelihood: np.ndarray, n: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions by expectation-maximisation and their log-likelihood, for all documents of a batch at once."""
    sizes = np.diff(np.append(starts, len(n)))
    total = np.add.reduceat(n, starts)[:, None]
    for _ in range(ROUNDS):
        parts = likelihood * np.repeat(shares, sizes, axis=0)
        parts *= (n / parts.sum(axis=1))[:, None]
        shares = np.add.reduceat(parts, starts, axis=0) / total
    told = np.log((likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(n * told, starts)


def mixtures(texts: list[str | None], languages: Languages) -> np.ndarray:
    """Language proportions of each text; all zero where no letter is."""
    shares = np.zeros((len(texts), len(languages.names)))
    counted = [np.unique(grams(t), return_counts=True) for t in texts]
    rows = np.array([i for i, (g, _) in enumerate(counted) if len(g)], dtype=int)
    if not len(rows) or not languages.names:
        return shares
    sizes = np.array([len(counted[i][0]) for i in rows])
    likelihood = languages.likelihood[np.concatenate([counted[i][0] for i in rows])]
    n = np.concatenate([counted[i][1] for i in rows]) / GRAM  # each letter is in three trigrams
    starts = np.cumsum(sizes) - sizes
    price = 0.5 * np.log(np.add.reduceat(n, starts) + 1)

    alone = np.add.reduceat(n[:, None] * np.log(likelihood), starts, axis=0)
    best = np.eye(len(languages.names))[alone.argmax(axis=1)]
    now, told = _fit(likelihood, n, starts, np.full(best.shape, 1 / best.shape[1]))
    value = alone.max(axis=1)
    # a text whose whole mixture does not pay for a second language has one
    open_rows = np.flatnonzero(told - price > value)
    while len(open_rows):
        used = now[open_rows] > 0
        worth = told[open_rows] - price[open_rows] * (used.sum(axis=1) - 1)
        better = worth >= value[open_rows]
        best[open_rows[better]], value[open_rows[better]] = now[open_rows[better]], worth[better]
        open_rows = open_rows[used.sum(axis=1) > 2]
        if len(open_rows):
            fewer = now[open_rows]
            fewer[np.arange(len(fewer)), np.where(fewer > 0, fewer, 2).argmin(axis=1)] = 0
            some = np.concatenate([np.arange(starts[r], starts[r] + sizes[r]) for r in open_rows])
            at = np.cumsum(sizes[open_rows]) - sizes[open_rows]
            now[open_rows], told[open_rows] = _fit(likelihood[some], n[some], at, fewer / fewer.sum(axis=1, keepdims=True))
    shares[rows] = best
    return shares


def with_languages(docs: DataFrame, languages: Broadcast[Languages]) -> DataFrame:
    """Each row of ``docs(text, ...)`` as ``document``, and ``languages``: (lang, share) from the largest share on.

    Null, empty and letterless texts have no languages. Only the text is looked
    at; null ids, repeated rows and other columns pass through untouched.
    """

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def mixture(texts: pd.Series) -> pd.Series:
        out, names = [], languages.value.names
        for at in range(0, len(texts), 200):
            for row in mixtures(list(texts.iloc[at : at + 200]), languages.value):
                out.append([{"lang": names[i], "share": float(row[i])} for i in np.argsort(-row, kind="stable") if row[i] > 0])
        return pd.Series(out, dtype="object")

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return rows.select("document", mixture("document.text").alias("languages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document of the whole table, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    languages = spark.sparkContext.broadcast(learn(docs.where(~held_out)))
    rows = with_languages(docs.select("doc_id", "text"), languages)
    main = F.get("languages", F.lit(0))
    return rows.select("document.doc_id", "languages").select(
        "doc_id",
        held_out.alias("held_out"),
        F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"),
        "languages",
    )
