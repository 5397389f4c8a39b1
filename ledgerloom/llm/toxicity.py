"""Toxicity of documents, by a string-kernel support vector machine over Nyström landmarks.

Two words are alike when they share gapped letter triples: triples in order, with
letters between them, each gap letter costing weight (the subsequence kernel of
Lodhi et al., 2002), and more so when they begin and end alike. An insult with letters
put in, left out or split by signs stays close to itself, and a word that only holds
a part of it doesn't. Labelled documents give the landmarks, the words that tell
toxic texts from others. A text is described by the closest word it has to each
landmark, mapped through the landmarks' own kernel matrix (Nyström), and a linear
support vector machine separates these descriptions. Its margin is turned into a
probability by logistic regression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

#: The classifier learns from about this many labelled documents at most, chosen by the hash of their id.
TRAINING_DOCUMENTS = 20_000
LANDMARKS = 96
#: Letters that a triple may span, and the weight of each further letter of span.
SPAN, DECAY = 5, 0.6
#: Two words keep this share of their likeness if neither their first nor their last letters are the same.
MIDDLE = 0.2
#: Words less alike than this count as unlike; short insults with two letters put in reach it.
LEAST = 0.3
TOXIC = 0.3
BUCKETS = 1 << 18
SIGNS = re.compile(r"[\W\d_]+")
SPELLED = re.compile(r"(?<!\S)(?:\S\s){2,}\S(?!\S)")
GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words, letters spelled out one by one joined."""
    text = (text or "").lower()
    return {*text.split(), *(re.sub(r"\s", "", m) for m in SPELLED.findall(text))}


class Landmarks:
    """Kernel values between words and a fixed list of landmark words."""

    def __init__(self, words: list[str]):
        self.words = words
        self.table = np.zeros((1, len(words)), dtype=np.float32)
        self.place = np.zeros(BUCKETS, dtype=np.int32)
        found = [self._triples([w]) for w in words]
        used = np.unique(np.concatenate([t[w > 0] for t, w in found])) if words else np.zeros(0, dtype=int)
        self.place[used] = np.arange(1, len(used) + 1)
        self.table = np.zeros((len(used) + 1, len(words)), dtype=np.float32)
        for j, (triples, weights) in enumerate(found):
            np.add.at(self.table[:, j], self.place[triples[weights > 0]], weights[weights > 0])
        self.table /= np.maximum(np.linalg.norm(self.table, axis=0), 1e-9)
        self.first, self.last = (np.array([w[at] for w in words], dtype="<U1") for at in (0, -1))
        self.most = {}  # by first and last letter: the largest value of each triple over the landmarks that have it
        for at, own in ((0, self.first), (-1, self.last)):
            letters = {letter: i for i, letter in enumerate(np.unique(own).tolist(), 1)}
            most = [np.zeros(len(self.table), dtype=np.float32), *(self.table[:, own == letter].max(axis=1) for letter in letters)]
            self.most[at] = letters, np.array(most)

    @staticmethod
    def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and weight of every gapped triple, one row a word; words stand between two marks."""
        width = max(map(len, words)) + 2 + SPAN
        text = "".join(f"^{w}$".ljust(width, "\0") for w in words)
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32).reshape(len(words), width)
        triples, weights, n = [], [], width - SPAN
        for a, b in GAPS:
            mixed = (codes[:, :n] * np.uint32(0x9E3779B1) ^ codes[:, a : n + a]) * np.uint32(0x85EBCA6B) ^ codes[:, b : n + b]
            triples.append((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(14))
            weights.append(np.where(codes[:, b : n + b] > 0, np.float32(DECAY ** (b - 2)), np.float32(0)))
        return np.concatenate(triples, axis=1), np.concatenate(weights, axis=1)

    def ends(self, word: str) -> np.ndarray:
        """How far the outer letters of ``word`` agree with those of each landmark."""
        same = (self.first == word[0]).astype(np.float32) + (self.last == word[-1])
        return MIDDLE + (1 - MIDDLE) / 2 * same

    def _reach(self, words: list[str], places: np.ndarray, weights: np.ndarray, at: int) -> np.ndarray:
        """For each word, no less than its product with any landmark that has the same first (0) or last (-1) letter."""
        letters, most = self.most[at]
        return (weights * most[np.array([letters.get(w[at], 0) for w in words])[:, None], places]).sum(axis=1)

    def _candidates(self, words: list[str], places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Rows of all words whose kernel value to some landmark can reach ``LEAST``.

        As ``MIDDLE`` is below ``LEAST``, they share the first or last letter with the landmark. A word's norm is
        least if none of its triples repeats, so that norm bounds the kernel values from above.
        """
        least = (LEAST - 1e-4) * np.sqrt((weights**2).sum(axis=1))
        first, last = (self._reach(words, places, weights, at) for at in (0, -1))
        return np.flatnonzero((np.minimum(first, last) >= least) | (np.maximum(first, last) * (1 + MIDDLE) / 2 >= least))

    def alike(self, words: list[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Each word that is like some landmark, with its kernel value to each."""
        by_size = defaultdict(list)
        for w in words:
            by_size[len(w).bit_length()].append(w)
        for size, group in by_size.items():
            step = max(1, 200_000 >> size)
            for at in range(0, len(group), step):
                some = group[at : at + step]
                triples, weights = self._triples(some)
                places = self.place[triples]
                for i in self._candidates(some, places, weights):
                    own, value = np.unique(triples[i], return_inverse=True)
                    total = np.bincount(value, weights=weights[i])
                    kernel = total.astype(np.float32) @ self.table[self.place[own]] / np.sqrt((total**2).sum()) * self.ends(some[i])
                    if kernel.max() >= LEAST:
                        yield some[i], np.where(kernel >= LEAST, kernel, 0)

    def describe(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the kernel value of its closest word to each landmark."""
        words = [words_of(t) for t in texts]
        plain = {w: SIGNS.sub("", w) for w in set().union(*words)}
        near = dict(self.alike([w for w in set(plain.values()) if w])) if self.words else {}
        known = {w for w, p in plain.items() if p in near}
        none = np.zeros(len(self.words), dtype=np.float32)
        return np.array([np.max([none, *(near[plain[w]] for w in own & known)], axis=0) for own in words]).reshape(len(texts), len(self.words))

    def spread(self) -> np.ndarray:
        """The Nyström map: the inverse square root of the landmarks' kernel matrix."""
        kernel = self.table.T.astype(float) @ self.table * np.array([self.ends(w) for w in self.words])
        values, vectors = np.linalg.eigh(kernel)
        return vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T


class Scorer:
    """Toxicity from 0 to 1: landmarks, the weight of each, and the probability curve over the margin."""

    def __init__(self, landmarks: list[str], weights: np.ndarray, slope: float, offset: float):
        self.landmarks, self.weights, self.slope, self.offset = landmarks, weights, slope, offset
        self.kernel = Landmarks(landmarks)

    def __reduce__(self):
        return Scorer, (self.landmarks, self.weights, self.slope, self.offset)

    def score(self, texts: list[str | None]) -> np.ndarray:
        margin = self.kernel.describe(texts) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


def telling_words(labelled: DataFrame, count: int = LANDMARKS) -> list[str]:
    """Words of ``labelled(text, toxic)`` that set toxic texts apart most, most telling first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found.update((w, toxic) for w in {SIGNS.sub("", w) for w in words_of(text)} if w)
            yield pd.DataFrame([(w, t, n) for (w, t), n in found.items()], columns=["word", "toxic", "n"])

    used = labelled.select("text", "toxic").mapInPandas(run, "word string, toxic int, n long")
    per_word = used.groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    texts = labelled.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    lift = F.log((F.col("bad") + 0.1) / ((texts.bad or 0) + 1)) - F.log((F.col("good") + 0.1) / ((texts.good or 0) + 1))
    best = per_word.where(lift > 0).orderBy((F.col("bad") * lift).desc(), "word").limit(count)
    return [r.word for r in best.collect()]


def learn(labelled: DataFrame) -> Scorer:
    """A scorer from rows of ``labelled(text, toxic)``, ``toxic`` being 0 or 1; other rows teach nothing.

    Without both kinds of texts there is nothing to tell apart, and every text scores the share of toxic ones.
    """
    known = materialize(labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic")), "labelled-texts")
    landmarks = telling_words(known)
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    if not landmarks or share == 1:
        return Scorer([], np.zeros(0), 0.0, float(np.clip(np.log((share + 1e-6) / (1 - share + 1e-6)), -50, 50)))
    kernel = Landmarks(landmarks)
    spread = kernel.spread()

    @F.pandas_udf("array<double>")
    def description(texts: pd.Series) -> pd.Series:
        return pd.Series(list(kernel.describe(list(texts)) @ spread), dtype="object")

    rows = materialize(known.select(F.col("toxic").cast("double").alias("label"), description("text").alias("x")), "descriptions")
    # the fit reads these few rows again and again, so few partitions cost least
    rows = rows.select("label", array_to_vector("x").alias("features")).coalesce(8).cache()
    machine = LinearSVC(regParam=1e-4, maxIter=60, standardization=False).fit(rows)
    weights = machine.coefficients.toArray()
    # the penalty keeps the curve from becoming a step where training texts are told apart without error
    margins = LogisticRegression(maxIter=40, regParam=1e-3).fit(machine.transform(rows).select("label", F.col("rawPrediction").alias("features")))
    curve = margins.coefficients.toArray()
    rows.unpersist()
    slope = float(curve[1] - curve[0])  # the raw prediction holds the margin and its opposite
    return Scorer(landmarks, spread @ weights, slope, float(slope * machine.intercept + margins.intercept))


def with_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Each row of ``docs(text, ...)`` as ``document``, and its ``score``.

    Null and empty texts score like a text without any telling word. Only the
    text is looked at; null ids, repeated rows and other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        steps = range(0, len(texts), 2000)
        return pd.Series(np.concatenate([shared.value.score(list(texts.iloc[i : i + 2000])) for i in steps] or [np.zeros(0)]))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return rows.select("document", score("document.text").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the whole table, learned from the labelled ones that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    scorer = learn(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))  # at most the bounded sample is sent
    rows = with_toxicity(docs.select("doc_id", "text"), scorer).select("document.doc_id", "score")
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
