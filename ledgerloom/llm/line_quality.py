"""Quality rules for documents: text statistics, and lines that a host repeats across documents.

A host's boilerplate (menus, notices, licence lines) shows as lines found in many
of its documents. Normalised lines are hashed and their distinct documents
counted per host, exact copies of a text counting once. Lines above the limits
are removed, and a document that keeps too little of its text is rejected, as is
one that fails the base rules on length and repetition.

Everything is built-in functions. A text's words and repeated word windows are
judged inside its row; only line hashes are shuffled, and the count of distinct
documents combines map-side, so a line in a third of all documents is no hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
BLANK_LETTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A line is boilerplate in more than this many documents of its host, and more than this share of them.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.01
#: A document is depleted if less than this share of its characters is left.
MIN_LEFT = 0.3


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column, window_words: int) -> Column:
    """Number of words inside windows whose hash occurs at least twice."""

    def covered(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda x, i: (F.get(pairs, i - 1)["h"] == x["h"]) | (F.get(pairs, i + 1)["h"] == x["h"]))
        return _with(F.array_sort(F.transform(twice, lambda x: x["i"])), added)

    def added(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.coalesce(F.least(F.lit(window_words), at - F.get(starts, i - 1)), F.lit(window_words)))
        return F.aggregate(new, F.lit(0), lambda n, x: n + x)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_with(pairs, covered))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, with the base statistics of its text beside it.

    The statistics come out of a generator, which keeps a later filter on them from
    being pushed below and computing them anew for every word.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANK_LETTERS))
    windows = F.when(
        F.size("words") >= WINDOW_WORDS,
        F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))),
    ).otherwise(F.array().cast("array<long>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK_LETTERS)) != "")
    return (
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
        .select("document", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS)).alias("words"))
        .select("document", "words", windows.alias("windows"), lines.alias("lines"))
        .select("document", F.inline(F.array(F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("windows"), WINDOW_WORDS).cast("long").alias("n_repeat_words"),
        ))))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    )


def host_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, host, content, pos, line, share): hashes of each document's normalised lines, and their share of its characters.

    Lines count as equal when they differ in letter case, outer blanks or digits alone.
    """
    text = F.regexp_replace(F.lower("text"), "[0-9]+", "0")
    rows = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("source").alias("host"), F.xxhash64("text").alias("content"), F.split(text, "\n").alias("lines")
    )
    size = F.aggregate("lines", F.lit(0), lambda n, x: n + F.length(x))
    line = F.btrim("text_line", F.lit(BLANK_LETTERS))
    return (
        rows.select("doc_id", "host", "content", size.alias("size"), F.posexplode("lines").alias("pos", "text_line"))
        .select("doc_id", "host", "content", "pos", "size", line.alias("text_line"))
        .where("text_line != ''")
        .select("doc_id", "host", "content", "pos", F.xxhash64("text_line").alias("line"), (F.length("text_line") / F.col("size")).alias("share"))
    )


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, host, content, cut, share): positions of each document's boilerplate lines, and their share of its characters."""
    lines = materialize(host_lines(docs), "host-lines")
    hosts = lines.groupBy("host").agg(F.count_distinct("content").alias("documents"))
    counts = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("n")).where(F.col("n") > LINE_DOCUMENTS)
    boilerplate = counts.join(hosts, "host").where(F.col("n") > LINE_SHARE * F.col("documents")).select("host", "line")
    key = ["doc_id", "host", "content"]
    removed = lines.join(boilerplate, ["host", "line"], "left_semi").groupBy(*key, "pos").agg(F.first("share").alias("share"))
    return removed.groupBy(*key).agg(F.collect_list("pos").alias("cut"), F.sum("share").alias("share"))


def _judged(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """What ``judge`` returns, and ``cut``: the line positions that ``boilerplate`` has for the document, or null."""
    found = materialize(boilerplate, "boilerplate")
    document = F.col("document")
    rows = with_statistics(docs).select("*", F.xxhash64(document["source"]).alias("host"), F.xxhash64(document["text"]).alias("content"))
    same = document["doc_id"].eqNullSafe(F.col("b.doc_id")) & (F.col("r.host") == F.col("b.host")) & (F.col("r.content") == F.col("b.content"))
    depleted = F.coalesce(F.col("b.share") > 1 - MIN_LEFT, F.lit(False))
    judged = rows.alias("r").join(found.alias("b"), same, "left")
    return judged.select("r.*", (~F.col("base_failed") & ~depleted).alias("kept"), "b.cut").drop("host", "content")


def judge(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, text, source, ...)`` as ``document``, its base statistics, ``base_failed`` and ``kept``.

    A null text has no words and fails. Rows without a source count as one host;
    rows without a doc_id are judged like any other; repeated rows get the same
    verdict and count as one document; other columns pass through untouched.
    """
    return _judged(docs, boilerplate_lines(docs).where(F.col("share") > 1 - MIN_LEFT)).drop("cut")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, without their host's boilerplate lines; ``n_chars`` follows the text."""

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    document = F.col("document")
    text = F.when(F.col("cut").isNull(), document["text"]).otherwise(_with(F.split(document["text"], "\n"), left))
    rows = _judged(docs, boilerplate_lines(docs)).where("kept").select("document", "cut", text.alias("left"))
    new = {"text": F.col("left"), "n_chars": F.when(F.col("cut").isNull(), document["n_chars"]).otherwise(F.length("left"))}
    return rows.select(*[(new[c] if c in new else document[c]).cast(t).alias(c) for c, t in docs.dtypes])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics and verdict for every document of the whole table."""
    return judge(read_table(spark, folder, "documents")).select("document.doc_id", "*").drop("document")
