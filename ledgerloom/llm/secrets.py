"""Secrets in documents, told apart by who owns copies of them across the corpus.

Patterns find candidates. Each candidate value is hashed, and the corpus is asked
in how many documents and under how many owners (the ``source`` column) that hash
occurs. A value that several owners carry is a widely copied example; one that
stays with its owner looks like a live credential. Opaque strings, which no
keyword or known prefix gives away, count as secrets only when they look live.

Everything is built-in functions. Only texts with a candidate leave the scan, as
lengths and hashes. A match's position is the running length of what precedes it,
a window inside one document. Counts combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table

#: Kinds in the order in which spans of equal start are listed: pattern, group of the value, least length of the value.
#: Runs of letters are maximal, so a bound inside a pattern finds the same runs as one on the result.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"(?<![A-Za-z0-9_-])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
#: A value under more owners than this is a copied example.
OWNERS = 2
MASK = "[SECRET]"
KEY = ["doc_id", "content"]


def _matches(kind: str) -> Column:
    """Per match of a kind, and for the text after the last: the length of the gap before it, its own, and its value."""
    pattern, group, _ = KINDS[kind]
    regex, text = F.lit(pattern), F.col("text")
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    told = F.transform(parts, lambda x, i: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
        F.length(x["value"]).alias("value_size"), F.sha2(x["value"], 256).alias("value"),
    ))
    return F.when(text.rlike(pattern), told).otherwise(F.array())


def has_candidate() -> Column:
    return F.coalesce(F.col("text").rlike("|".join(f"(?:{p})" for p, _, _ in KINDS.values())), F.lit(False))


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, content, owner, kind, start, end, value) of every match, in code points; ``value`` is a hash."""
    found = docs.where(has_candidate()).select("doc_id", F.xxhash64("text").alias("content"), F.col("source").alias("owner"), "text").select(
        *KEY, "owner", F.inline(F.flatten(F.array(*map(_matches, KINDS))))
    )
    in_order = Window.partitionBy(*KEY, "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(in_order)
    least = F.get(F.array(*[F.lit(n) for _, _, n in KINDS.values()]), F.col("kind"))
    once = found.dropDuplicates([*KEY, "kind", "i"])
    return once.withColumn("end", end).where(F.col("value_size") >= least).select(
        *KEY, "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value"
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``candidates`` that count as secrets, with the documents and owners that hold each value, and ``live``."""
    found = materialize(candidates(docs), "secret-candidates")
    per_owner = found.select(*KEY, "owner", "value").distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("documents"))
    held = per_owner.groupBy("value").agg(F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("owners"))
    judged = found.join(held, "value").withColumn("live", F.col("owners") <= OWNERS)
    return judged.where(F.col("live") | (F.col("kind") < len(BASE)))


def _beside(docs: DataFrame, per_document: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``r.document``, with what ``per_document`` holds for its doc_id and text, if anything."""
    document = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    rows = docs.select(document, docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash"))  # hashed first, the text itself need not move
    same = F.col("r.id").eqNullSafe(F.col("f.doc_id")) & (F.col("r.hash") == F.col("f.content"))
    return rows.alias("r").join(per_document.alias("f"), same, "left")


def secret_report(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every row of ``docs(doc_id, text, source, ...)``.

    ``secrets`` lists (start, kind, end, documents, owners, live) by start, then
    kind. Null and empty texts hold none. Rows without a source count as one
    owner; rows without a doc_id are reported like any other; a repeated row is
    reported each time but counted once; other columns are ignored.
    """
    each = F.struct("start", "kind", "end", "documents", "owners", "live")
    lists = find_secrets(docs).groupBy(*KEY).agg(F.sort_array(F.collect_list(each)).alias("secrets"))
    return _beside(docs.select("doc_id", "text"), lists).select("r.document.doc_id", F.coalesce("f.secrets", F.array()).alias("secrets"))


def mask_live(docs: DataFrame) -> DataFrame:
    """``docs`` with every live secret replaced by a mask, copied examples left; ``n_chars`` follows the text.

    Texts without a candidate pass straight through; only the others are joined with what was found in them.
    """
    before = Window.partitionBy(*KEY).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    live = find_secrets(docs).where("live").withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0))).where("end > covered")
    rows = _beside(docs.where(has_candidate()), live.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end", "covered"))).alias("cuts")))
    text, cuts = F.col("r.document.text"), F.col("f.cuts")
    pieces = F.transform(cuts, lambda c: F.when(
        c["start"] >= c["covered"], F.concat(F.substring(text, c["covered"] + 1, c["start"] - c["covered"]), F.lit(MASK))
    ).otherwise(""))
    rest = F.substring(text, F.get(cuts, F.size(cuts) - 1)["end"] + 1, F.length(text))
    masked = F.when(cuts.isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    rows = rows.select("r.document", cuts.isNotNull().alias("cut"), masked.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.when(F.col("cut"), F.length("masked")).otherwise(F.col("document")["n_chars"])}
    masked_rows = rows.select(*[(new[c] if c in new else F.col("document")[c]).cast(t).alias(c) for c, t in docs.dtypes])
    return docs.where(~has_candidate()).unionByName(masked_rows)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table: counts and digest of the base secrets, and all spans found."""
    rows = secret_report(read_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE))
    count = lambda keep: F.size(F.filter("secrets", keep)).cast("long")
    of_kind = lambda k: count(lambda s: s["kind"] == k)  # a second parameter of the inner function would get the element's index
    return rows.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(BASE)],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )
